-- The versions of each key under the accepted batches.
WITH changes AS (
    SELECT *, {'close': close, 'ratio': pe_ratio, 'label': pe_source} AS content
    FROM (SELECT * FROM stored_valuations UNION ALL BY NAME SELECT * FROM {{accepted_batches}})
    QUALIFY content IS DISTINCT FROM lag(content) OVER (
        PARTITION BY ticker, date ORDER BY batch_id NULLS FIRST
    )
)
SELECT
    ticker,
    date,
    (row_number() OVER key)::INTEGER AS version,
    close,
    pe_ratio,
    pe_source,
    batch_id AS from_batch,
    lead(batch_id) OVER key AS to_batch
FROM changes
WINDOW key AS (PARTITION BY ticker, date ORDER BY batch_id NULLS FIRST)
