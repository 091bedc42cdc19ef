-- The table after the accepted batches, where a missing ratio erases nothing.
WITH writes AS (
    SELECT
        *,
        last_value(if(pe_ratio IS NULL, NULL, {'ratio': pe_ratio, 'label': pe_source}) IGNORE NULLS)
            OVER (PARTITION BY ticker, date ORDER BY batch_id NULLS FIRST) AS known
    FROM (SELECT * FROM stored_valuations UNION ALL BY NAME SELECT * FROM {{accepted_batches}})
), last_writes AS (
    SELECT
        *,
        pe_ratio IS NULL AND known IS NOT NULL AS restored,
        round_even(close::DOUBLE / known.ratio::DOUBLE * 10000, 0) / 10000 AS implied
    FROM writes
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY ticker, date)
), sent AS (
    SELECT * REPLACE (
        if(restored, known.ratio, pe_ratio) AS pe_ratio,
        if(restored, known.label, pe_source) AS pe_source,
        CASE
            WHEN NOT restored THEN eps_ttm
            WHEN known.ratio > 0 THEN try_cast(implied::VARCHAR AS DECIMAL(10, 4))
        END AS eps_ttm
    )
    FROM last_writes
)
SELECT * FROM {{upserted_table}}
