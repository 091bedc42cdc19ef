-- What each staged batch does to the table.
WITH effects AS (
    SELECT
        row_id,
        stored.ticker IS NULL AND lag(batch_id) OVER key IS NULL AS inserts,
        lead(batch_id) OVER key IS NULL AS lasts
    FROM {{accepted_batches}} LEFT JOIN stored_valuations AS stored USING (ticker, date)
    WINDOW key AS (PARTITION BY ticker, date ORDER BY batch_id)
)
SELECT
    batch_id,
    if(count(inserts) > 0, 'written', 'refused') AS status,
    count(*) AS sent,
    count(*) FILTER (inserts) AS inserted,
    count(*) FILTER (NOT inserts) AS replaced,
    count(*) FILTER (lasts) AS lasting
FROM staged_rows LEFT JOIN effects USING (row_id)
GROUP BY batch_id
