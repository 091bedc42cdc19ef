-- The table after the accepted batches.
WITH sent AS (
    SELECT * FROM {{accepted_batches}}
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY batch_id DESC) = 1
)
SELECT * FROM {{upserted_table}}
