-- The rounded rows of the tickers in `unrounded` that have no bad row.
SELECT * EXCLUDE overflows REPLACE (coalesce(volume, 0) AS volume)
FROM {{rounded_rows}}
QUALIFY bool_and(close IS NOT NULL AND overflows = []) OVER (PARTITION BY ticker)
