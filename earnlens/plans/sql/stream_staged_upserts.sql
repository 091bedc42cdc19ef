-- The table after the newest sound row of each key has won.
WITH sound AS (
    SELECT * FROM {{conform_staged_rows}}
    WHERE row_id NOT IN (SELECT row_id FROM {{constraint_violations}} WHERE rule <> 'repeated_key')
)
SELECT date, ticker, open, high, low, close, volume, pe_ratio, eps_ttm, pe_source, updated_at
FROM (SELECT * FROM stored_valuations UNION ALL BY NAME SELECT * FROM sound)
QUALIFY row_number() OVER (
    PARTITION BY ticker, date ORDER BY updated_at DESC, row_id DESC NULLS LAST
) = 1
