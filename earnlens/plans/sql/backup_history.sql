-- The last valid backup pair per ticker and date.
SELECT ticker, try_cast(pair.date AS DATE) AS date, pe_ratio, 'seed' AS pe_source
FROM backup_pairs AS pair
WHERE regexp_full_match(pair.date, '\d{4}-\d\d-\d\d')
    AND try_cast(pair.date AS DATE) IS NOT NULL
    AND isfinite(pe_ratio)
QUALIFY row_number() OVER (PARTITION BY ticker, pair.date ORDER BY pair_id DESC) = 1
