-- The ratio that each usable snapshot gives each name.
WITH deciding AS (
    SELECT *, try_cast(trim(ratio_text, ' ') AS DOUBLE) AS number
    FROM {{named_entries}}
    WHERE ratio_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, symbol ORDER BY place) = 1
)
SELECT feed_id, snapshot_id, symbol, fetched_at, nullif(number, 'NaN') AS pe_ratio
FROM deciding
WHERE ratio_text = 'NaN'
    OR isfinite(number)
    AND regexp_full_match(ratio_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
