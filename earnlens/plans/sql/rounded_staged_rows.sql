-- Staged rows in the stored types, with the columns that overflow.
WITH unrounded AS (
    SELECT
        *,
        if(
            regexp_full_match(volume, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
            try_cast(trunc(try_cast(volume AS DECIMAL(38, 18))) AS BIGINT),
            0
        ) AS units
    FROM staged_rows
)
SELECT * EXCLUDE units REPLACE (
    units AS volume, if(units IS NULL, list_append(overflows, 'volume'), overflows) AS overflows
)
FROM {{rounded_rows}}
