-- Each ticker's five newest built rows.
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date))::INTEGER AS position
FROM (
    SELECT * FROM {{build_valuations}}
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) <= 5
)
