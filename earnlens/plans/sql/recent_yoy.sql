-- Each ticker's 24 newest year-over-year rows.
SELECT *, (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INTEGER AS position
FROM {{year_over_year}}
QUALIFY position <= 24
