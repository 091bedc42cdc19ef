-- Each ratio's rank in the whole table.
SELECT
    ticker,
    date,
    pe_ratio,
    100 * percent_rank() OVER (ORDER BY pe_ratio NULLS LAST) AS pe_percentile
FROM stored_valuations
