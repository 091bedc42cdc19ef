-- Each ratio's rank within its ticker.
SELECT
    ticker, date, pe_ratio,
    100 * percent_rank() OVER (PARTITION BY ticker ORDER BY pe_ratio NULLS LAST) AS pe_percentile
FROM stored_valuations
