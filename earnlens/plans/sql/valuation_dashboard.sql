-- Each ticker's newest row, joined to the other analyses.
WITH totals AS (
    SELECT ticker, max(date) AS date, count(*) AS total_rows, count(pe_ratio) AS covered_rows
    FROM stored_valuations
    GROUP BY ticker
)
SELECT
    ticker, sector, date, price, pe_current, pe_change_pct,
    if(pe_current IS NULL, NULL, pe_percentile) AS pe_percentile,
    avg_pe, min_pe, max_pe, total_rows, covered_rows
FROM totals
JOIN {{year_over_year}} USING (ticker, date)
JOIN {{ratio_percentile}} USING (ticker, date)
JOIN {{yearly_ratio_stats}} USING (ticker)
LEFT JOIN symbols USING (ticker)
WHERE scope = 'ticker' AND year = year(date)
