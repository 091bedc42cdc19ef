-- The close over ten-year mean earnings.
SELECT
    ticker,
    date,
    (count(eps_ttm) OVER decade)::INTEGER AS eps_months,
    if(eps_months >= 96, avg(eps_ttm) OVER decade, NULL) AS mean_eps,
    if(mean_eps > 0, close / mean_eps, NULL) AS adjusted_pe
FROM stored_valuations
WHERE day(date) = 1
WINDOW decade AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 119 MONTH PRECEDING)
