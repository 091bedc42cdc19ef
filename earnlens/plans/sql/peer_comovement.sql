-- Correlations of monthly ratio changes between the tickers of one feed.
WITH changes AS (
    SELECT feed_id, ticker, date, ln(ratio / before) AS change
    FROM {{month_pairs}} JOIN symbols USING (ticker)
)
SELECT
    feed_id,
    a.ticker AS ticker_a,
    b.ticker AS ticker_b,
    count(*)::INTEGER AS shared_months,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END AS correlation
FROM changes AS a JOIN changes AS b USING (feed_id, date)
WHERE a.ticker < b.ticker
GROUP BY ALL
HAVING count(*) >= 36
