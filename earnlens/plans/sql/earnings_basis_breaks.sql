-- Monthly jumps of implied earnings across tickers.
WITH months AS (
    SELECT
        ticker, date, month_no, (close * 100)::HUGEINT AS price, (pe_ratio * 100)::HUGEINT AS ratio
    FROM {{valued_months}}
    WHERE close > 0
), growth AS (
    SELECT later.date, later.price * earlier.ratio AS p, earlier.price * later.ratio AS q
    FROM months AS later
    JOIN months AS earlier
        ON earlier.ticker = later.ticker AND earlier.month_no = later.month_no - 1
)
SELECT
    date,
    count(*) AS pairs,
    count(*) FILTER (100 * p > 115 * q) AS rises,
    count(*) FILTER (100 * p < 85 * q) AS falls,
    median(p / q) AS median_growth,
    5 * rises >= pairs OR 5 * falls >= pairs AS suspected_break
FROM growth
GROUP BY date
