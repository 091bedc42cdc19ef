-- Five portfolios by ratio, formed anew every month.
WITH used AS (
    SELECT * FROM stored_valuations WHERE day(date) = 1 AND close > 0
), held AS (
    SELECT
        *,
        (
            1 + 5 * (rank() OVER (PARTITION BY date ORDER BY pe_ratio) - 1)
            // count(*) OVER (PARTITION BY date)
        )::INTEGER AS quintile
    FROM used
    WHERE pe_ratio > 0 AND date < (SELECT max(date) FROM used)
), months AS (
    SELECT
        held.date,
        held.quintile,
        count(*) AS holdings,
        count(*) FILTER (earlier.quintile IS DISTINCT FROM held.quintile) AS entrants,
        count(*) FILTER (later.close IS NULL) AS unpriced,
        avg(coalesce(later.close::DOUBLE / held.close::DOUBLE, 1)) AS month_growth
    FROM held
    LEFT JOIN held AS earlier
        ON earlier.ticker = held.ticker AND earlier.date = held.date - INTERVAL 1 MONTH
    LEFT JOIN used AS later
        ON later.ticker = held.ticker AND later.date = held.date + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, product(month_growth) OVER (PARTITION BY quintile ORDER BY date) AS wealth FROM months
