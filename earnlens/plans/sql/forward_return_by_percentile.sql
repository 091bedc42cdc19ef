-- Later returns by the decile known at the time.
WITH cases AS (
    SELECT
        least(10 * lower_rows // history_rows + 1, 10)::INTEGER AS decile,
        horizon_months,
        100 * (later.close::DOUBLE / own.close::DOUBLE - 1) AS gain
    FROM (SELECT *, unnest([12, 36, 60]) AS horizon_months FROM {{ranks_against_past}}) AS own
    JOIN stored_valuations AS later
        ON later.ticker = own.ticker AND later.date = own.date + to_months(horizon_months)
    WHERE history_rows >= 36 AND own.close > 0 AND later.close > 0
)
SELECT
    decile,
    horizon_months,
    count(*) AS cases,
    count(*) FILTER (gain < 0) AS losses,
    avg(gain) AS mean_return_pct,
    median(gain) AS median_return_pct
FROM cases
GROUP BY ALL
