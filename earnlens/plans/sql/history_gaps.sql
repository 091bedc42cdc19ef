-- Runs of months without a row or without a ratio.
WITH calendar AS (
    SELECT
        ticker,
        unnest(generate_series(date_trunc('month', min(date)), max(date), INTERVAL 1 MONTH))::DATE
            AS date
    FROM stored_valuations
    GROUP BY ticker
), holes AS (
    SELECT
        ticker,
        date,
        if(id IS NULL, 'no_row', 'no_ratio') AS kind,
        year(date) * 12 + month(date) - row_number() OVER (PARTITION BY ticker, kind ORDER BY date)
            AS run
    FROM calendar LEFT JOIN stored_valuations USING (ticker, date)
    WHERE pe_ratio IS NULL
)
SELECT ticker, min(date) AS first_month, max(date) AS last_month, kind, count(*)::INTEGER AS months
FROM holes
GROUP BY ticker, kind, run
