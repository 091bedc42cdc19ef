-- Yearly mean and extremes. The mean is rounded in whole numbers, which is exact.
WITH scoped AS (
    SELECT 'ticker' AS scope, ticker, date, pe_ratio FROM stored_valuations
    UNION ALL
    SELECT 'all', '*', date, pe_ratio FROM stored_valuations
), totals AS (
    SELECT
        scope,
        ticker,
        year(date)::INTEGER AS year,
        (sum(pe_ratio) * 100)::BIGINT AS p,
        nullif(count(pe_ratio), 0) AS q,
        min(pe_ratio) AS min_pe,
        max(pe_ratio) AS max_pe
    FROM scoped
    GROUP BY ALL
)
SELECT
    scope, ticker, year,
    (sign(p) * ((2 * abs(p) + q) // (2 * q)) * 0.01)::DECIMAL(8, 2) AS avg_pe,
    min_pe, max_pe
FROM totals
