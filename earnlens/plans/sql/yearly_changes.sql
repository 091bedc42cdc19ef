-- Year-over-year changes in the relation `valuations`, which the including statement defines.
-- The percentage is rounded in whole numbers, which is exact.
SELECT
    ticker, date, price, pe_current, pe_1y_ago,
    ((sign(p) * sign(q) * ((2 * abs(p) + abs(q)) // (2 * abs(q)))) * 0.01)::DECIMAL(14, 2)
        AS pe_change_pct
FROM (
    SELECT
        later.ticker,
        later.date,
        later.close AS price,
        later.pe_ratio AS pe_current,
        earlier.pe_ratio AS pe_1y_ago,
        ((pe_current - pe_1y_ago) * 100)::BIGINT * 10000 AS p,
        nullif((pe_1y_ago * 100)::BIGINT, 0) AS q
    FROM valuations AS later
    LEFT JOIN valuations AS earlier
        ON earlier.ticker = later.ticker AND earlier.date = later.date - INTERVAL 1 YEAR
)
