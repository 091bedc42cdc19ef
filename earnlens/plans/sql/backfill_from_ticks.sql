-- A new table filled from trades.
WITH prices AS (
    SELECT
        date,
        ticker,
        first(price ORDER BY ts, tick_id) AS open,
        max(price) AS high,
        min(price) AS low,
        last(price ORDER BY ts, tick_id) AS close,
        sum(coalesce(qty, 0))::BIGINT AS volume
    FROM {{usable_ticks}}
    WHERE ts::DATE BETWEEN DATE '2005-07-01' AND DATE '2025-06-16'
    GROUP BY date, ticker
), unrounded AS {{valued_prices}}
SELECT * FROM {{accepted_tickers}}
