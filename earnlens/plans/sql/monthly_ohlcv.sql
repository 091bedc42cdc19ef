-- Trades rolled up into monthly bars.
SELECT
    date,
    ticker,
    first(price ORDER BY ts, tick_id) AS open,
    max(price) AS high,
    min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close,
    sum(coalesce(qty, 0))::BIGINT AS volume,
    count(*) AS tick_count
FROM {{usable_ticks}}
GROUP BY date, ticker
