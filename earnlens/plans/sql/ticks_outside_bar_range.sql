-- Trades without a bar or outside its range.
SELECT
    tick_id, ticker, date, price,
    CASE
        WHEN bar.ticker IS NULL THEN 'no_bar'
        WHEN price < low THEN 'below_low'
        WHEN price > high THEN 'above_high'
    END AS finding,
    CASE finding WHEN 'below_low' THEN low WHEN 'above_high' THEN high END AS crossed
FROM {{usable_ticks}} LEFT JOIN {{provider_bars}} AS bar USING (ticker, date)
WHERE finding IS NOT NULL
