-- Tickers with usable trades that are not in symbols.
WITH strays AS (
    SELECT ticker, count(*) AS trades, min(ts) AS first_ts, max(ts) AS last_ts
    FROM {{usable_ticks}} ANTI JOIN symbols USING (ticker)
    GROUP BY ticker
)
SELECT *, (
    SELECT min(ticker) FROM symbols WHERE upper(trim(symbols.ticker)) = upper(trim(strays.ticker))
) AS probably_means
FROM strays
