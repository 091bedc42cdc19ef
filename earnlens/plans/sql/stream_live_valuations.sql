-- Last price and last quote per ticker and month.
WITH quotes AS (
    SELECT ticker, date, last(pe_ratio ORDER BY fetched_at, snapshot_id) AS pe_ratio
    FROM {{nonzero_quotes}}
    GROUP BY ALL
)
SELECT
    ticker, date, close, pe_ratio,
    if(pe_ratio > 0, round_even(close / pe_ratio * 10000, 0) / 10000, NULL) AS eps_ttm,
    if(quotes.ticker IS NULL, 'unavailable', 'live') AS pe_source
FROM {{monthly_ohlcv}} LEFT JOIN quotes USING (ticker, date)
