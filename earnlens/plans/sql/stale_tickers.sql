-- Tracked tickers without a stored ratio for the run's month.
WITH unrounded AS {{build_valuations}}, accepted AS {{accepted_tickers}}, newest AS (
    SELECT ticker, max(date) AS last_ratio_date
    FROM stored_valuations
    WHERE pe_ratio IS NOT NULL AND date < DATE '2025-07-01'
    GROUP BY ticker
)
SELECT
    ticker,
    last_ratio_date,
    date_diff('month', last_ratio_date, DATE '2025-06-01')::INTEGER AS months_behind,
    CASE
        WHEN built.date IS NULL THEN 'fetch_bars'
        WHEN ticker NOT IN (SELECT ticker FROM accepted) THEN 'repair_bad_rows'
        WHEN built.pe_ratio IS NOT NULL THEN 'refresh'
        WHEN symbol IS NULL THEN 'map_symbol'
        ELSE 'check_feed'
    END AS remedy
FROM symbols
LEFT JOIN newest USING (ticker)
LEFT JOIN (FROM unrounded WHERE date = DATE '2025-06-01') AS built USING (ticker)
WHERE last_ratio_date IS NULL OR last_ratio_date < DATE '2025-06-01'
