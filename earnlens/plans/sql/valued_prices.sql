-- The relation `prices`, which the including statement defines, with ratio, EPS and source.
WITH quoted AS (
    SELECT
        prices.*,
        if(live.ticker IS NULL, history.pe_ratio, live.pe_ratio) AS pe_ratio,
        coalesce(live.pe_source, history.pe_source, 'unavailable') AS pe_source
    FROM prices
    LEFT JOIN {{current_live_ratio}} AS live USING (ticker, date)
    LEFT JOIN {{load_ratio_history}} AS history USING (ticker, date)
)
SELECT
    * EXCLUDE pe_source,
    CASE WHEN pe_ratio > 0 THEN round_even(close / pe_ratio * 10000, 0) / 10000 END AS eps_ttm,
    pe_source,
    TIMESTAMPTZ '2025-06-16 06:00:00+00' AS updated_at
FROM quoted
