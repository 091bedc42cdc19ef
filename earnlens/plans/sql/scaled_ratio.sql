-- Every close over today's implied EPS.
WITH prices AS {{load_monthly_prices}}, today AS (
    SELECT ticker, close / pe_ratio AS eps_ttm
    FROM prices JOIN {{current_live_ratio}} USING (ticker, date)
    WHERE isfinite(close) AND close > 0 AND pe_ratio > 0
)
SELECT ticker, date, close, eps_ttm, close / eps_ttm AS pe_ratio, 'scaled' AS pe_source
FROM prices JOIN today USING (ticker)
