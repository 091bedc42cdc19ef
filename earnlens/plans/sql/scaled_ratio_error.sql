-- Scaled against recorded ratios, per year.
SELECT
    year(date)::INTEGER AS year,
    count(*) AS pairs,
    count(DISTINCT ticker) AS tickers,
    avg(scaled.pe_ratio) AS mean_scaled_pe,
    avg(recorded.pe_ratio) AS mean_recorded_pe,
    avg(100 * abs(scaled.pe_ratio - recorded.pe_ratio) / recorded.pe_ratio) AS mean_abs_error_pct
FROM {{scaled_ratio}} AS scaled JOIN {{load_ratio_history}} AS recorded USING (ticker, date)
WHERE isfinite(scaled.pe_ratio) AND scaled.pe_ratio > 0 AND recorded.pe_ratio > 0
GROUP BY ALL
