-- The last quotes of finished months against recorded history, per month.
WITH errors AS (
    SELECT date, 100 * (live.pe_ratio / history.pe_ratio - 1) AS error_pct
    FROM {{closing_ratios}} AS live JOIN {{load_ratio_history}} AS history USING (ticker, date)
    WHERE live.pe_ratio > 0 AND history.pe_ratio > 0
)
SELECT
    date,
    count(*) AS pairs,
    count(*) FILTER (abs(error_pct) <= 5) AS close_pairs,
    median(error_pct) FILTER (isfinite(error_pct)) AS median_error_pct
FROM errors
GROUP BY date
