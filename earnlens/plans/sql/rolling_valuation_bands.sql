-- Mean, spread and z-score over the trailing five years.
SELECT
    ticker, date, pe_ratio,
    (count(*) OVER recent)::INTEGER AS window_rows,
    if(window_rows >= 24, avg(pe_ratio::DOUBLE) OVER recent, NULL) AS mean_pe,
    CASE
        WHEN window_rows < 24 THEN NULL
        WHEN min(pe_ratio) OVER recent = max(pe_ratio) OVER recent THEN 0
        ELSE stddev_samp(pe_ratio) OVER recent
    END AS stddev_pe,
    (pe_ratio - mean_pe) / nullif(stddev_pe, 0) AS z_score
FROM {{valued_months}}
WINDOW recent AS (PARTITION BY ticker ORDER BY month_no RANGE 59 PRECEDING)
