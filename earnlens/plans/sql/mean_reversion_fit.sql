-- Each ticker's log ratio regressed on that of the month before.
SELECT
    ticker,
    count(*)::INTEGER AS pairs,
    regr_intercept(ln(ratio), ln(before)) AS intercept,
    regr_slope(ln(ratio), ln(before)) AS persistence,
    CASE WHEN persistence > 0 AND persistence < 1 THEN exp(intercept / (1 - persistence)) END
        AS long_run_pe,
    CASE WHEN persistence > 0 AND persistence < 1 THEN ln(0.5) / ln(persistence) END
        AS half_life_months
FROM {{month_pairs}}
GROUP BY ticker
HAVING count(*) >= 36 AND count(DISTINCT before) > 1
