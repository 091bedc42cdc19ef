-- Three or more consecutive months with one ratio but more than one close.
WITH marked AS (
    SELECT
        *,
        (month_no - 1, pe_ratio) IS DISTINCT FROM lag((month_no, pe_ratio)) OVER series AS starts
    FROM {{valued_months}}
    WINDOW series AS (PARTITION BY ticker ORDER BY date)
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY ticker ORDER BY date) AS run FROM marked
)
SELECT
    ticker, pe_ratio, min(date) AS first_month, max(date) AS last_month,
    count(*)::INTEGER AS months, min(close) AS min_close, max(close) AS max_close
FROM numbered
GROUP BY ticker, pe_ratio, run
HAVING months >= 3 AND count(DISTINCT close) > 1
