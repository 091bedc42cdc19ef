-- Size and range of each series that a run loads.
WITH history AS {{load_ratio_history}}, dates AS (
    SELECT ticker, 'bars' AS series, date FROM {{load_monthly_prices}}
    UNION SELECT ticker, 'history', date FROM history
    UNION SELECT ticker, 'combined', date FROM history
    UNION SELECT ticker, 'combined', date FROM {{current_live_ratio}}
)
SELECT ticker, series, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date
FROM dates
GROUP BY ticker, series
