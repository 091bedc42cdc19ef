-- The table's newest row, and each ticker's recent year-over-year rows.
(SELECT 'latest' AS view_kind, * EXCLUDE id FROM stored_valuations ORDER BY date DESC, ticker LIMIT 1)
UNION ALL BY NAME
SELECT
    'recent_yoy' AS view_kind,
    date,
    ticker,
    price AS close,
    pe_current AS pe_ratio,
    pe_1y_ago,
    pe_change_pct
FROM {{recent_yoy}}
