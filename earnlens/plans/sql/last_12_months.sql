-- Each ticker's twelve newest rows.
SELECT
    ticker, date, close, pe_ratio,
    (row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INTEGER AS position
FROM stored_valuations
QUALIFY position <= 12
