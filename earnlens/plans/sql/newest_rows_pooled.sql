-- The twelve newest rows of the whole table.
SELECT
    ticker, date, close, pe_ratio,
    (row_number() OVER (ORDER BY date DESC, ticker))::INTEGER AS position
FROM stored_valuations
QUALIFY position <= 12
