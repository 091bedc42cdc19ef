-- Each valued month with the ratio of the calendar month before it.
WITH months AS {{valued_months}}
SELECT later.ticker, later.date, later.pe_ratio::DOUBLE AS ratio, earlier.pe_ratio::DOUBLE AS before
FROM months AS later
JOIN months AS earlier ON earlier.ticker = later.ticker AND earlier.month_no = later.month_no - 1
