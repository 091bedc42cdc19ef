-- Every valued month with the number of its ticker's earlier, and earlier and lower, ones.
WITH months AS {{valued_months}}
SELECT
    own.ticker, own.date, own.month_no, own.close, own.pe_ratio,
    count(past.date) AS history_rows,
    count(*) FILTER (past.pe_ratio < own.pe_ratio) AS lower_rows
FROM months AS own LEFT JOIN months AS past ON past.ticker = own.ticker AND past.date < own.date
GROUP BY ALL
