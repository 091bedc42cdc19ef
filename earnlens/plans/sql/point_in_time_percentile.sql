-- Each ratio's rank among its ticker's earlier ones.
SELECT
    ticker,
    date,
    pe_ratio,
    history_rows,
    100 * lower_rows / nullif(history_rows, 0) AS pe_percentile
FROM {{ranks_against_past}}
