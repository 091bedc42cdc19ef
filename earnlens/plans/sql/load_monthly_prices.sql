-- Twenty years of adjusted monthly prices.
SELECT * FROM {{adjusted_bars}} WHERE date BETWEEN DATE '2005-06-16' AND DATE '2025-06-16'
