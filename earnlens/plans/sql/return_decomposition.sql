-- One-year price changes as multiple times earnings.
WITH months AS (SELECT * FROM {{valued_months}} WHERE close > 0)
SELECT
    later.ticker,
    later.date,
    later.close::DOUBLE / earlier.close::DOUBLE AS price_factor,
    later.pe_ratio::DOUBLE / earlier.pe_ratio::DOUBLE AS multiple_factor,
    price_factor / multiple_factor AS earnings_factor
FROM months AS later
JOIN months AS earlier ON earlier.ticker = later.ticker AND earlier.month_no = later.month_no - 12
