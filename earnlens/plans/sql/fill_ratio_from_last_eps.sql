-- Missing ratios estimated from the last known EPS.
SELECT
    ticker,
    date,
    if(usable, known_date, NULL) AS basis_date,
    if(usable, known_eps, NULL) AS basis_eps,
    close::DOUBLE / basis_eps::DOUBLE AS estimated_pe
FROM (
    SELECT
        own.*,
        known.date AS known_date,
        known.eps_ttm AS known_eps,
        known.eps_ttm > 0 AND date_diff('month', known.date, own.date) <= 12 AS usable
    FROM (FROM stored_valuations WHERE pe_ratio IS NULL) AS own
    ASOF LEFT JOIN (FROM stored_valuations WHERE pe_ratio IS NOT NULL) AS known
        ON known.ticker = own.ticker AND known.date < own.date
)
