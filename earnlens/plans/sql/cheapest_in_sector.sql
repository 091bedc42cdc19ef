-- The five lowest ratios per sector and month.
WITH cheapest AS (
    SELECT
        sector, date, ticker, pe_ratio,
        (rank() OVER (PARTITION BY sector, date ORDER BY pe_ratio))::INTEGER AS pe_rank,
        count(*) OVER (PARTITION BY sector, date) AS peers
    FROM {{valued_months}} JOIN symbols USING (ticker)
    WHERE sector IS NOT NULL
    QUALIFY pe_rank <= 5
)
SELECT
    *,
    NOT EXISTS (
        FROM cheapest AS past
        WHERE past.ticker = own.ticker AND past.date = own.date - INTERVAL 1 MONTH
    ) AS newcomer
FROM cheapest AS own
