-- Monthly level and coverage per sector and overall.
WITH months AS (
    SELECT
        coalesce(sector, 'unknown') AS sector,
        date,
        if(pe_ratio > 0, pe_ratio::DOUBLE, NULL) AS ratio
    FROM stored_valuations LEFT JOIN symbols USING (ticker)
    WHERE day(date) = 1
)
SELECT
    scope, sector, date,
    count(*) AS tickers,
    count(ratio) AS valued_tickers,
    median(ratio) AS median_pe,
    count(ratio) / sum(1 / ratio) AS harmonic_pe
FROM (SELECT 'sector' AS scope, * FROM months UNION ALL SELECT 'all', '*', date, ratio FROM months)
GROUP BY ALL
