-- Stored against last published EPS, per year.
WITH releases AS (
    SELECT ticker, date, last(eps_ttm ORDER BY published_on, release_id) AS truth
    FROM published_eps
    WHERE eps_ttm IS NOT NULL
    GROUP BY ticker, date
), errors AS (
    SELECT year(date)::INTEGER AS year, 100 * (eps_ttm::DOUBLE / truth::DOUBLE - 1) AS error_pct
    FROM stored_valuations JOIN releases USING (ticker, date)
    WHERE eps_ttm > 0 AND truth > 0
)
SELECT
    year,
    count(*) AS pairs,
    count(*) FILTER (abs(error_pct) <= 5) AS close_pairs,
    median(error_pct) AS median_error_pct
FROM errors
GROUP BY year
