-- The table with published EPS. The ratio is rounded in whole numbers, which is exact.
WITH releases AS (
    SELECT ticker, date, last(eps_ttm ORDER BY published_on, release_id) AS published
    FROM published_eps
    WHERE eps_ttm IS NOT NULL
    GROUP BY ticker, date
), joined AS (
    SELECT
        *,
        (close * 100)::HUGEINT * 10000 AS p,
        (published * 10000)::HUGEINT AS q,
        CASE WHEN q > 0
            THEN try_cast((sign(p) * ((2 * abs(p) + q) // (2 * q)))::BIGINT * 0.01 AS DECIMAL(8, 2))
        END AS exact
    FROM stored_valuations LEFT JOIN releases USING (ticker, date)
)
SELECT
    date, ticker, open, high, low, close, volume,
    coalesce(exact, pe_ratio) AS pe_ratio,
    coalesce(published, eps_ttm) AS eps_ttm,
    if(exact IS NULL, pe_source, 'actual') AS pe_source,
    updated_at
FROM joined
