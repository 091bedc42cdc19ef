-- Periods whose last published EPS differs from the first.
SELECT
    ticker,
    date,
    first(eps_ttm ORDER BY published_on, release_id) AS first_eps,
    last(eps_ttm ORDER BY published_on, release_id) AS last_eps,
    100 * (last_eps - first_eps) / nullif(abs(first_eps), 0) AS change_pct,
    max(published_on) AS restated_on,
    (max(published_on) - min(published_on))::INTEGER AS days_later
FROM published_eps
WHERE eps_ttm IS NOT NULL
GROUP BY ticker, date
HAVING first_eps <> last_eps
