-- Each trade with a finite, positive price, once, with its month.
SELECT DISTINCT *, date_trunc('month', ts)::DATE AS date
FROM ticks
WHERE isfinite(price) AND price > 0
