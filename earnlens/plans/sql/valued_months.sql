-- Stored rows on the first of a month with a positive ratio.
SELECT *, year(date) * 12 + month(date) AS month_no
FROM stored_valuations
WHERE day(date) = 1 AND pe_ratio > 0
