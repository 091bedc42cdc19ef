-- Each ticker's last real quote of every month before that of the run.
SELECT ticker, date, last(pe_ratio ORDER BY fetched_at, snapshot_id) AS pe_ratio
FROM {{nonzero_quotes}}
WHERE date < DATE '2025-06-01' AND pe_ratio IS NOT NULL
GROUP BY ticker, date
