-- Each ticker's last quote of the run's month.
SELECT ticker, date, pe_ratio, 'live' AS pe_source, snapshot_id, fetched_at
FROM {{nonzero_quotes}}
WHERE date = DATE '2025-06-01' AND fetched_at <= TIMESTAMPTZ '2025-06-16 06:00:00+00'
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC, snapshot_id DESC) = 1
