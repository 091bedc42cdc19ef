SELECT 'stopped' AS phase, * EXCLUDE id
FROM stored_valuations ANTI JOIN {{accepted_batches}} AS accepted USING (ticker, date)
UNION ALL BY NAME
SELECT 'resumed' AS phase, * FROM {{upsert_valuations}}
