-- Each ticker's newest row.
SELECT * EXCLUDE id FROM stored_valuations QUALIFY date = max(date) OVER (PARTITION BY ticker)
