-- The stored valuations with the relation `sent`, which the including statement defines, on top.
SELECT date, ticker, open, high, low, close, volume, pe_ratio, eps_ttm, pe_source, updated_at
FROM sent
UNION ALL
SELECT * EXCLUDE id FROM stored_valuations ANTI JOIN sent USING (ticker, date)
