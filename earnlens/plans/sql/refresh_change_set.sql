-- The rows that a refresh adds or changes.
SELECT
    ticker,
    date,
    CASE
        WHEN old.id IS NULL THEN 'inserted'
        WHEN old.pe_ratio IS NOT NULL AND new.pe_ratio IS NULL THEN 'ratio_erased'
        WHEN old.pe_ratio IS NULL AND new.pe_ratio IS NOT NULL THEN 'ratio_filled'
        WHEN old.pe_ratio <> new.pe_ratio THEN 'ratio_changed'
        ELSE 'other'
    END AS change,
    old.close AS old_close,
    new.close AS new_close,
    old.pe_ratio AS old_pe,
    new.pe_ratio AS new_pe
FROM (
    SELECT * EXCLUDE updated_at FROM {{monthly_refresh}}
    EXCEPT
    SELECT * EXCLUDE (id, updated_at) FROM stored_valuations
) AS new
LEFT JOIN stored_valuations AS old USING (ticker, date)
