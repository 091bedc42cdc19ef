-- Seed files in use against the backup.
SELECT
    ticker,
    count(*) FILTER (seed.pe_ratio = backup.pe_ratio) AS equal_dates,
    count(*) FILTER (seed.pe_ratio <> backup.pe_ratio) AS differing_dates,
    count(*) FILTER (backup.pe_ratio IS NULL) AS seed_only,
    count(*) FILTER (seed.pe_ratio IS NULL) AS backup_only,
    max(abs(seed.pe_ratio - backup.pe_ratio)) AS max_abs_diff
FROM {{seed_history}} AS seed FULL JOIN {{backup_history}} AS backup USING (ticker, date)
GROUP BY ticker
HAVING count(seed.pe_ratio) > 0
