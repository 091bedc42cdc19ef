-- Each ticker's history, wholly from its seed file or wholly from the backup.
WITH seeds AS {{seed_history}}
SELECT *, 'csv' AS origin FROM seeds
UNION ALL
SELECT *, 'backup' FROM {{backup_history}} WHERE ticker NOT IN (SELECT ticker FROM seeds)
