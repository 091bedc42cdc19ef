-- Whether each ticker's seed file is used.
WITH lines AS (
    SELECT ticker, list(outcome) AS outcomes, count(*) FILTER (outcome = 'kept') AS kept
    FROM {{scan_ratio_csv}}
    GROUP BY ticker
), headers AS (
    SELECT ticker, fields FROM {{seed_fields}} WHERE line_no = 1
), backups AS (
    SELECT ticker, count(*) AS pairs FROM backup_pairs GROUP BY ticker
)
SELECT
    ticker,
    CASE
        WHEN ratio_files.ticker IS NULL THEN 'missing'
        WHEN content IS NULL THEN 'unreadable'
        WHEN strlen(content) <= 100 THEN 'too_small'
        WHEN NOT list_has_all(coalesce(fields, []), ['date', 'pe_ratio', 'pe_source'])
            THEN 'missing_column'
        WHEN list_contains(outcomes, 'too_many_fields') THEN 'too_many_fields'
        WHEN list_contains(outcomes, 'bad_date') THEN 'bad_date'
        WHEN kept > 0 THEN 'ok'
        ELSE 'no_valid_row'
    END AS verdict,
    strlen(content) AS size_bytes,
    coalesce(kept, 0) AS kept_lines,
    coalesce(len(outcomes) - kept, 0) AS dropped_lines,
    coalesce(pairs, 0) AS backup_rows
FROM ratio_files
FULL JOIN backups USING (ticker)
LEFT JOIN headers USING (ticker)
LEFT JOIN lines USING (ticker)
