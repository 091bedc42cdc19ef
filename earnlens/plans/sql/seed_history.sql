-- The last kept line per date of each seed file in use.
SELECT ticker, date, pe_ratio, pe_source
FROM {{scan_ratio_csv}}
WHERE outcome = 'kept' AND ticker IN (SELECT ticker FROM {{ratio_file_audit}} WHERE verdict = 'ok')
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY line_no DESC) = 1
