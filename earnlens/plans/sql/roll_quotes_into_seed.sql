-- History extended by the last quote of each finished month.
WITH history AS {{load_ratio_history}}
SELECT ticker, date, pe_ratio, pe_source FROM history
UNION ALL
SELECT ticker, date, pe_ratio, 'live'
FROM {{closing_ratios}} ANTI JOIN history USING (ticker, date)
