-- Priced months without a ratio.
SELECT ticker, date, pe_source FROM {{build_valuations}} WHERE pe_ratio IS NULL
