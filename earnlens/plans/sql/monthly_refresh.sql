-- The table after a refresh.
WITH unrounded AS {{build_valuations}}, sent AS {{accepted_tickers}}
SELECT * FROM {{upserted_table}}
