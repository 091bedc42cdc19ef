-- Each tracked ticker's ratio in every usable snapshot.
SELECT snapshot_id, ticker, fetched_at, pe_ratio FROM {{symbol_quotes}} JOIN symbols USING (symbol)
