-- The log of four monthly runs. Stored rows count as the writes of an earliest run.
WITH runs AS (
    SELECT
        make_date(2025, month, 1) AS day,
        make_timestamptz(2025, month, 1, 6, 0, 0, 'UTC') AS run_ts
    FROM range(3, 7) AS months(month)
), live AS (
    SELECT run_ts, ticker, date, pe_ratio
    FROM runs JOIN {{nonzero_quotes}} ON date = day AND fetched_at <= run_ts
    QUALIFY row_number() OVER (
        PARTITION BY run_ts, ticker ORDER BY fetched_at DESC, snapshot_id DESC
    ) = 1
), quoted AS (
    SELECT run_ts, bars.*, if(live.ticker IS NULL, history.pe_ratio, live.pe_ratio) AS pe_ratio
    FROM runs
    JOIN {{adjusted_bars}} AS bars ON bars.date BETWEEN day - INTERVAL 20 YEAR AND day
    LEFT JOIN live USING (run_ts, ticker, date)
    LEFT JOIN {{load_ratio_history}} AS history USING (ticker, date)
), unrounded AS (
    SELECT *, if(pe_ratio > 0, round_even(close / pe_ratio * 10000, 0) / 10000, NULL) AS eps_ttm
    FROM quoted
), judged AS (
    SELECT
        *, bool_and(close IS NOT NULL AND overflows = []) OVER (PARTITION BY run_ts, ticker) AS ok
    FROM {{rounded_rows}}
), writes AS (
    SELECT *, lag(run_ts) OVER key IS NOT NULL AS existed, lag(pe_ratio) OVER key AS old_ratio
    FROM (
        SELECT run_ts, ticker, date, pe_ratio FROM judged WHERE ok
        UNION ALL
        SELECT TIMESTAMPTZ '-infinity', ticker, date, pe_ratio FROM stored_valuations
    )
    WINDOW key AS (PARTITION BY ticker, date ORDER BY run_ts)
)
SELECT
    run.run_ts,
    run.ticker,
    if(ok, 'written', 'refused') AS status,
    count(*) FILTER (writes.run_ts = run.run_ts AND NOT existed) AS inserted,
    count(*) FILTER (writes.run_ts = run.run_ts AND existed) AS replaced,
    count(old_ratio) FILTER (writes.run_ts = run.run_ts AND pe_ratio IS NULL) AS ratios_erased,
    count(DISTINCT date) AS table_rows
FROM (SELECT DISTINCT run_ts, ticker, ok FROM judged) AS run
LEFT JOIN writes ON writes.ticker = run.ticker AND writes.run_ts <= run.run_ts
GROUP BY ALL
