-- Each ticker's newest year-over-year row, before and after the staged batches.
WITH phases AS (
    (
        WITH valuations AS (FROM stored_valuations)
        SELECT 'before' AS phase, changes.*, pe_source
        FROM {{yearly_changes}} AS changes JOIN valuations USING (ticker, date)
    )
    UNION ALL
    (
        WITH valuations AS {{upsert_valuations}}
        SELECT 'after', changes.*, pe_source
        FROM {{yearly_changes}} AS changes JOIN valuations USING (ticker, date)
    )
)
SELECT * FROM phases QUALIFY date = max(date) OVER (PARTITION BY phase, ticker)
