-- Quotes other than zero, with their UTC month.
SELECT *, date_trunc('month', timezone('UTC', fetched_at))::DATE AS date
FROM {{extract_live_ratios}}
WHERE pe_ratio IS DISTINCT FROM 0
