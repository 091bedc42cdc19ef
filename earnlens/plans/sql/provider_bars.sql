-- The last fetched bar of each ticker and local month, unadjusted, with NaN as null.
WITH dated AS (
    SELECT *, date_trunc('month', timezone(coalesce(zone.name, 'UTC'), bar_ts))::DATE AS date
    FROM raw_bars LEFT JOIN pg_timezone_names() AS zone ON zone.name = tz_name
)
SELECT
    date,
    ticker,
    if(isnan(open), NULL, open) AS open,
    if(isnan(high), NULL, high) AS high,
    if(isnan(low), NULL, low) AS low,
    if(isnan(close), NULL, close) AS close,
    if(isnan(adj_close), NULL, adj_close) AS adj_close,
    volume
FROM dated
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
