-- Months whose last fetch differs from the first.
WITH dated AS (
    SELECT
        ticker,
        date_trunc('month', timezone(coalesce(zone.name, 'UTC'), bar_ts))::DATE AS date,
        bar_id,
        [if(isnan(x), NULL, x) FOR x IN [open, high, low, close, adj_close, volume]] AS bar
    FROM raw_bars LEFT JOIN pg_timezone_names() AS zone ON zone.name = tz_name
), editions AS (
    SELECT ticker, date, count(*) AS fetches, min_by(bar, bar_id) AS old, max_by(bar, bar_id) AS new
    FROM dated
    GROUP BY ALL
)
SELECT
    ticker,
    date,
    fetches,
    array_to_string(
        list_filter(
            ['open', 'high', 'low', 'close', 'adj_close', 'volume'],
            lambda name, place: old[place] IS DISTINCT FROM new[place]
        ),
        ','
    ) AS changed_columns,
    old[5] AS first_adj_close,
    new[5] AS last_adj_close,
    100 * (new[5] - old[5]) / nullif(abs(old[5]), 0) AS change_pct
FROM editions
WHERE old IS DISTINCT FROM new
