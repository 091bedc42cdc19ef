-- Each feed's daily last quotes against the median of the other feeds.
WITH says AS (
    SELECT
        feed_id,
        symbol,
        timezone('UTC', fetched_at)::DATE AS day,
        last(pe_ratio ORDER BY fetched_at, snapshot_id) AS ratio
    FROM {{symbol_quotes}}
    WHERE pe_ratio > 0
    GROUP BY ALL
), gaps AS (
    SELECT own.feed_id, 100 * (own.ratio / median(other.ratio) - 1) AS gap
    FROM says AS own JOIN says AS other USING (symbol, day)
    WHERE own.feed_id <> other.feed_id
    GROUP BY own.feed_id, symbol, day, own.ratio
    HAVING count(*) >= 2
)
SELECT
    feed_id,
    count(*) AS comparisons,
    count(*) FILTER (abs(gap) > 5) AS outliers,
    avg(gap) FILTER (abs(gap) <= 5) AS usual_bias_pct,
    max(abs(gap)) AS worst_gap_pct
FROM gaps
GROUP BY feed_id
