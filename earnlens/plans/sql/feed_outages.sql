-- Runs of failed responses per feed.
WITH ordered AS (
    SELECT
        *,
        lead(fetched_at) OVER feed AS next_fetch,
        count(*) FILTER (outcome = 'ok') OVER feed AS successes
    FROM {{triage_quote_responses}}
    WINDOW feed AS (PARTITION BY feed_id ORDER BY fetched_at, snapshot_id)
)
SELECT
    first(snapshot_id ORDER BY fetched_at, snapshot_id) AS first_snapshot_id,
    feed_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failed_at,
    last(next_fetch ORDER BY fetched_at, snapshot_id) AS recovered_at,
    count(*) AS failures,
    first(outcome ORDER BY fetched_at, snapshot_id) AS first_outcome
FROM ordered
WHERE outcome <> 'ok'
GROUP BY feed_id, successes
