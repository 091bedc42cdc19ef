-- Each feed's last response and last success.
SELECT
    feed_id,
    max(fetched_at) AS last_fetched_at,
    last(outcome ORDER BY fetched_at, snapshot_id) AS last_outcome,
    max(fetched_at) FILTER (outcome = 'ok') AS last_ok_at,
    last_outcome != 'ok' AS down
FROM {{triage_quote_responses}}
GROUP BY feed_id
