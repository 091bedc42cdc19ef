-- The objects in the data of each usable snapshot.
WITH bodies AS (
    SELECT DISTINCT snapshot_id, feed_id, fetched_at, json_extract(body, '$.data[*]') AS data
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM quote_responses)
    WHERE snapshot_id IN (SELECT snapshot_id FROM {{triage_quote_responses}} WHERE outcome = 'ok')
)
SELECT *
FROM (
    SELECT * EXCLUDE data, generate_subscripts(data, 1) AS place, unnest(data) AS entry FROM bodies
)
WHERE json_type(entry) = 'OBJECT'
