-- The outcome of every snapshot.
SELECT
    snapshot_id,
    feed_id,
    fetched_at,
    CASE
        WHEN status IS NULL THEN 'no_response'
        WHEN status BETWEEN 400 AND 599 THEN 'http_error'
        WHEN NOT regexp_matches(coalesce(content_type, ''), 'json|javascript') THEN 'not_json'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_array_length(document, '$.data') > 0 THEN 'ok'
        ELSE 'no_data'
    END AS outcome,
    if(outcome = 'ok', json_array_length(document, '$.data'), 0)::INTEGER AS entry_count
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM quote_responses)
