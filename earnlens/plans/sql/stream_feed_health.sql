-- Outcomes per feed and UTC day.
SELECT
    feed_id,
    timezone('UTC', fetched_at)::DATE AS fetch_day,
    count(*) AS responses,
    count(*) FILTER (outcome = 'ok') AS ok,
    count(*) FILTER (outcome = 'no_response') AS no_response,
    count(*) FILTER (outcome = 'http_error') AS http_error,
    count(*) FILTER (outcome = 'not_json') AS not_json,
    count(*) FILTER (outcome = 'bad_body') AS bad_body,
    count(*) FILTER (outcome = 'no_data') AS no_data,
    ok = 0 AS alert
FROM {{triage_quote_responses}}
GROUP BY feed_id, fetch_day
