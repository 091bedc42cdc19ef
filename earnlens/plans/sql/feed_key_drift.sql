-- Keys and value types per feed and month.
SELECT
    feed_id,
    date_trunc('month', timezone('UTC', fetched_at))::DATE AS month_start,
    member.key AS key_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS entries,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen
FROM {{quote_entries}}, LATERAL json_each(entry) AS member
GROUP BY ALL
