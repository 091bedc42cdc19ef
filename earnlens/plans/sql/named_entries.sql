-- Entries with their upper-cased name and their first truthy value.
WITH chosen AS (
    SELECT
        *,
        'null|false|""|\[\]|\{\}|-?0(\.0*)?' AS falsy,
        [
            member FOR member IN json_extract(entry, ['indexSymbol', 'index'])
            IF NOT regexp_full_match(member, falsy)
        ][1] AS name,
        [
            member FOR member IN json_extract(entry, ['pe', 'trailingPE', 'PE'])
            IF NOT regexp_full_match(member, falsy)
        ][1] AS ratio
    FROM {{quote_entries}}
)
SELECT
    feed_id, snapshot_id, fetched_at, place,
    upper(name ->> '$') AS symbol,
    ratio ->> '$' AS ratio_text
FROM chosen
WHERE json_type(name) = 'VARCHAR'
