-- Feed names that match no symbol.
SELECT
    symbol AS feed_name,
    count(DISTINCT snapshot_id) AS snapshots,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    EXISTS (FROM symbols WHERE symbols.symbol = trim(entry.symbol, ' ')) AS matches_when_trimmed
FROM {{named_entries}} AS entry ANTI JOIN symbols USING (symbol)
GROUP BY symbol
