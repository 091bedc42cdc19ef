-- Quotes that leap from the one before.
SELECT
    ticker, snapshot_id, fetched_at, pe_ratio,
    lag(snapshot_id) OVER quotes AS previous_snapshot_id,
    lag(pe_ratio) OVER quotes AS previous_pe
FROM {{extract_live_ratios}}
WHERE pe_ratio > 0
WINDOW quotes AS (PARTITION BY ticker ORDER BY fetched_at, snapshot_id)
QUALIFY pe_ratio / previous_pe > 1.25 OR pe_ratio / previous_pe < 0.8
