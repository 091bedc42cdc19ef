-- Daily alerts, found by comparing every quote with its ticker's whole history.
WITH sides AS (
    SELECT
        quote.*,
        CASE
            WHEN 10 * count(*) FILTER (past.pe_ratio::DOUBLE < quote.pe_ratio) >= 9 * count(*)
                THEN 'dear'
            WHEN 10 * count(*) FILTER (past.pe_ratio::DOUBLE > quote.pe_ratio) >= 9 * count(*)
                THEN 'cheap'
        END AS side
    FROM {{extract_live_ratios}} AS quote JOIN stored_valuations AS past USING (ticker)
    WHERE quote.pe_ratio > 0 AND past.pe_ratio > 0
    GROUP BY snapshot_id, ticker, fetched_at, quote.pe_ratio
    HAVING count(*) >= 36
)
SELECT
    ticker,
    timezone('UTC', fetched_at)::DATE AS alert_day,
    side,
    count(*) OVER (PARTITION BY ticker, alert_day, side) AS quotes,
    snapshot_id, fetched_at, pe_ratio
FROM sides
WHERE side IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ticker, alert_day, side ORDER BY fetched_at, snapshot_id
) = 1
