-- Each ticker's five most correlated peers on its feed.
WITH pairs AS {{peer_comovement}}, candidates AS (
    SELECT ticker_a AS ticker, ticker_b AS peer, * FROM pairs
    UNION ALL
    SELECT ticker_b, ticker_a, * FROM pairs
)
SELECT
    ticker,
    (row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer))::INTEGER AS position,
    peer,
    feed_id,
    shared_months,
    correlation
FROM candidates
WHERE correlation IS NOT NULL
QUALIFY position <= 5
