-- Every rule that a staged row breaks.
WITH checked AS (
    SELECT
        *,
        ['overflow_' || name FOR name IN overflows] || [
            if(date IS NULL, 'null_date', NULL),
            if(ticker IS NULL, 'null_ticker', NULL),
            if(updated_at IS NULL, 'null_updated_at', NULL),
            if(close IS NULL AND NOT list_contains(overflows, 'close'), 'null_close', NULL),
            if(
                count(ticker || date) OVER (PARTITION BY batch_id, ticker, date) > 1,
                'repeated_key',
                NULL
            )
        ] AS rules
    FROM {{rounded_staged_rows}}
)
SELECT row_id, unnest(list_distinct(rules)) AS rule, batch_id, ticker, date FROM checked
