-- The table after every quote has updated its own month.
WITH unrounded AS (
    SELECT
        * REPLACE (coalesce(volume, 0) AS volume),
        if(pe_ratio > 0, round_even(close / pe_ratio * 10000, 0) / 10000, NULL) AS eps_ttm,
        'live' AS pe_source,
        fetched_at AS updated_at
    FROM {{nonzero_quotes}} JOIN {{load_monthly_prices}} USING (ticker, date)
), sent AS (
    SELECT *
    FROM {{rounded_rows}} AS quote
    WHERE close IS NOT NULL AND overflows = [] AND NOT EXISTS (
        FROM stored_valuations AS old
        WHERE (old.ticker, old.date, old.pe_source) = (quote.ticker, quote.date, 'live')
            AND old.updated_at > quote.updated_at
    )
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at DESC, snapshot_id DESC
    ) = 1
)
SELECT * FROM {{upserted_table}}
