-- The stored valuations under today's rules.
WITH earliest AS (
    SELECT * EXCLUDE id, date_trunc('month', date)::DATE AS first_day
    FROM stored_valuations
    QUALIFY row_number() OVER (PARTITION BY ticker, first_day ORDER BY date) = 1
), recorded AS (
    SELECT ticker, date AS first_day, try_cast(pe_ratio::VARCHAR AS DECIMAL(8, 2)) AS fitting, pe_source
    FROM {{load_ratio_history}}
    WHERE fitting IS NOT NULL
), repaired AS (
    SELECT
        earliest.*,
        if(earliest.pe_source = 'scaled', fitting, pe_ratio) AS ratio,
        coalesce(
            if(earliest.pe_source = 'scaled', recorded.pe_source, earliest.pe_source), 'unavailable'
        ) AS label,
        if(ratio > 0, round_even(close::DOUBLE / ratio::DOUBLE * 10000, 0) / 10000, NULL) AS implied,
        CASE
            WHEN earliest.pe_source = 'scaled' OR eps_ttm IS NULL
                THEN try_cast(implied::VARCHAR AS DECIMAL(10, 4))
            ELSE eps_ttm
        END AS eps
    FROM earliest LEFT JOIN recorded USING (ticker, first_day)
)
SELECT
    first_day AS date,
    ticker, open, high, low, close, volume,
    ratio AS pe_ratio,
    eps AS eps_ttm,
    label AS pe_source,
    CASE
        WHEN (first_day, ratio, eps, label) IS DISTINCT FROM (date, pe_ratio, eps_ttm, pe_source)
            THEN TIMESTAMPTZ '2025-06-16 06:00:00+00'
        ELSE updated_at
    END AS updated_at
FROM repaired
