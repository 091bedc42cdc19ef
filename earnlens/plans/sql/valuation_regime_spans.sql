-- Spells of cheap, fair and dear months.
WITH months AS (
    SELECT
        *,
        CASE
            WHEN 100 * lower_rows < 20 * history_rows THEN 'cheap'
            WHEN 100 * lower_rows > 80 * history_rows THEN 'dear'
            ELSE 'fair'
        END AS regime,
        month_no - row_number() OVER (PARTITION BY ticker, regime ORDER BY date) AS spell
    FROM {{ranks_against_past}}
    WHERE history_rows >= 36
), spans AS (
    SELECT
        ticker, min(date) AS first_month, max(date) AS last_month, regime,
        count(*)::INTEGER AS months, min(pe_ratio) AS min_pe, max(pe_ratio) AS max_pe
    FROM months
    GROUP BY ticker, regime, spell
)
SELECT spans.*, later.regime AS next_regime
FROM spans
LEFT JOIN months AS later
    ON later.ticker = spans.ticker AND later.date = last_month + INTERVAL 1 MONTH
