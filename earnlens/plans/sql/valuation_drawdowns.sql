-- Falls of a fifth or more from a record close.
WITH months AS (
    SELECT ticker, date, close, pe_ratio FROM stored_valuations WHERE day(date) = 1 AND close > 0
), records AS (
    SELECT *, lead(date) OVER (PARTITION BY ticker ORDER BY date) AS recovered_on
    FROM (FROM months QUALIFY close = max(close) OVER (PARTITION BY ticker ORDER BY date))
)
SELECT
    ticker,
    peak.date AS peak_date,
    trough.date AS trough_date,
    recovered_on,
    100 * (1 - trough.close::DOUBLE / peak.close::DOUBLE) AS fall_pct,
    peak.pe_ratio AS peak_pe,
    trough.pe_ratio AS trough_pe
FROM records AS peak JOIN months AS trough USING (ticker)
WHERE trough.date > peak.date
    AND (recovered_on IS NULL OR trough.date < recovered_on)
    AND trough.close * 5 <= peak.close * 4
QUALIFY row_number() OVER (PARTITION BY ticker, peak.date ORDER BY trough.close, trough.date) = 1
