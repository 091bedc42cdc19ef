-- Monthly bars restated for splits and dividends.
SELECT
    date,
    ticker,
    nullif(open * (adj_close / nullif(bar.close, 0)), 'NaN') AS open,
    nullif(high * (adj_close / nullif(bar.close, 0)), 'NaN') AS high,
    nullif(low * (adj_close / nullif(bar.close, 0)), 'NaN') AS low,
    adj_close AS close,
    volume
FROM {{provider_bars}} AS bar
