-- Raw prices restated for the splits and dividends of later bars.
WITH dated AS (
    SELECT *, date_trunc('month', timezone(coalesce(zone.name, 'UTC'), bar_ts))::DATE AS date
    FROM raw_bars LEFT JOIN pg_timezone_names() AS zone ON zone.name = tz_name
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id DESC) = 1
), factors AS (
    SELECT
        bar.bar_id,
        product(
            if(isfinite(later.stock_splits) AND later.stock_splits > 0, 1 / later.stock_splits, 1)
        ) AS split_factor,
        product(
            CASE
                WHEN isfinite(later.close) AND 0 < later.dividends AND later.dividends < later.close
                    THEN 1 - later.dividends / later.close
                ELSE 1
            END
        ) AS dividend_factor
    FROM dated AS bar LEFT JOIN dated AS later ON later.ticker = bar.ticker AND later.date > bar.date
    GROUP BY bar.bar_id
), restated AS (
    SELECT
        ticker,
        date,
        split_factor,
        dividend_factor,
        if(isfinite(open), open * split_factor * dividend_factor, NULL) AS open,
        if(isfinite(high), high * split_factor * dividend_factor, NULL) AS high,
        if(isfinite(low), low * split_factor * dividend_factor, NULL) AS low,
        if(isfinite(close), close * split_factor * dividend_factor, NULL) AS close,
        adj_close
    FROM dated JOIN factors USING (bar_id)
)
SELECT
    * EXCLUDE adj_close,
    CASE
        WHEN isfinite(adj_close) AND adj_close > 0 AND isfinite(close) AND close > 0
            THEN adj_close / close
    END AS provider_ratio
FROM restated
