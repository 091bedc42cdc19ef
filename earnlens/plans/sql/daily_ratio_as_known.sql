-- Daily closes over the EPS that was public by then.
WITH days AS (
    SELECT ticker, ts::DATE AS trade_day, last(price ORDER BY ts, tick_id) AS close
    FROM {{usable_ticks}}
    GROUP BY ALL
)
SELECT
    days.*, date AS eps_date, eps_ttm, if(eps_ttm > 0, close / eps_ttm::DOUBLE, NULL) AS pe_ratio
FROM days
LEFT JOIN published_eps AS release
    ON release.ticker = days.ticker AND published_on < trade_day AND eps_ttm IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY days.ticker, trade_day ORDER BY date DESC, published_on DESC, release_id DESC
) = 1
