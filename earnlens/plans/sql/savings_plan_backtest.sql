-- Monthly savings followed by their balance of cash, with the return found by bisection.
WITH deposits AS (
    SELECT
        stored.ticker, plan, date, close::DOUBLE AS close,
        plan = 'steady' OR regime IS DISTINCT FROM 'dear' AS buys,
        row_number() OVER (PARTITION BY stored.ticker, plan ORDER BY date) AS paid_in,
        date_diff('month', date, max(date) OVER (PARTITION BY stored.ticker)) / 12 AS age
    FROM (SELECT *, unnest(['steady', 'wait_when_dear']) AS plan FROM stored_valuations) AS stored
    LEFT JOIN {{valuation_regime_spans}} AS spans
        ON spans.ticker = stored.ticker AND date BETWEEN first_month AND last_month
    WHERE day(date) = 1 AND close > 0
), spending AS (
    SELECT *, if(buys, paid_in - lag(paid_in, 1, 0) OVER alike, 0) AS spent
    FROM deposits
    WINDOW alike AS (PARTITION BY ticker, plan, buys ORDER BY date)
), totals AS (
    SELECT
        ticker, plan,
        count(*)::INTEGER AS deposits,
        (count(*) FILTER (buys))::INTEGER AS purchases,
        (count(*) - sum(spent))::DOUBLE AS cash,
        cash + sum(spent / close) * arg_max(close, date) AS final_value,
        list(age) AS ages
    FROM spending
    GROUP BY ticker, plan
)
SELECT * EXCLUDE ages, if(deposits > 1, exp(list_reduce(
    [512 * 0.5 ** step FOR step IN range(64)],
    lambda rate, step: if(
        list_sum([exp(least(rate * age, 700)) FOR age IN ages]) > final_value,
        rate - step,
        rate + step
    ),
    0::DOUBLE
)), NULL) AS yearly_factor
FROM totals
