"""Backtests of monthly dollar-cost averaging into a ticker, with and without P/E-based timing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.percentiles import with_regime
from earnlens.analytics.series import select_monthly_rows

# Iteration limit and convergence tolerance for Newton's method, which needs fewer than ten
# iterations here. Failing to converge within the limit raises an error.
_NEWTON_STEPS, _SETTLED = 100, 1e-11


def savings_plan_backtest(valuations: DataFrame) -> DataFrame:
    """Backtest plans that deposit 1 in each month with a price and invest all cash at the close.

    The `steady` plan buys every month. `wait_when_dear` skips months that are expensive relative
    to the ticker's prior history. `final_value` is the remaining `cash` plus the units valued at
    the last close. `yearly_factor` is the annual money-weighted growth factor, and is null for a
    single deposit.

    No running balance is needed: each deposit is invested at its plan's next purchase price. Both
    plans are therefore computed with window functions over a single shuffle by ticker.
    """
    regime_months = with_regime(
        select_monthly_rows(valuations.select("ticker", "date", "close", "pe_ratio"))
    )
    plans = F.expr("stack(2, 'steady', true, 'wait_when_dear', NOT regime <=> 'dear')")
    deposits = regime_months.filter("close > 0").select(
        "ticker", "month", F.col("close").cast("double"), plans.alias("plan", "buys")
    )
    forward_window = Window.partitionBy("ticker", "plan").orderBy(F.desc("month"))
    purchase_price = F.last(
        F.when(F.col("buys"), F.col("close")), ignorenulls=True
    ).over(forward_window)
    deposit_growth = deposits.withColumns(
        {
            "growth": F.first("close").over(forward_window) / purchase_price,
            "age": (F.first("month").over(forward_window) - F.col("month")) / 12,
        }
    )
    deposit_value = F.coalesce("growth", F.lit(1.0))
    is_before_last = F.col("age") > 0
    totals = deposit_growth.groupBy("ticker", "plan").agg(
        F.count("*").cast("int").alias("deposits"),
        F.count_if("buys").cast("int").alias("purchases"),
        F.count_if(F.isnull("growth")).cast("double").alias("cash"),
        F.sum(deposit_value).alias("final_value"),
        # Exclude the last deposit: it is worth 1 at any rate of return, so after a near-total loss
        # it would dominate the sum and the other deposits would lose precision.
        F.sum(F.when(is_before_last, deposit_value)).alias("earlier_value"),
        F.collect_list(F.when(is_before_last, F.col("age"))).alias("ages"),
    )
    annual_factor = F.when(
        F.col("deposits") > 1, yearly_factor(F.col("ages"), F.col("earlier_value"))
    )
    return totals.withColumn("yearly_factor", annual_factor).drop(
        "earlier_value", "ages"
    )


def yearly_factor(ages: Column, target_value: Column) -> Column:
    """Solve `sum(x ** age for age in ages) == target_value` for `x`. All inputs must be positive.

    The log of the sum is convex and increasing in `log(x)`, so Newton's method in log space
    converges from any initial guess.
    """

    def make_state(rate: Column, step: Column) -> Column:
        return F.struct(rate.alias("rate"), step.alias("step"))

    def run_newton_step(rate: Column) -> Column:
        # Log-sum-exp trick: scale every term by the largest one to avoid overflow.
        def step_with_pivot(pivot: Column) -> Column:
            def accumulate_sums(sums: Column, age: Column) -> Column:
                term = F.exp(rate * (age - pivot))
                return F.array(sums[0] + term, sums[1] + age * term)

            def update_rate(sums: Column) -> Column:
                step = (
                    (rate * pivot + F.log(sums[0] / target_value)) * sums[0] / sums[1]
                )
                return make_state(rate - step, step)

            return F.aggregate(ages, F.lit([0.0, 0.0]), accumulate_sums, update_rate)

        pivot = F.when(rate > 0, F.array_max(ages)).otherwise(F.array_min(ages))
        return F.transform(F.array(pivot), step_with_pivot)[0]

    def has_converged(state: Column) -> Column:
        return F.abs(state.step) < _SETTLED

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_NEWTON_STEPS)),
        make_state(F.lit(0.0), F.lit(1.0)),
        lambda state, _: F.when(has_converged(state), state).otherwise(
            run_newton_step(state.rate)
        ),
        lambda state: F.when(has_converged(state), F.exp(state.rate)).otherwise(
            F.raise_error("a money-weighted return did not converge")
        ),
    )
