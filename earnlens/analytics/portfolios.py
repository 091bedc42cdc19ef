"""Backtests of portfolios formed by P/E ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.series import select_monthly_rows, value_at_month_offset

_NUM_PORTFOLIOS = 5


def value_portfolio_backtest(valuations: DataFrame) -> DataFrame:
    """Backtest equal-weighted quintile portfolios of positive P/E ratios, rebalanced monthly.

    Quintile 1 has the lowest ratios, and ties share a quintile. `entrants` counts holdings that
    were not in the quintile the previous month. Holdings with no close in the next month count as
    `unpriced` and have zero return. `wealth` is the cumulative product of the quintile's
    `month_growth`. The last month is excluded because it has no forward return yet.
    """
    monthly_prices = select_monthly_rows(valuations).filter("close > 0")
    last_month = monthly_prices.agg(F.max("date")).first()[0]

    matching_bounds = F.filter("floors", lambda bound: bound.ratio <= F.col("pe_ratio"))
    growth = value_at_month_offset("close", 1).cast("double") / F.col("close").cast(
        "double"
    )
    # The quintile bounds are safe to broadcast: one row per calendar month.
    holdings = (
        monthly_prices.join(
            F.broadcast(_quintile_lower_bounds(monthly_prices)), "date", "left"
        )
        .withColumn("quintile", F.array_max(matching_bounds).quintile)
        .withColumns({"was": value_at_month_offset("quintile", -1), "growth": growth})
        .filter(F.isnotnull("quintile") & (F.col("date") < F.lit(last_month)))
    )
    monthly_stats = holdings.groupBy("date", "quintile").agg(
        F.count("*").alias("holdings"),
        F.count_if(~F.col("quintile").eqNullSafe(F.col("was"))).alias("entrants"),
        F.count_if(F.isnull("growth")).alias("unpriced"),
        F.avg(F.coalesce("growth", F.lit(1.0))).alias("month_growth"),
    )
    cumulative_window = Window.partitionBy("quintile").orderBy("date")
    return monthly_stats.withColumn(
        "wealth", F.product("month_growth").over(cumulative_window)
    )


def _quintile_lower_bounds(monthly_prices: DataFrame) -> DataFrame:
    """Return each quintile's minimum ratio per date, ranking distinct ratios instead of rows."""
    ratio_counts = (
        monthly_prices.filter("pe_ratio > 0").groupBy("date", "pe_ratio").count()
    )
    date_window = Window.partitionBy("date")
    ranked = ratio_counts.withColumns(
        {
            "cheaper": F.sum("count").over(date_window.orderBy("pe_ratio"))
            - F.col("count"),
            "valued": F.sum("count").over(date_window),
        }
    )
    quintile = F.expr(f"int(1 + {_NUM_PORTFOLIOS} * cheaper DIV valued)").alias(
        "quintile"
    )
    lower_bounds = ranked.groupBy("date", quintile).agg(
        F.min("pe_ratio").alias("ratio")
    )
    return lower_bounds.groupBy("date").agg(
        F.collect_list(F.struct("quintile", "ratio")).alias("floors")
    )
