"""Cross-ticker comparisons at sector and market level."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.percentiles import percent_rank
from earnlens.analytics.series import (
    select_monthly_rows,
    value_at_month_offset,
    valued_months,
)
from earnlens.operators.lookup import Lookup
from earnlens.operators.medians import exact_median
from earnlens.session import materialize

# Implied earnings outside this range, as a percentage of the previous month, count as a jump.
_FALL_PERCENT, _RISE_PERCENT = 85, 115
# A jump beyond this factor in either direction is treated as a data error, not a basis change.
_MAX_BREAK_FACTOR = 2


def sector_valuation_rollup(valuations: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute coverage and the median and harmonic mean of positive ratios per sector and month."""
    ratio = F.col("ratio")
    monthly_rows = select_monthly_rows(valuations.select("ticker", "date", "pe_ratio"))
    sector_ratios = materialize(
        monthly_rows.join(symbols.select("ticker", "sector"), "ticker", "left").select(
            F.coalesce("sector", F.lit("unknown")).alias("own_sector"),
            "date",
            F.when(F.col("pe_ratio") > 0, F.col("pe_ratio").cast("double")).alias(
                "ratio"
            ),
        )
    )
    scopes = F.expr("stack(2, 'sector', own_sector, 'all', '*') AS (scope, sector)")
    scoped_ratios = sector_ratios.select(scopes, "date", ratio)
    group_keys = ["scope", "sector", "date"]
    totals = scoped_ratios.groupBy(group_keys).agg(
        F.count("*").alias("tickers"),
        F.count(ratio).alias("valued_tickers"),
        (F.count(ratio) / F.sum(1 / ratio)).alias("harmonic_pe"),
    )
    return totals.join(
        exact_median(scoped_ratios, group_keys, "ratio"), group_keys, "left"
    ).select(
        *group_keys,
        "tickers",
        "valued_tickers",
        F.col("median").alias("median_pe"),
        "harmonic_pe",
    )


def cheapest_in_sector(
    valuations: DataFrame, symbols: DataFrame, count: int = 5
) -> DataFrame:
    """Return the `count` lowest ratios per sector and month, including ties, and flag new entrants.

    Ranking distinct ratios instead of rows keeps the window small however many tickers tie.
    """
    sectors = symbols.filter(F.isnotnull("sector")).select("ticker", "sector")
    sector_ratios = valued_months(valuations.select("ticker", "date", "pe_ratio")).join(
        sectors, "ticker"
    )
    group_keys = ["sector", "date"]
    ratio_counts = sector_ratios.groupBy(*group_keys, "pe_ratio").agg(
        F.count("*").alias("tied")
    )
    peer_counts = ratio_counts.groupBy(group_keys).agg(F.sum("tied").alias("peers"))

    rank_window = Window.partitionBy(group_keys).orderBy("pe_ratio")
    lowest_ratios = ratio_counts.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= count)
    rank = (F.sum("tied").over(rank_window) - F.col("tied") + 1).cast("int")
    ranks = (
        lowest_ratios.withColumn("pe_rank", rank)
        .filter(F.col("pe_rank") <= count)
        .join(peer_counts, group_keys)
    )
    return (
        Lookup(ranks)
        .join(sector_ratios, [*group_keys, "pe_ratio"])
        .select(
            *group_keys,
            "ticker",
            "pe_ratio",
            "pe_rank",
            "peers",
            value_at_month_offset("month", -1).isNull().alias("newcomer"),
        )
    )


def earnings_basis_breaks(valuations: DataFrame) -> DataFrame:
    """Count jumps in implied earnings per month and flag suspected changes of earnings basis.

    A month is flagged when at least 20% of tickers jump in the same direction. Growth is compared
    by cross-multiplying decimals, so values on a threshold are classified without rounding error.
    """
    earnings_growth = _monthly_earnings_growth(valuations).filter(F.isnotnull("growth"))
    month_pairs = materialize(earnings_growth.select("date", "growth", "rose", "fell"))
    medians = exact_median(month_pairs, ["date"], "growth").withColumnRenamed(
        "median", "median_growth"
    )
    count_cols = ["pairs", "rises", "falls"]
    monthly_stats = _count_earnings_jumps(month_pairs).join(medians, "date")
    return monthly_stats.select("date", *count_cols, "median_growth", "suspected_break")


def rebase_ratio_history(valuations: DataFrame) -> DataFrame:
    """Restate monthly ratios on each ticker's latest earnings basis and recompute percentiles.

    Only months with a positive close and ratio are included. A ticker changes basis when its
    implied earnings jump in a month flagged by `earnings_basis_breaks`. The ratio is divided by
    `basis_factor`, the cumulative growth across all of the ticker's later basis changes.
    """
    earnings_growth = _monthly_earnings_growth(valuations)
    # Safe to broadcast: at most one row per calendar month.
    break_flags = F.broadcast(
        _count_earnings_jumps(earnings_growth).select("date", "suspected_break")
    )
    is_break = F.expr("suspected_break AND (rose OR fell) AND plausible")
    ticker_window = Window.partitionBy("ticker")
    future_window = ticker_window.orderBy(F.desc("date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    basis_factor = F.coalesce(
        F.product(F.when(is_break, F.col("growth"))).over(future_window), F.lit(1.0)
    )
    lower_count = F.rank().over(ticker_window.orderBy("rebased_pe")) - 1
    return (
        earnings_growth.join(break_flags, "date", "left")
        .select("ticker", "date", "pe_ratio", basis_factor.alias("basis_factor"))
        .withColumn(
            "rebased_pe", F.col("pe_ratio").cast("double") / F.col("basis_factor")
        )
        .withColumn(
            "rebased_percentile",
            percent_rank(lower_count, F.count("*").over(ticker_window)),
        )
    )


def _monthly_earnings_growth(valuations: DataFrame) -> DataFrame:
    """Compute month-over-month `growth` of implied earnings, null without a prior-month value."""
    current = F.col("later")
    previous = F.col("earlier")
    cross_products = {
        "later": F.col("close") * value_at_month_offset("pe_ratio", -1),
        "earlier": F.col("pe_ratio") * value_at_month_offset("close", -1),
    }
    is_plausible = (current <= previous * _MAX_BREAK_FACTOR) & (
        current * _MAX_BREAK_FACTOR >= previous
    )
    return (
        valued_months(valuations)
        .filter("close > 0")
        .withColumns(cross_products)
        .select(
            "ticker",
            "date",
            "pe_ratio",
            (current.cast("double") / previous.cast("double")).alias("growth"),
            (current * 100 > previous * _RISE_PERCENT).alias("rose"),
            (current * 100 < previous * _FALL_PERCENT).alias("fell"),
            is_plausible.alias("plausible"),
        )
    )


def _count_earnings_jumps(earnings_growth: DataFrame) -> DataFrame:
    counts = earnings_growth.groupBy("date").agg(
        F.count("rose").alias("pairs"),
        F.count_if("rose").alias("rises"),
        F.count_if("fell").alias("falls"),
    )
    return counts.withColumn(
        "suspected_break", F.greatest("rises", "falls") * 5 >= F.col("pairs")
    )
