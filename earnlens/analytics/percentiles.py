"""P/E percentiles against a ticker's full history, its prior months only, or the whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.series import (
    select_monthly_rows,
    value_at_month_offset,
    ticker_month_window,
    valued_months,
)
from earnlens.functions.numbers import to_hundredths
from earnlens.operators.lookup import Lookup
from earnlens.operators.medians import exact_median
from earnlens.session import materialize

# Minimum number of prior months for a percentile to be meaningful.
MIN_HISTORY_MONTHS = 36

HORIZON_MONTHS = (12, 36, 60)

# Replaces null ratios so they sort last. Exceeds any stored ratio expressed in hundredths.
_SORT_LAST_SENTINEL = 10**8


def percent_rank(lower_count: Column, total_count: Column) -> Column:
    """Return the percent rank (0 to 100) from the count of lower rows. A single row gets 0."""
    return lower_count.cast("double") * 100 / F.greatest(total_count - 1, F.lit(1))


def ratio_percentile(valuations: DataFrame) -> DataFrame:
    """Compute each row's percentile within its ticker. Null ratios are counted and rank last."""
    ticker_window = Window.partitionBy("ticker")
    lower_count = F.rank().over(ticker_window.orderBy(F.asc_nulls_last("pe_ratio"))) - 1
    percentile = percent_rank(lower_count, F.count("*").over(ticker_window))
    return valuations.select(
        "ticker", "date", "pe_ratio", percentile.alias("pe_percentile")
    )


def ratio_percentile_pooled(valuations: DataFrame) -> DataFrame:
    """Compute each row's exact percentile across the whole table without a global sort.

    Rows are counted per distinct ratio, and the counts are accumulated in buckets of width 100.
    The column type allows 10,000 ratios per bucket and 20,000 buckets, which bounds both windows.
    """
    keyed_rows = valuations.withColumn(
        "cents",
        F.coalesce(to_hundredths(F.col("pe_ratio")), F.lit(_SORT_LAST_SENTINEL)),
    )
    counts = keyed_rows.groupBy("cents").agg(F.count("*").alias("rows"))
    counts = materialize(counts.withColumn("band", F.floor(F.col("cents") / 10_000)))

    row_count = F.col("rows")
    bucket_offsets = counts.groupBy("band").agg(
        (F.sum(F.sum(row_count)).over(Window.orderBy("band")) - F.sum(row_count)).alias(
            "below_band"
        ),
        F.sum(F.sum(row_count)).over(Window.partitionBy()).alias("total"),
    )
    lower_in_bucket = (
        F.sum(row_count).over(Window.partitionBy("band").orderBy("cents")) - row_count
    )
    percentile = percent_rank(F.col("below_band") + lower_in_bucket, F.col("total"))
    ranks = counts.join(F.broadcast(bucket_offsets), "band").withColumn(
        "pe_percentile", percentile
    )
    ranked = Lookup(ranks.select("cents", "pe_percentile")).join(keyed_rows, "cents")
    return ranked.select("ticker", "date", "pe_ratio", "pe_percentile")


def point_in_time_percentile(valuations: DataFrame) -> DataFrame:
    """Rank each positive monthly ratio against the ticker's prior months, avoiding look-ahead."""
    percentile = F.try_divide(F.col("lower_rows") * 100, "history_rows").alias(
        "pe_percentile"
    )
    ranked = _with_historical_rank(valued_months(valuations))
    return ranked.select("ticker", "date", "pe_ratio", "history_rows", percentile)


def with_regime(monthly_rows: DataFrame) -> DataFrame:
    """Add a `regime` column to the output of `select_monthly_rows`.

    The regime is `cheap` (bottom quintile of prior months), `dear` (top quintile) or `fair`. It is
    null if the month has no positive ratio, or too few prior months have one.
    """
    is_eligible = (F.col("pe_ratio") > 0) & (
        F.col("history_rows") >= MIN_HISTORY_MONTHS
    )
    regime = F.when(is_eligible, _classify_regime()).alias("regime")
    return _with_historical_rank(monthly_rows).select(*monthly_rows.columns, regime)


def valuation_regime_spans(valuations: DataFrame) -> DataFrame:
    """Find runs of consecutive `cheap` (bottom quintile), `dear` (top quintile) or `fair` months."""
    ranked = _with_historical_rank(valued_months(valuations))
    # Gaps and islands: month number minus row number within the regime is constant over a run.
    row_number = F.row_number().over(
        Window.partitionBy("ticker", "regime").orderBy("month")
    )
    regime_months = (
        ranked.filter(F.col("history_rows") >= MIN_HISTORY_MONTHS)
        .withColumn("regime", _classify_regime())
        .withColumn("next_regime", value_at_month_offset("regime", 1))
        .withColumn("spell", F.col("month") - row_number)
    )
    spans = regime_months.groupBy("ticker", "regime", "spell").agg(
        F.min("date").alias("first_month"),
        F.max("date").alias("last_month"),
        F.count("*").cast("int").alias("months"),
        F.min("pe_ratio").alias("min_pe"),
        F.max("pe_ratio").alias("max_pe"),
        F.max_by("next_regime", "month").alias("next_regime"),
    )
    return spans.select(
        "ticker",
        "first_month",
        "last_month",
        "regime",
        "months",
        "min_pe",
        "max_pe",
        "next_regime",
    )


def forward_return_by_percentile(valuations: DataFrame) -> DataFrame:
    """Summarise one-, three- and five-year forward returns by point-in-time P/E decile."""
    forward_prices = (
        F.struct(
            F.lit(horizon).alias("horizon_months"),
            value_at_month_offset("price", horizon).alias("later"),
        )
        for horizon in HORIZON_MONTHS
    )
    lower_count = F.col("lower_rows")
    history_count = F.col("history_rows")
    monthly_prices = select_monthly_rows(valuations).withColumn(
        "price", F.col("close").cast("double")
    )
    ranked = _with_historical_rank(
        monthly_prices.withColumn("ahead", F.array(*forward_prices)).filter(
            "pe_ratio > 0"
        )
    )
    decile = F.least(F.floor(lower_count * 10 / history_count) + 1, F.lit(10)).cast(
        "int"
    )
    forward_returns = materialize(
        ranked.filter((history_count >= MIN_HISTORY_MONTHS) & (F.col("price") > 0))
        .withColumn("decile", decile)
        .select("decile", "price", F.inline("ahead"))
        .filter("later > 0")
        .selectExpr("decile", "horizon_months", "100 * (later / price - 1) AS gain")
    )
    group_keys = ["decile", "horizon_months"]
    totals = forward_returns.groupBy(group_keys).agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("gain") < 0).alias("losses"),
        F.avg("gain").alias("mean_return_pct"),
    )
    medians = exact_median(forward_returns, group_keys, "gain").withColumnRenamed(
        "median", "median_return_pct"
    )
    return totals.join(medians, group_keys)


def _classify_regime() -> Column:
    lower_count = F.col("lower_rows")
    history_count = F.col("history_rows")
    tail_regime = F.when(lower_count * 5 < history_count, "cheap").when(
        lower_count * 5 > history_count * 4, "dear"
    )
    return tail_regime.otherwise("fair")


def _with_historical_rank(monthly_rows: DataFrame) -> DataFrame:
    """Add counts of the ticker's prior positive ratios and of those below the current ratio.

    The collected history holds one integer per calendar month and is never shuffled.
    """
    history_window = ticker_month_window().rangeBetween(Window.unboundedPreceding, -1)
    ratio = F.col("pe_ratio")
    scaled_ratios = monthly_rows.withColumn(
        "cents", F.when(ratio > 0, to_hundredths(ratio).cast("int"))
    )
    return scaled_ratios.withColumn(
        "past", F.collect_list("cents").over(history_window)
    ).select(
        *monthly_rows.columns,
        F.size("past").cast("bigint").alias("history_rows"),
        F.size(
            F.filter("past", lambda prior_ratio: prior_ratio < F.col("cents"))
        ).alias("lower_rows"),
    )
