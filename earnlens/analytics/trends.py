"""Per-ticker trends in P/E ratio and earnings, and detection of gaps in their history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.analytics.series import (
    select_monthly_rows,
    value_at_month_offset,
    ticker_month_window,
    trailing_sum,
    valued_months,
)
from earnlens.functions.dates import is_month_start, month_from_number, month_number
from earnlens.functions.numbers import to_hundredths


def rolling_valuation_bands(
    valuations: DataFrame, months: int = 60, min_rows: int = 24
) -> DataFrame:
    """Compute the ratio's rolling mean, standard deviation and z-score over the trailing `months`.

    The sums are exact, so a constant ratio has a standard deviation of exactly 0 and a null
    z-score.
    """
    scaled_ratio = F.col("cents")
    row_count = F.col("window_rows")
    total = F.col("total")
    rolling_sums = (
        valued_months(valuations)
        .withColumn("cents", to_hundredths(F.col("pe_ratio")))
        .withColumns(
            {
                "window_rows": trailing_sum(F.lit(1), months).cast("int"),
                "total": trailing_sum(scaled_ratio, months),
                "squares": trailing_sum(
                    (scaled_ratio * scaled_ratio).cast("decimal(16,0)"), months
                ),
            }
        )
    )
    variance_numerator = row_count * F.col("squares") - total.cast(
        "decimal(18,0)"
    ) * total.cast("decimal(18,0)")
    stddev = (
        F.sqrt(
            F.try_divide(variance_numerator.cast("double"), row_count * (row_count - 1))
        )
        / 100
    )
    has_min_rows = row_count >= min_rows
    bands = rolling_sums.select(
        "ticker",
        "date",
        "pe_ratio",
        "window_rows",
        F.when(has_min_rows, total / (row_count * 100)).alias("mean_pe"),
        F.when(has_min_rows, stddev).alias("stddev_pe"),
    )
    return bands.withColumn(
        "z_score", F.expr("try_divide(pe_ratio - mean_pe, stddev_pe)")
    )


def cyclically_adjusted_ratio(
    valuations: DataFrame, months: int = 120, min_months: int = 96
) -> DataFrame:
    """Divide the close by the mean EPS of the trailing `months` to smooth out earnings cycles."""
    eps_count = F.col("eps_months")
    mean_eps = F.col("mean_eps")
    rolling_sums = select_monthly_rows(valuations).withColumns(
        {
            "eps_months": trailing_sum(F.isnotnull("eps_ttm").cast("int"), months).cast(
                "int"
            ),
            "total": trailing_sum((F.col("eps_ttm") * 10_000).cast("bigint"), months),
        }
    )
    rolling_means = rolling_sums.withColumn(
        "mean_eps",
        F.when(eps_count >= min_months, F.col("total") / (eps_count * 10_000)),
    )
    adjusted_pe = F.when(mean_eps > 0, F.col("close") / mean_eps).alias("adjusted_pe")
    return rolling_means.select("ticker", "date", "eps_months", "mean_eps", adjusted_pe)


def return_decomposition(valuations: DataFrame) -> DataFrame:
    """Decompose each one-year price change into a P/E multiple factor and an earnings factor."""
    close = F.col("close").cast("double")
    ratio = F.col("pe_ratio").cast("double")
    factors = (
        valued_months(valuations)
        .filter("close > 0")
        .select(
            "ticker",
            "date",
            (close / value_at_month_offset(close, -12)).alias("price_factor"),
            (ratio / value_at_month_offset(ratio, -12)).alias("multiple_factor"),
        )
    )
    return factors.dropna().withColumn(
        "earnings_factor", F.expr("price_factor / multiple_factor")
    )


def fill_ratio_from_last_eps(valuations: DataFrame, max_months: int = 12) -> DataFrame:
    """Impute each null ratio from its close and the EPS of the last row that had a ratio.

    The estimate is null if that row is more than `max_months` old or its EPS is not positive.
    """
    observation = F.when(F.isnotnull("pe_ratio"), F.struct("date", "eps_ttm"))
    history_window = (
        Window.partitionBy("ticker")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    null_ratio_rows = valuations.withColumn(
        "last", F.last(observation, ignorenulls=True).over(history_window)
    ).filter(F.isnull("pe_ratio"))
    is_recent = month_number("date") - month_number("last.date") <= max_months
    basis = F.when(is_recent & (F.col("last.eps_ttm") > 0), F.col("last"))
    return null_ratio_rows.select(
        "ticker",
        "date",
        basis["date"].alias("basis_date"),
        basis["eps_ttm"].alias("basis_eps"),
        (F.col("close").cast("double") / basis["eps_ttm"]).alias("estimated_pe"),
    )


def history_gaps(valuations: DataFrame) -> DataFrame:
    """Find runs of months within each ticker's date range that have no row or a null ratio.

    Gaps are derived from adjacent rows, which avoids generating a date spine.
    """
    month = F.col("month")
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    with_neighbours = valuations.withColumn("month", month_number("date")).withColumns(
        {
            "before": F.lag(month).over(ticker_window),
            "after": F.lead(month).over(ticker_window),
        }
    )
    # If a month's earliest row is dated mid-month, its first-of-month row is missing.
    current_gap_kind = F.when(
        is_month_start("date"), F.when(F.isnull("pe_ratio"), "no_ratio")
    ).when(~month.eqNullSafe(F.col("before")), "no_row")
    current_gap = _gap_struct(current_gap_kind, month, month)
    following_gap = _gap_struct(F.lit("no_row"), month + 1, F.col("after") - 1)
    intervals = with_neighbours.select(
        "ticker", F.inline(F.array(current_gap, following_gap))
    ).filter("kind IS NOT NULL AND first <= last")
    # Gaps and islands: end month minus cumulative length is constant across contiguous intervals.
    length = F.col("last") - F.col("first") + 1
    cumulative_length = F.sum(length).over(
        Window.partitionBy("ticker", "kind").orderBy("first")
    )
    runs = intervals.withColumn("run", F.col("last") - cumulative_length).groupBy(
        "ticker", "kind", "run"
    )
    return runs.agg(
        month_from_number(F.min("first")).alias("first_month"),
        month_from_number(F.max("last")).alias("last_month"),
        F.sum(length).cast("int").alias("months"),
    ).select("ticker", "first_month", "last_month", "kind", "months")


def frozen_ratio_runs(valuations: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which the price changed but the ratio did not.

    This would require earnings to track the price exactly, so a stale ratio was probably carried
    forward.
    """
    row_number = F.row_number().over(
        Window.partitionBy("ticker", "pe_ratio").orderBy("month")
    )
    runs = (
        valued_months(valuations)
        .withColumn("run", F.col("month") - row_number)
        .groupBy("ticker", "pe_ratio", "run")
        .agg(
            F.min("date").alias("first_month"),
            F.max("date").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
    )
    return runs.filter(
        (runs.months >= min_months) & (runs.min_close < runs.max_close)
    ).drop("run")


def valuation_drawdowns(valuations: DataFrame, min_drawdown_pct: int = 20) -> DataFrame:
    """Find drawdowns of at least `min_drawdown_pct` percent, with the ratio at peak and trough.

    A drawdown ends when the close regains its previous peak; `recovered_on` is null until then.
    """
    close, date = F.col("close"), F.col("date")
    monthly_prices = (
        select_monthly_rows(valuations)
        .filter(close > 0)
        .withColumn("at_record", close == F.max(close).over(ticker_month_window()))
        .withColumn(
            "peak_date",
            F.max(F.when(F.col("at_record"), date)).over(ticker_month_window()),
        )
        .withColumn("next_date", F.lead(date).over(ticker_month_window()))
    )
    drawdowns = monthly_prices.groupBy("ticker", "peak_date").agg(
        F.max(close).alias("peak"),
        F.min_by("pe_ratio", date).alias("peak_pe"),
        F.min(F.struct(close, date, "pe_ratio")).alias("trough"),
        F.max_by("next_date", date).alias("recovered_on"),
    )
    peak = F.col("peak")
    loss = F.col("peak") - F.col("trough.close")
    return drawdowns.filter(100 * loss >= min_drawdown_pct * peak).select(
        "ticker",
        "peak_date",
        F.col("trough.date").alias("trough_date"),
        "recovered_on",
        (100 * loss.cast("double") / peak).alias("fall_pct"),
        "peak_pe",
        F.col("trough.pe_ratio").alias("trough_pe"),
    )


def _gap_struct(kind: Column, first_month: Column, last_month: Column) -> Column:
    return F.struct(
        kind.alias("kind"), first_month.alias("first"), last_month.alias("last")
    )
