"""Monthly prices, built from the provider's bars or aggregated from trades."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from earnlens.functions.dates import to_local_date, utc_midnight, month_start, utc_day
from earnlens.functions.numbers import is_finite, is_positive, nan_to_null
from earnlens.operators.lookup import Lookup
from earnlens.operators.selection import keep_last
from earnlens.settings import Run
from earnlens.sources.schemas import VALUATION_KEY

PRICE_COLUMNS = ["date", "ticker", "open", "high", "low", "close", "volume"]
TRADE_ORDER_TYPE = "decimal(36,0)"

_SAMPLE_FRACTION = 0.01
# Fewer trades than this do not justify a separate task.
_MIN_SKEWED_TRADES = 10_000


def normalize_bars(raw_bars: DataFrame) -> DataFrame:
    """Convert provider column names to snake case, drop extra columns and replace NaN with null."""
    renamed = raw_bars.toDF(
        *(name.lower().replace(" ", "_") for name in raw_bars.columns)
    )
    price_columns = ("open", "high", "low", "close", "adj_close")
    cleaned = (nan_to_null(F.col(name)).alias(name) for name in price_columns)
    return renamed.select("bar_id", "ticker", "bar_ts", "tz_name", *cleaned, "volume")


def align_to_month(
    rows: DataFrame, time: str, tz_column: str | None = None
) -> DataFrame:
    """Add `date`, the first day of the month in which column `time` falls.

    Timestamps are converted to the time zone in `tz_column`, or UTC by default: midnight on the
    first in Tokyo is still the previous month in UTC. Dates and naive timestamps are used as is.
    """
    if tz_column is not None:
        day = to_local_date(rows.sparkSession, time, tz_column)
    elif isinstance(rows.schema[time].dataType, TimestampType):
        day = utc_day(time)
    else:
        day = F.col(time).cast("date")
    return rows.withColumn("date", month_start(day))


def scan_price_window(raw_bars: DataFrame, run: Run) -> DataFrame:
    """Return all fetched bars for the run's tickers whose local month is in the run's window."""
    start = utc_midnight(run.first_month)
    end = utc_midnight(run.month)
    bar_ts = F.col("bar_ts")
    # UTC offsets are under a day, so a wider filter on the stored column can be pushed down to the
    # scan, and only bars near the window boundaries need their local month checked.
    coarse_filter = bar_ts.between(start - timedelta(days=1), end + timedelta(days=32))
    is_interior = bar_ts.between(start + timedelta(days=1), end)
    bars = align_to_month(
        run.restrict(normalize_bars(raw_bars)).filter(coarse_filter),
        "bar_ts",
        "tz_name",
    )
    return bars.filter(is_interior | in_window(run))


def scan_prices_for_keys(raw_bars: DataFrame, run: Run, keys: Lookup) -> DataFrame:
    """Return the bars of `scan_price_window` whose `ticker` and month (`date`) are in `keys`.

    The months and ticker range are pushed down to the scan, then a semi-join matches exact keys.
    """
    bounds = keys.table.agg(F.collect_set("date"), F.min("ticker"), F.max("ticker"))
    months, min_ticker, max_ticker = bounds.first()
    coarse_filter = _may_fall_in_months(F.col("bar_ts"), months) & F.col(
        "ticker"
    ).between(min_ticker, max_ticker)
    return keys.join(
        scan_price_window(raw_bars, run).filter(coarse_filter),
        VALUATION_KEY,
        "left_semi",
    )


def in_window(run: Run) -> Column:
    """Check whether a row's `date` is one of the months that the run builds."""
    return F.col("date").between(run.first_month, run.day)


def keep_latest_fetch(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by ticker and month, keeping the whole row from the latest fetch."""
    return keep_last(bars.drop("bar_ts", "tz_name"), VALUATION_KEY, ["bar_id"])


def adjust_prices(bars: DataFrame) -> DataFrame:
    """Adjust prices for splits and dividends using the factor implied by the adjusted close."""
    factor = F.try_divide("adj_close", "close")
    scaled = {
        name: nan_to_null(F.col(name) * factor) for name in ("open", "high", "low")
    }
    return bars.withColumns(scaled | {"close": F.col("adj_close")}).select(
        PRICE_COLUMNS
    )


def monthly_prices(bars: DataFrame) -> DataFrame:
    """Return one adjusted bar per ticker and month from the output of `scan_price_window`."""
    return adjust_prices(keep_latest_fetch(bars))


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Keep trades with a finite, positive price and add their month as `date`. Duplicates remain."""
    return align_to_month(ticks.filter(is_positive(F.col("price"))), "ts")


def scan_tick_window(ticks: DataFrame, run: Run) -> DataFrame:
    """Return trades for the run's tickers from its first month through the run date."""
    start, end = (
        F.lit(day).cast("timestamp_ntz")
        for day in (run.first_month, run.day + timedelta(days=1))
    )
    return run.restrict(ticks).filter((F.col("ts") >= start) & (F.col("ts") < end))


def monthly_ohlcv(ticks: DataFrame) -> DataFrame:
    """Deduplicate trades and aggregate them into monthly OHLCV bars.

    A month's trades are shuffled to one task, which deduplicates them and emits a single row. Only
    skewed months are split across tasks, and their partial bars are merged by ticker and month.
    """
    return finalize_bars(
        partial_bars(filter_valid_ticks(_repartition_by_month(ticks).distinct()))
    )


def partial_bars(trades: DataFrame) -> DataFrame:
    """Aggregate deduplicated `filter_valid_ticks` output into mergeable partial bars."""
    return (
        _with_trade_order(trades)
        .groupBy(VALUATION_KEY)
        .agg(
            F.min_by("price", "trade_order").alias("open"),
            F.max_by("price", "trade_order").alias("close"),
            F.min("trade_order").alias("first_trade"),
            F.max("trade_order").alias("last_trade"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
            F.sum(F.zeroifnull("qty")).alias("volume"),
            F.count("*").alias("tick_count"),
        )
    )


def merge_partial_bars(parts: DataFrame) -> DataFrame:
    """Merge `partial_bars` built from disjoint sets of trades into one per ticker and month."""
    return parts.groupBy(VALUATION_KEY).agg(
        F.min_by("open", "first_trade").alias("open"),
        F.max_by("close", "last_trade").alias("close"),
        *(F.min(name).alias(name) for name in ("first_trade", "low")),
        *(F.max(name).alias(name) for name in ("last_trade", "high")),
        *(F.sum(name).alias(name) for name in ("volume", "tick_count")),
    )


def finalize_bars(parts: DataFrame) -> DataFrame:
    """Drop the first and last trade sort keys from `partial_bars` output."""
    return parts.select(*PRICE_COLUMNS, "tick_count")


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Return the last trade price per ticker and day."""
    trades = _with_trade_order(filter_valid_ticks(ticks))
    by_day = trades.groupBy("ticker", F.col("ts").cast("date").alias("trade_day"))
    return by_day.agg(F.max_by("price", "trade_order").alias("close"))


def adjust_for_actions(raw_bars: DataFrame) -> DataFrame:
    """Back-adjust each month's raw prices for the splits and dividends reported in later bars.

    `provider_ratio` is the provider's adjusted close divided by the computed one, so 1 if they match.
    """
    bars = keep_latest_fetch(
        align_to_month(raw_bars.drop("volume"), "bar_ts", "tz_name")
    )
    close = F.col("close")
    split = F.col("stock_splits")
    dividend = F.col("dividends")
    has_valid_dividend = is_positive(close) & (dividend > 0) & (dividend < close)
    monthly_factors = {
        "split_factor": F.when(is_positive(split), 1 / split),
        "dividend_factor": F.when(has_valid_dividend, 1 - dividend / close),
    }
    newest_first = Window.partitionBy("ticker").orderBy(F.desc("date"))
    later_months = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    factors = {
        name: F.coalesce(F.product(expr).over(later_months), F.lit(1.0))
        for name, expr in monthly_factors.items()
    }
    total_factor = F.col("split_factor") * F.col("dividend_factor")
    adjusted_prices = {
        name: F.when(is_finite(F.col(name)), F.col(name) * total_factor)
        for name in ("open", "high", "low", "close")
    }
    ratio = F.when(
        is_positive(F.col("adj_close")) & is_positive(close), F.col("adj_close") / close
    )
    adjusted = bars.withColumns(factors).withColumns(adjusted_prices)
    return adjusted.select(
        *VALUATION_KEY, *factors, *adjusted_prices, ratio.alias("provider_ratio")
    )


def _repartition_by_month(ticks: DataFrame) -> DataFrame:
    """Repartition trades by ticker and month, spreading skewed months evenly across partitions.

    Duplicates stay co-located. Sizes are estimated in an extra pass over the keys, which affects
    only the partitioning, never the result.
    """
    # After this shuffle each task keeps its trades in two hash tables, and partitions are uneven.
    max_partitions = 4 * int(
        ticks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    month_hash = F.xxhash64("ticker", month_start(F.col("ts").cast("date")))
    sampled = ticks.select(month_hash.alias("month"), "tick_id").sample(
        _SAMPLE_FRACTION, seed=1
    )
    id_counts = sampled.groupBy("month", "tick_id").count()
    sizes = id_counts.rollup("month").agg(
        (F.sum("count") / _SAMPLE_FRACTION).alias("trades"),
        (F.max("count") / _SAMPLE_FRACTION).alias("copies"),
    )
    largest = sizes.orderBy(F.desc("trades"), F.asc_nulls_first("month")).take(
        2 * max_partitions + 1
    )
    if not largest:
        return ticks
    total, *months = largest
    num_partitions = min(max_partitions, math.ceil(total.trades / _MIN_SKEWED_TRADES))
    skew_threshold = total.trades / num_partitions / 2
    # A trade with this many duplicates is better deduplicated map-side, before any shuffle.
    if total.copies > skew_threshold:
        return ticks
    is_skewed = month_hash.isin(
        [row.month for row in months if row.trades > skew_threshold]
    )
    partition_key = F.when(is_skewed, F.xxhash64(*ticks.columns)).otherwise(month_hash)
    # Keeping the partition key as a column lets Spark deduplicate without another shuffle.
    return ticks.repartition(num_partitions, partition_key).withColumn(
        "place", partition_key
    )


def _with_trade_order(trades: DataFrame) -> DataFrame:
    """Add `trade_order`, a sort key that orders a month's trades by time and then by id.

    The key is the microsecond of the month followed by 20 digits, enough for any id. Unlike a
    struct it is fixed-width, so Spark uses hash aggregation instead of sorting the trades.
    """
    # `timestampdiff` would use the session time zone, in which some local times do not exist.
    elapsed = F.col("ts") - F.col("date").cast("timestamp_ntz")
    microsecond = (elapsed * 1_000_000).cast("bigint").cast("decimal(13,0)")
    sort_key = microsecond * Decimal(10**20) + F.col("tick_id")
    return trades.withColumn("trade_order", sort_key.cast(TRADE_ORDER_TYPE))


def _may_fall_in_months(timestamp: Column, months: Iterable[date]) -> Column:
    """Check whether `timestamp` may be in `months` in any time zone. Adjacent ranges are merged."""
    ranges = []
    for month in sorted(months):
        start = utc_midnight(month) - timedelta(days=1)
        end = utc_midnight(month) + timedelta(days=32)
        if ranges and start <= ranges[-1][1]:
            start, _ = ranges.pop()
        ranges.append((start, end))
    return reduce(or_, (timestamp.between(*bounds) for bounds in ranges), F.lit(False))
