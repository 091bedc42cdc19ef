"""Exact medians for groups of any size.

Spark's `median` buffers all of a group's values in one task. This module instead uses a histogram
to find a narrow range containing the median, refines that range until it has few rows, and sorts
only its distinct values. No pass shuffles more than the histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.operators.lookup import Lookup

_NUM_BINS = 256
_MAX_SORT_ROWS = 200_000


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, max_sort_rows: int = _MAX_SORT_ROWS
) -> DataFrame:
    """Compute the `median` of the finite doubles in `column` for each key with at least one value.

    An even count uses the mean of the two middle values. Keys must not be null. `df` is scanned at
    least twice, so it should be cheap to read.
    """
    keys = list(keys)
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    values = df.select(*keys, F.col(column).alias("value")).filter(value.isNotNull())

    narrowed = values
    bin_expr = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _NUM_BINS / 8)
    while True:
        bounds = Lookup(_find_median_bounds(narrowed, keys, bin_expr))
        # Clamping values to the bounds does not change the median.
        clamped = F.least(F.greatest(value, low), high)
        narrowed = bounds.join(values, keys).withColumn("value", clamped)
        if bounds.table.filter(F.col("unsorted") > max_sort_rows).isEmpty():
            break
        inner_bin = F.floor((value - low) / (high - low) * _NUM_BINS)
        bin_expr = (
            F.when(value == low, -1)
            .when(value == high, _NUM_BINS + 1)
            .otherwise(inner_bin)
        )
    return _find_median_bounds(narrowed, keys, value).select(
        *keys, ((low + high) / 2).alias("median")
    )


def with_median_of_others(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add each row's leave-one-out count (`others`) and median of `column` (`median_of_others`).

    Excluding one value shifts the median by at most one rank, so only the values adjacent to the
    group median are needed. Keys and values must not be null, and `df` should be cheap to read.
    """
    keys = list(keys)
    value = F.col(column)
    median = F.col("median")
    size = F.col("size")
    with_median = Lookup(exact_median(df, keys, column)).join(df, keys)
    group_stats = with_median.groupBy(*keys, "median").agg(
        F.count("*").alias("size"),
        F.count_if(value < median).alias("below"),
        F.count_if(value > median).alias("above"),
        F.max(F.when(value < median, value)).alias("next_below"),
        F.min(F.when(value > median, value)).alias("next_above"),
    )

    def value_at(rank: Column) -> Column:
        lower = F.when(rank <= F.col("below"), F.col("next_below"))
        return lower.when(rank > size - F.col("above"), F.col("next_above")).otherwise(
            median
        )

    def other_value_at(rank: Column) -> Column:
        return F.when(value <= value_at(rank), value_at(rank + 1)).otherwise(
            value_at(rank)
        )

    others_median = F.when(
        size > 1,
        (other_value_at(F.floor(size / 2)) + other_value_at(F.ceil(size / 2))) / 2,
    )
    new_columns = (size - 1).alias("others"), others_median.alias("median_of_others")
    return Lookup(group_stats).join(df, keys).select(*df.columns, *new_columns)


def _find_median_bounds(
    values: DataFrame, keys: list[str], bin_expr: Column
) -> DataFrame:
    """Return `low` and `high` bounds on each key's two middle values, using order-preserving bins.

    `unsorted` counts the rows between the bounds. It is 0 if the bounds are those two values.
    """
    bins = values.groupBy(*keys, bin_expr.alias("bin")).agg(
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    size = F.col("size")
    bin_min = F.col("least")
    bin_max = F.col("most")
    key_window = Window.partitionBy(keys)
    total = F.sum(size).over(key_window)
    cumulative = F.sum(size).over(
        key_window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    )
    bins = bins.withColumns(
        {
            "has_lower": F.ceil(total / 2).between(cumulative - size + 1, cumulative),
            "has_upper": (F.floor(total / 2) + 1).between(
                cumulative - size + 1, cumulative
            ),
        }
    )
    has_lower = F.col("has_lower")
    has_upper = F.col("has_upper")
    has_both = has_lower & has_upper
    return bins.groupBy(keys).agg(
        F.max(F.when(has_both, bin_min).when(has_lower, bin_max)).alias("low"),
        F.max(F.when(has_both, bin_max).when(has_upper, bin_min)).alias("high"),
        F.max(F.when(has_both & (bin_min < bin_max), size).otherwise(0)).alias(
            "unsorted"
        ),
    )
