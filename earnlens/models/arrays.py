"""Helpers for converting time series to NumPy arrays inside tasks and aggregating the results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_series_arrays(months: DataFrame, **values: Column) -> DataFrame:
    """Return one row per ticker, with `month` and each of `values` as arrays sorted by month."""
    point = F.struct("month", *(value.alias(name) for name, value in values.items()))
    series = months.groupBy("ticker").agg(
        F.sort_array(F.collect_list(point)).alias("points")
    )
    return series.select(
        "ticker", "points.month", *(f"points.{name}" for name in values)
    )


def to_dense_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return _whole(column).flatten().to_numpy().reshape(len(column), -1)


def to_calendar_matrix(
    series: pa.RecordBatch | pa.Table, column_name: str, calendar: np.ndarray
) -> np.ndarray:
    """Pivot a `collect_series_arrays` column to tickers by `calendar` months, with NaN for gaps."""
    months = _whole(series["month"])
    row_indices = np.repeat(np.arange(len(months)), months.value_lengths().to_numpy())
    column_indices = calendar.searchsorted(months.flatten().to_numpy())
    matrix = np.full((len(months), len(calendar)), np.nan)
    matrix[row_indices, column_indices] = _whole(series[column_name]).flatten()
    return matrix


def sum_over_batches(
    df: DataFrame,
    statistic_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `statistic_fn` to each Arrow batch of `df` and sum the resulting arrays of `shape`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_stats = (statistic_fn(batch) for batch in batches if batch.num_rows)
        flat_sums = sum(batch_stats, np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(flat_sums)
        yield pa.record_batch(
            {"cell": nonzero_indices, "amount": flat_sums[nonzero_indices]}
        )

    partial_sums_df = df.mapInArrow(sum_partition, "cell bigint, amount double")
    cell_sums = (
        partial_sums_df.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
    return total


def _whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
