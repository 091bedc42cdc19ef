"""Helpers for per-ticker monthly time series that may have missing months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from earnlens.functions.dates import is_month_start, month_number


def select_monthly_rows(valuations: DataFrame) -> DataFrame:
    """Keep rows dated on the first of a month and add the month number as `month`."""
    return valuations.filter(is_month_start("date")).withColumn(
        "month", month_number("date")
    )


def valued_months(valuations: DataFrame) -> DataFrame:
    """Keep monthly rows with a positive ratio, since only those are meaningful for valuation."""
    return select_monthly_rows(valuations).filter("pe_ratio > 0")


def ticker_month_window() -> WindowSpec:
    """Return a window over `select_monthly_rows` output, partitioned by ticker, ordered by month."""
    return Window.partitionBy("ticker").orderBy("month")


def value_at_month_offset(value: Column | str, offset: int) -> Column:
    """Return `value` exactly `offset` calendar months ahead, or null if that month has no row.

    A negative `offset` looks back.
    """
    return F.first(value).over(ticker_month_window().rangeBetween(offset, offset))


def trailing_sum(value: Column, window_months: int) -> Column:
    """Sum an integer or decimal `value` over the trailing `window_months` calendar months.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums makes the cost
    independent of the frame width.
    """
    running_total, total_before_window = (
        F.zeroifnull(
            F.sum(value).over(
                ticker_month_window().rangeBetween(Window.unboundedPreceding, frame_end)
            )
        )
        for frame_end in (0, -window_months)
    )
    return running_total - total_before_window
