"""Detect inputs revised after they first arrived, which cause a refresh to rewrite past months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.operators import prices
from earnlens.sources.schemas import VALUATION_KEY

_BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")


def find_bar_revisions(raw_bars: DataFrame) -> DataFrame:
    """Return months whose last fetched bar differs from the first, with the columns that changed."""
    bars = prices.align_to_month(prices.normalize_bars(raw_bars), "bar_ts", "tz_name")
    versions = bars.groupBy(VALUATION_KEY).agg(
        F.count("*").alias("fetches"),
        *(F.min_by(name, "bar_id").alias(f"first_{name}") for name in _BAR_VALUES),
        *(F.max_by(name, "bar_id").alias(f"last_{name}") for name in _BAR_VALUES),
    )
    changed_columns = (
        F.when(F.expr(f"first_{n} IS DISTINCT FROM last_{n}"), n) for n in _BAR_VALUES
    )
    return versions.select(
        *VALUATION_KEY,
        "fetches",
        F.concat_ws(",", *changed_columns).alias("changed_columns"),
        "first_adj_close",
        "last_adj_close",
        _change_pct("first_adj_close", "last_adj_close").alias("change_pct"),
    ).filter("changed_columns != ''")


def find_eps_restatements(releases: DataFrame) -> DataFrame:
    """Return periods whose latest published EPS differs from the originally published value."""
    release = F.struct("published_on", "release_id", "eps_ttm")
    versions = (
        releases.filter(F.isnotnull("eps_ttm"))
        .groupBy(VALUATION_KEY)
        .agg(F.min(release).alias("first"), F.max(release).alias("last"))
    )
    return versions.filter("first.eps_ttm != last.eps_ttm").select(
        *VALUATION_KEY,
        F.col("first.eps_ttm").alias("first_eps"),
        F.col("last.eps_ttm").alias("last_eps"),
        _change_pct("first.eps_ttm", "last.eps_ttm").alias("change_pct"),
        F.col("last.published_on").alias("restated_on"),
        F.datediff("last.published_on", "first.published_on").alias("days_later"),
    )


def _change_pct(before_column: str, after_column: str) -> Column:
    """Return the percent change: positive for a rise even from a negative base, null from zero."""
    before = F.col(before_column).cast("double")
    after = F.col(after_column).cast("double")
    return F.try_divide(100 * (after - before), F.abs(before))
