"""Build valuation rows: monthly prices with their P/E ratio, its source and the implied EPS."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.functions.numbers import earnings_per_share, is_positive
from earnlens.operators.selection import keep_last
from earnlens.settings import ACTUAL, SCALED, UNAVAILABLE
from earnlens.sources.schemas import VALUATION_COLUMNS, VALUATION_KEY, VALUATION_TYPES

RATIO_COLUMNS = ["ticker", "date", "pe_ratio", "pe_source"]


def enrich_with_ratio(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join each bar to the ratio and source recorded for its exact date.

    Ratios are not forward-filled, and those without a matching bar are dropped.
    """
    return prices.join(history.select(RATIO_COLUMNS), VALUATION_KEY, "left")


def outer_join_history(prices: DataFrame, history: DataFrame) -> DataFrame:
    """Full-outer-join prices to history, flagging the rows that have a bar as `priced`."""
    return prices.withColumn("priced", F.lit(True)).join(history, VALUATION_KEY, "full")


def override_with_live(df: DataFrame, live: DataFrame) -> DataFrame:
    """Overwrite the ratio and source wherever a live row matches, even if its ratio is null."""
    ratio = F.struct("pe_ratio", "pe_source")
    joined = df.join(
        live.select(*VALUATION_KEY, ratio.alias("live")), VALUATION_KEY, "left"
    )
    overrides = {
        name: F.nvl2("live", f"live.{name}", name) for name in ("pe_ratio", "pe_source")
    }
    return joined.withColumns(overrides).drop("live")


def with_implied_eps(df: DataFrame) -> DataFrame:
    """Add `eps_ttm`, the earnings per share implied by the close and a positive ratio."""
    return df.withColumn(
        "eps_ttm", earnings_per_share(F.col("close"), F.col("pe_ratio"))
    )


def with_provenance(df: DataFrame, run_time: datetime) -> DataFrame:
    """Fill in missing sources, set `updated_at` to the run time and select the output columns."""
    with_metadata = df.fillna({"pe_source": UNAVAILABLE}).withColumn(
        "updated_at", F.lit(run_time)
    )
    return with_metadata.select(VALUATION_COLUMNS)


def build_valuations(
    prices: DataFrame, history: DataFrame, live: DataFrame, run_time: datetime
) -> DataFrame:
    """Build one unrounded valuation row per bar. A live ratio takes precedence over history.

    Prices and history are already partitioned by ticker and date, so the joins reshuffle neither.
    """
    return finalize_valuations(enrich_with_ratio(prices, history), live, run_time)


def finalize_valuations(
    enriched: DataFrame, live: DataFrame, run_time: datetime
) -> DataFrame:
    """Apply the steps of `build_valuations` that depend on the run time."""
    return with_provenance(
        with_implied_eps(override_with_live(enriched, live)), run_time
    )


def append_live(
    history: DataFrame, live: DataFrame, live_wins: bool = True
) -> DataFrame:
    """Union history and live rows into one series, deduplicated by ticker and date."""
    history_rows = history.select(*RATIO_COLUMNS, F.lit(not live_wins).alias("wins"))
    live_rows = live.select(*RATIO_COLUMNS, F.lit(live_wins).alias("wins"))
    return keep_last(history_rows.unionByName(live_rows), VALUATION_KEY, ["wins"]).drop(
        "wins"
    )


def scaled_ratio(prices: DataFrame, live: DataFrame) -> DataFrame:
    """Estimate past ratios by dividing each close by the EPS implied by the current quote.

    This assumes constant earnings, so the result is labelled `scaled` and no refresh uses it.
    """
    close, ratio = F.col("close"), F.col("pe_ratio")
    quoted_prices = prices.join(live.select(*VALUATION_KEY, "pe_ratio"), VALUATION_KEY)
    current_eps = quoted_prices.filter(is_positive(close) & is_positive(ratio)).select(
        "ticker", (close / ratio).alias("eps_ttm")
    )
    return prices.join(current_eps, "ticker").select(
        "ticker",
        "date",
        "close",
        "eps_ttm",
        F.try_divide(close, "eps_ttm").alias("pe_ratio"),
        F.lit(SCALED).alias("pe_source"),
    )


def latest_releases(releases: DataFrame) -> DataFrame:
    """Return the latest published EPS for each ticker and date, after all restatements."""
    with_eps = releases.filter(F.isnotnull("eps_ttm"))
    latest = keep_last(with_eps, VALUATION_KEY, ["published_on", "release_id"])
    return latest.select(*VALUATION_KEY, "eps_ttm")


def apply_published_eps(held: Column, release: Column) -> Column:
    """Replace implied EPS with published EPS, and recompute the ratio where possible.

    The ratio and source are unchanged if EPS is not positive or so small that the ratio overflows.
    This is an update-only `MergeRule`: a release with no existing row inserts nothing.
    """
    published_eps = release.eps_ttm
    actual_ratio = F.try_divide(held.close, published_eps).try_cast(
        VALUATION_TYPES["pe_ratio"]
    )
    with_eps = held.withField("eps_ttm", F.coalesce(published_eps, held.eps_ttm))
    with_ratio = with_eps.withField("pe_ratio", actual_ratio).withField(
        "pe_source", F.lit(ACTUAL)
    )
    return F.when((published_eps > 0) & actual_ratio.isNotNull(), with_ratio).otherwise(
        with_eps
    )
