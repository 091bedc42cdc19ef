"""Pairwise correlation of P/E changes between tickers in the same feed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from earnlens.analytics.series import value_at_month_offset, valued_months
from earnlens.functions.numbers import to_hundredths
from earnlens.models.arrays import to_calendar_matrix, collect_series_arrays
from earnlens.operators.lookup import Lookup

# A variance below this fraction of the sum of squares may be floating-point noise.
_NOISE_TOLERANCE = 1e-8

_PAIRS_SCHEMA = (
    "feed_id bigint, ticker string, peer string, shared_months int, correlation double"
)


def peer_comovement(
    valuations: DataFrame,
    symbols: DataFrame,
    min_months: int = 36,
    block_size: int = 256,
) -> DataFrame:
    """Compute the correlation of monthly log ratio changes between the tickers of each feed.

    The output has one row per pair, so it is quadratic in the feed size; nothing else is. Each
    ticker is one row of arrays, each feed is partitioned into blocks of about `block_size` tickers,
    and a task correlates two blocks using a few matrix products.
    """
    pairs_df = _group_into_tiles(
        valuations, symbols, min_months, block_size
    ).applyInArrow(lambda tile: _correlate_tile(tile, min_months), _PAIRS_SCHEMA)
    return pairs_df.select(
        "feed_id",
        F.least("ticker", "peer").alias("ticker_a"),
        F.greatest("ticker", "peer").alias("ticker_b"),
        "shared_months",
        "correlation",
    )


def closest_peers(
    valuations: DataFrame,
    symbols: DataFrame,
    count: int = 5,
    min_months: int = 36,
    block_size: int = 512,
) -> DataFrame:
    """Return each ticker's top `count` peers by the correlation defined in `peer_comovement`.

    Every pair is evaluated, but each task emits only the top pairs per ticker, which avoids
    shuffling the full set of pairs.
    """
    top_pairs_df = _group_into_tiles(
        valuations, symbols, min_months, block_size
    ).applyInArrow(
        lambda tile: _top_pairs_per_ticker(_correlate_tile(tile, min_months), count),
        _PAIRS_SCHEMA,
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("correlation"), "peer")
    position = F.row_number().over(rank_window)
    ranked_df = top_pairs_df.select(
        "ticker",
        position.alias("position"),
        "peer",
        "feed_id",
        "shared_months",
        "correlation",
    )
    return ranked_df.filter(F.col("position") <= count)


def _group_into_tiles(
    valuations: DataFrame, symbols: DataFrame, min_months: int, block_size: int
) -> GroupedData:
    pe_hundredths = to_hundredths(F.col("pe_ratio"))
    changes_df = valued_months(valuations).withColumn(
        "change", F.log(pe_hundredths / value_at_month_offset(pe_hundredths, -1))
    )
    ticker_feeds_df = symbols.filter(F.isnotnull("feed_id")).select("ticker", "feed_id")
    block_counts_df = ticker_feeds_df.groupBy("feed_id").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    series_df = (
        collect_series_arrays(
            changes_df.filter(F.isnotnull("change")), change=F.col("change")
        )
        .filter(F.size("month") >= min_months)
        .join(Lookup(block_counts_df).join(ticker_feeds_df, "feed_id"), "ticker")
        .withColumn("block", F.pmod(F.xxhash64("ticker"), F.col("blocks")))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
    )
    return series_df.groupBy("feed_id", "tile")


def _top_pairs_per_ticker(pairs: pa.Table, count: int) -> pa.Table:
    pairs = pairs.drop_null()
    swapped_pairs = pairs.rename_columns({"ticker": "peer", "peer": "ticker"}).select(
        pairs.column_names
    )
    sort_keys = [
        ("ticker", "ascending"),
        ("correlation", "descending"),
        ("peer", "ascending"),
    ]
    ranked = pa.concat_tables([pairs, swapped_pairs]).sort_by(sort_keys)
    # A row is in its ticker's top `count` if the row `count` positions earlier has another ticker.
    remaining = ranked[count:]
    is_top_k = pc.not_equal(remaining["ticker"], ranked["ticker"][: len(remaining)])
    return pa.concat_tables([ranked[:count], remaining.filter(is_top_k)])


def _correlate_tile(tile: pa.Table, min_months: int) -> pa.Table:
    """Compute pairwise correlations within one block or between two blocks."""
    changes = to_calendar_matrix(
        tile, "change", np.unique(pc.list_flatten(tile["month"]))
    )
    observed = np.isfinite(changes).astype(float)
    zero_filled = np.nan_to_num(changes)
    # Entry (i, j) of each matrix is a sum over the months that tickers i and j share.
    shared_counts, sums, square_sums = (
        matrix @ observed.T for matrix in (observed, zero_filled, zero_filled**2)
    )
    is_tile_pair = tile["block"].to_numpy() == tile["partner"].to_numpy()[:, None]
    left, right = np.nonzero(np.triu(is_tile_pair & (shared_counts >= min_months), 1))

    shared_months = shared_counts[left, right]
    covariance = (zero_filled @ zero_filled.T)[left, right] - sums[left, right] * sums[
        right, left
    ] / shared_months
    variances = square_sums - sums**2 / np.maximum(shared_counts, 1)
    variances[variances <= _NOISE_TOLERANCE * square_sums] = np.nan
    correlation = covariance / np.sqrt(variances[left, right] * variances[right, left])
    both_nonzero = (square_sums[left, right] > 0) & (square_sums[right, left] > 0)
    for unstable_idx in np.flatnonzero(np.isnan(correlation) & both_nonzero):
        correlation[unstable_idx] = _stable_correlation(
            changes[[left[unstable_idx], right[unstable_idx]]]
        )
    return pa.table(
        {
            "feed_id": tile["feed_id"].take(left),
            "ticker": tile["ticker"].take(left),
            "peer": tile["ticker"].take(right),
            "shared_months": shared_months.astype(np.int32),
            "correlation": pa.array(
                correlation.clip(-1, 1), mask=np.isnan(correlation)
            ),
        }
    )


def _stable_correlation(pair: np.ndarray) -> float:
    """Correlate two rows over their shared months; return NaN if either is constant there."""
    shared_values = pair[:, np.isfinite(pair).all(axis=0)]
    return (
        np.corrcoef(shared_values)[0, 1]
        if np.ptp(shared_values, axis=1).all()
        else np.nan
    )
