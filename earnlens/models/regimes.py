"""Detect crash, calm and boom regimes for the whole market and for individual tickers.

Both outputs contain each month's most likely `state`, the posterior probability of each state
(`p_crash` etc.), and the fitted probabilities of transitioning from that most likely state in the
next month (`to_crash` etc.).

Every stored month is assigned a state. Missing moves are null, as are ratio moves that differ from
the price move by `max_earnings_move` or more. The state of such a month is inferred from any
remaining move and from the surrounding months.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.analytics.series import select_monthly_rows, value_at_month_offset
from earnlens.functions.dates import month_from_number
from earnlens.models import markov
from earnlens.models.arrays import (
    to_calendar_matrix,
    collect_series_arrays,
    sum_over_batches,
)
from earnlens.models.markov import MOVES, STATES, RegimeModel
from earnlens.session import materialize

# Log ratio and log price moves this far apart indicate a data entry error or a change of basis.
MAX_EARNINGS_MOVE = 0.15


def market_regimes(
    valuations: DataFrame, max_earnings_move: float = MAX_EARNINGS_MOVE
) -> DataFrame:
    """Infer the market's state in each month from the mean moves across tickers."""
    price_move, ratio_move = map(F.col, MOVES)
    monthly_df = (
        _monthly_moves(valuations, max_earnings_move)
        .groupBy("month")
        .agg(
            F.count(price_move).alias("tickers"),
            F.avg(price_move).alias("price_move"),
            (F.avg(price_move) + F.avg(ratio_move - price_move)).alias("ratio_move"),
        )
    )
    monthly_df = materialize(monthly_df.withColumn("ticker", F.lit("*")))
    series_df = collect_series_arrays(
        monthly_df, **{name: F.col(name) for name in MOVES}
    )
    # The single series has one point per month, so collect it and avoid a Spark job per iteration.
    market_table = series_df.toArrow()
    e_step = partial(_batch_statistics, series=market_table)
    model = markov.fit(e_step, *_estimate_centre_and_spread(monthly_df))
    states_df = _label_months(series_df, model).drop("ticker")
    ticker_counts_df = monthly_df.select(
        month_from_number(F.col("month")).alias("date"), "tickers"
    )
    return ticker_counts_df.join(states_df, "date")


def ticker_regimes(
    valuations: DataFrame, max_earnings_move: float = MAX_EARNINGS_MOVE
) -> DataFrame:
    """Infer each ticker's state in each month, using one model fitted on all tickers' series."""
    moves_df = _monthly_moves(valuations, max_earnings_move)
    series_df = materialize(
        collect_series_arrays(moves_df, **{name: F.col(name) for name in MOVES})
    )

    def e_step(model: RegimeModel) -> np.ndarray:
        return sum_over_batches(
            series_df, partial(_batch_statistics, model), markov.STATISTICS_SHAPE
        )

    mean, stddev = _estimate_centre_and_spread(
        series_df.select(F.explode("price_move").alias("price_move"))
    )
    return _label_months(series_df, markov.fit(e_step, mean, stddev))


def _monthly_moves(valuations: DataFrame, max_earnings_move: float) -> DataFrame:
    price_move, ratio_move = (
        F.log(name) - value_at_month_offset(F.log(name), -1)
        for name in ("close", "pe_ratio")
    )
    valid_ratio_move = F.when(
        F.abs(price_move - ratio_move) < max_earnings_move, ratio_move
    )
    return (
        select_monthly_rows(valuations)
        .select("ticker", "month", price_move, valid_ratio_move)
        .toDF("ticker", "month", *MOVES)
    )


def _estimate_centre_and_spread(moves_df: DataFrame) -> tuple[float, float]:
    mean, stddev = moves_df.agg(F.avg("price_move"), F.stddev_pop("price_move")).first()
    return mean or 0.0, stddev or 0.0


def _align_to_calendar(
    series: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the months spanned by the series, and their moves shaped (series, months, `MOVES`)."""
    months = pc.list_flatten(series["month"]).to_numpy()
    calendar = (
        np.arange(months.min(), months.max() + 1, dtype=np.int32)
        if len(months)
        else months
    )
    return calendar, np.stack(
        [to_calendar_matrix(series, name, calendar) for name in MOVES], axis=2
    )


def _batch_statistics(
    model: RegimeModel, series: pa.RecordBatch | pa.Table
) -> np.ndarray:
    return markov.sufficient_statistics(model, _align_to_calendar(series)[1])


def _label_months(series: DataFrame, model: RegimeModel) -> DataFrame:
    numeric_cols = [
        *MOVES,
        *(f"p_{state}" for state in STATES),
        *(f"to_{state}" for state in STATES),
    ]

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calendar, moves = _align_to_calendar(batch)
            ticker_idx = batch["month"].value_parent_indices().to_numpy()
            month_idx = calendar.searchsorted(batch["month"].flatten())
            posteriors = markov.forward_backward(model, moves)[0][
                ticker_idx, month_idx
            ].clip(0, 1)
            state_idx = posteriors.argmax(axis=1)
            values = np.hstack(
                [moves[ticker_idx, month_idx], posteriors, model.switching[state_idx]]
            )
            key_arrays = [
                batch["ticker"].take(ticker_idx),
                calendar[month_idx],
                pa.array(STATES).take(state_idx),
            ]
            value_arrays = (
                pa.array(column, mask=np.isnan(column)) for column in values.T
            )
            yield pa.record_batch(
                [*key_arrays, *value_arrays],
                ["ticker", "month", "state", *numeric_cols],
            )

    schema = "ticker string, month int, state string, " + ", ".join(
        f"{n} double" for n in numeric_cols
    )
    date = month_from_number(F.col("month")).alias("date")
    return series.mapInArrow(label_batches, schema).select(
        "ticker", date, "state", *numeric_cols
    )
