"""Monthly bars and live valuations computed from the trade stream."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from earnlens.operators import prices
from earnlens.operators.quotes import (
    FETCH_ORDER,
    live_month_rows,
    extract_symbol_quotes,
    drop_zero_ratios,
)
from earnlens.operators.valuations import with_implied_eps
from earnlens.session import materialize
from earnlens.settings import LIVE, UNAVAILABLE
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import MONTHLY_PARTITION_SPEC, Filing, TableLayout
from earnlens.sources.schemas import VALUATION_KEY
from earnlens.streaming.runner import start
from earnlens.streaming.totals import update_totals_idempotently

_TRADE_TYPE = "struct<ts timestamp_ntz, tick_id bigint, price double>"
_PARTIAL_BARS_LAYOUT = TableLayout(
    "date date, ticker string, open double, high double, low double, close double, "
    f"first_trade {prices.TRADE_ORDER_TYPE}, last_trade {prices.TRADE_ORDER_TYPE}, "
    "volume bigint, tick_count bigint",
    VALUATION_KEY,
)
_LATEST_TRADE_QUOTE_LAYOUT = TableLayout(
    f"ticker string, date date, trade {_TRADE_TYPE}, "
    "quote struct<fetched_at timestamp, snapshot_id bigint, pe_ratio double>",
    VALUATION_KEY,
)


def stream_monthly_bars(
    landing: Landing,
    path: str,
    interval: str | None = None,
    partition_spec: Filing = MONTHLY_PARTITION_SPEC,
) -> StreamingQuery:
    """Incrementally aggregate all trades into monthly bars at `path`.

    Each bar stores its first and last trade, so late trades can be merged without recomputing it.
    """
    table = KeyedTable(
        landing.spark, path, replace(_PARTIAL_BARS_LAYOUT, filing=partition_spec)
    )

    def process_batch(ticks: DataFrame, batch_id: int) -> None:
        update_totals_idempotently(
            prices.filter_valid_ticks(ticks),
            batch_id,
            table,
            id_column="tick_id",
            day=F.col("ts").cast("date"),
            summarise=prices.partial_bars,
            combine=prices.merge_partial_bars,
        )

    return start(landing.stream("ticks"), table, "bars", process_batch, interval)


def read_monthly_bars(spark: SparkSession, path: str) -> DataFrame:
    """Read the bars written to `path` by `stream_monthly_bars`."""
    return prices.finalize_bars(KeyedTable(spark, path, _PARTIAL_BARS_LAYOUT).read())


def stream_live_valuations(
    landing: Landing,
    path: str,
    interval: str | None = None,
    partition_spec: Filing = MONTHLY_PARTITION_SPEC,
) -> StreamingQuery:
    """Maintain the latest trade and quote per ticker and month at `path`.

    The two streams are unioned rather than joined. A stream-stream join would keep every row of
    both sides in state, whereas the table stores one of each per ticker and month. Taking the
    maximum is idempotent, so duplicate rows and replayed batches need no special handling.
    """
    table = KeyedTable(
        landing.spark, path, replace(_LATEST_TRADE_QUOTE_LAYOUT, filing=partition_spec)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        trades = prices.filter_valid_ticks(batch_df).select(
            *VALUATION_KEY, F.struct("ts", "tick_id", "price").alias("trade")
        )
        symbol_quotes = drop_zero_ratios(
            extract_symbol_quotes(batch_df.filter(F.isnotnull("snapshot_id")))
        )
        quotes = live_month_rows(symbol_quotes, landing.read("symbols")).select(
            *VALUATION_KEY, F.struct(*FETCH_ORDER, "pe_ratio").alias("quote")
        )
        table.merge(
            materialize(_merge_latest_trade_and_quote(trades, quotes)),
            _merge_latest_trade_and_quote,
        )

    ticks = landing.stream("ticks")
    responses = landing.stream("quote_responses")
    combined_stream = ticks.unionByName(responses, allowMissingColumns=True)
    return start(combined_stream, table, "valuations", process_batch, interval)


def read_live_valuations(spark: SparkSession, path: str) -> DataFrame:
    """Return the close, live P/E ratio and implied EPS for each ticker and month with a trade."""
    traded_months = (
        KeyedTable(spark, path, _LATEST_TRADE_QUOTE_LAYOUT)
        .read()
        .filter(F.isnotnull("trade"))
    )
    valuations = with_implied_eps(
        traded_months.select("*", F.col("trade.price").alias("close"), "quote.pe_ratio")
    )
    pe_source = F.nvl2("quote", F.lit(LIVE), F.lit(UNAVAILABLE)).alias("pe_source")
    return valuations.select(*VALUATION_KEY, "close", "pe_ratio", "eps_ttm", pe_source)


def _merge_latest_trade_and_quote(some: DataFrame, more: DataFrame) -> DataFrame:
    grouped = some.unionByName(more, allowMissingColumns=True).groupBy(VALUATION_KEY)
    return grouped.agg(F.max("trade").alias("trade"), F.max("quote").alias("quote"))
