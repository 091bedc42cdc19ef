import math

import pytest

from earnlens.errors import NoPricesError
from earnlens.jobs.inputs import RunInputs
from earnlens.operators import audits, prices
from earnlens.settings import DEFAULT_RUN, Run
from earnlens.sources.landing import Landing
from tests.support import (
    make_bar,
    day,
    get_executed_plan,
    make_df,
    write_landing_file,
    rows,
)


def compute_monthly_prices(spark, bars, run_config=DEFAULT_RUN):
    return prices.monthly_prices(
        prices.scan_price_window(make_df(spark, "raw_bars", bars), run_config)
    )


def make_tick(tick_id, ts, price, qty=1, ticker="A"):
    return {"tick_id": tick_id, "ticker": ticker, "ts": ts, "price": price, "qty": qty}


def test_month_is_derived_in_exchange_timezone(spark):
    bars = [
        make_bar(1, "east", "2024-02-29T18:30", tz_name="Asia/Kolkata"),
        make_bar(2, "west", "2024-03-01T03:00", tz_name="America/New_York"),
        make_bar(3, "summer", "2024-06-30T23:00", tz_name="Europe/London"),
        make_bar(4, "unknown", "2024-02-29T18:30", tz_name="exchange time"),
        make_bar(5, "unset", "2024-02-29T18:30"),
    ]
    assert dict(rows(compute_monthly_prices(spark, bars), "ticker", "date")) == {
        "east": day("2024-03-01"),
        "west": day("2024-02-01"),
        "summer": day("2024-07-01"),
        "unknown": day("2024-02-01"),
        "unset": day("2024-02-01"),
    }


def test_window_bounds_use_exchange_timezone(spark):
    bars = [
        make_bar(1, "first", "2005-06-30T10:00", tz_name="Pacific/Kiritimati"),
        make_bar(2, "too old", "2005-06-30T10:00"),
        make_bar(3, "last", "2025-07-01T09:00", tz_name="Pacific/Honolulu"),
        make_bar(4, "too new", "2025-06-30T18:30", tz_name="Asia/Kolkata"),
    ]
    assert rows(compute_monthly_prices(spark, bars), "ticker") == [
        ("first",),
        ("last",),
    ]


def test_deduplication_keeps_latest_fetch_including_nulls(spark):
    bars = [
        make_bar(2, "A", "2024-01-15", None, volume=None),
        make_bar(1, "A", "2024-01-01"),
    ]
    assert rows(compute_monthly_prices(spark, bars)) == [
        (day("2024-01-01"), "A", None, None, None, None, None)
    ]


def test_prices_are_scaled_by_adjusted_close_ratio(spark):
    bars = [
        make_bar(1, "split", "2024-01-01", open=80.0, adj_close=50.0),
        make_bar(2, "zero", "2024-01-01", 0.0, open=80.0, adj_close=50.0),
        make_bar(3, "nan", "2024-01-01", adj_close=math.nan),
        make_bar(4, "infinite", "2024-01-01", open=math.inf),
        make_bar(5, "undefined", "2024-01-01", open=math.inf, adj_close=0.0),
    ]
    assert rows(compute_monthly_prices(spark, bars), "ticker", "open", "close") == [
        ("infinite", math.inf, 100.0),
        ("nan", None, None),
        ("split", 40.0, 50.0),
        ("undefined", None, 0.0),
        ("zero", None, 50.0),
    ]


def test_provider_column_names_are_normalized(spark):
    raw_df = make_df(spark, "raw_bars", [make_bar(1, "A", "2024-01-01")])
    renamed_df = raw_df.withColumnsRenamed({"open": "Open", "adj_close": "Adj Close"})
    assert (
        prices.normalize_bars(renamed_df).columns
        == raw_df.drop("dividends", "stock_splits").columns
    )


def test_prices_are_adjusted_only_for_later_corporate_actions(spark):
    bars = [
        make_bar(1, "A", "2024-01-01", adj_close=45.0),
        make_bar(2, "A", "2024-02-01", stock_splits=7.0),
        make_bar(3, "A", "2024-02-01", dividends=10.0),
        make_bar(4, "A", "2024-03-01", 50.0, stock_splits=2.0, dividends=50.0),
    ]
    adjusted_df = prices.adjust_for_actions(make_df(spark, "raw_bars", bars))
    assert rows(
        adjusted_df,
        "date",
        "split_factor",
        "dividend_factor",
        "close",
        "provider_ratio",
    ) == [
        (day("2024-01-01"), 0.5, 0.9, 45, 1),
        (day("2024-02-01"), 0.5, 1, 50, 2),
        (day("2024-03-01"), 1, 1, 50, 1),
    ]


def test_run_can_be_limited_to_tickers_and_years(spark):
    bars = [
        make_bar(1, "A", "2025-01-01"),
        make_bar(2, "A", "2020-01-01"),
        make_bar(3, "a", "2025-01-01"),
    ]
    run_config = Run(DEFAULT_RUN.time, years=2, tickers=("A",))
    assert rows(compute_monthly_prices(spark, bars, run_config), "ticker", "date") == [
        ("A", day("2025-01-01"))
    ]


def test_empty_window_raises_no_prices_error(spark, tmp_path):
    write_landing_file(tmp_path, "raw_bars", [make_bar(1, "A", "2003-01-01")])
    write_landing_file(
        tmp_path,
        "ticks",
        [make_tick(1, "2025-06-17T00:00", 5.0), make_tick(2, "2025-06-16T10:00", 0.0)],
    )
    inputs = RunInputs(Landing(spark, str(tmp_path)), DEFAULT_RUN)
    for load in (inputs.prices, inputs.prices_from_ticks):
        with pytest.raises(NoPricesError):
            load()


def test_ticks_are_deduplicated_and_aggregated_in_time_order(spark):
    invalid_prices = [None, math.nan, math.inf, 0, -1]
    ticks = [
        make_tick(9, "2024-01-01T00:00", 10.0, 2**33),
        make_tick(2, "2024-01-31T23:59:59.999999", 30.0, None),
        make_tick(3, "2024-01-31T23:59:59.999999", 20.0),
        make_tick(3, "2024-01-31T23:59:59.999999", 20.0),
        *(
            make_tick(20 + n, "2024-01-05", price)
            for n, price in enumerate(invalid_prices)
        ),
        make_tick(4, "2024-01-05", 7.0, None, ticker="A "),
    ]
    assert rows(prices.monthly_ohlcv(make_df(spark, "ticks", ticks))) == [
        (day("2024-01-01"), "A", 10.0, 30.0, 10.0, 20.0, 2**33 + 1, 3),
        (day("2024-01-01"), "A ", 7.0, 7.0, 7.0, 7.0, 0, 1),
    ]


def test_bar_range_audit_ignores_missing_bounds(spark):
    bars = [make_bar(1, "A", "2024-01-01", low=math.nan, high=50.0)]
    ticks = [
        make_tick(1, "2024-01-02", 1.0),
        make_tick(2, "2024-01-02", 50.0),
        make_tick(4, "2024-02-01", 9.0),
    ]
    ticks += [make_tick(3, "2024-01-02", 51.0)] * 2
    findings_df = audits.ticks_outside_bar_range(
        make_df(spark, "ticks", ticks), make_df(spark, "raw_bars", bars)
    )
    assert rows(findings_df, "tick_id", "finding", "crossed") == [
        (3, "above_high", 50.0),
        (4, "no_bar", None),
    ]


def test_ohlcv_breaks_ties_on_extreme_tick_ids_without_sorting(spark):
    first_ts = "2024-03-01T00:00:00"
    last_ts = "2024-03-31T23:59:59.99999"
    max_id = 2**63 - 1
    ticks = [
        make_tick(max_id - 1, first_ts, 1),
        make_tick(max_id, first_ts, 2),
        make_tick(-max_id, f"{first_ts}.000001", 3),
    ]
    ticks += [
        make_tick(7, f"{last_ts}8", 4),
        make_tick(-max_id - 1, f"{last_ts}9", 5),
        make_tick(-1, f"{last_ts}9", 6),
    ]
    # The session time zone has a DST gap from 02:45 to 03:45 on this date.
    ticks += [make_tick(9, "2024-09-29T03:30", 7), make_tick(8, "2024-09-29T03:50", 8)]
    bars_df = prices.monthly_ohlcv(make_df(spark, "ticks", ticks[::-1]))
    assert rows(bars_df, "open", "close") == [(1, 6), (7, 8)]
    assert "Sort" not in get_executed_plan(
        bars_df
    ) and "ObjectHashAggregate" not in get_executed_plan(bars_df)


def test_only_skewed_ticker_months_span_multiple_partitions(spark, monkeypatch):
    ticks_df = spark.range(200_000).selectExpr(
        "id AS tick_id",
        "IF(id % 5 = 0, 'busy', string(id % 499)) AS ticker",
        "TIMESTAMP_NTZ '2024-01-05 10:00:00' AS ts",
        "1d AS price",
        "2L AS qty",
    )
    captured_dfs = []
    original_partial_bars = prices.partial_bars
    monkeypatch.setattr(
        prices,
        "partial_bars",
        lambda df: captured_dfs.append(df) or original_partial_bars(df),
    )
    bars_df = prices.monthly_ohlcv(ticks_df.union(ticks_df.filter("tick_id < 1000")))
    assert rows(bars_df.selectExpr("count(*)", "sum(volume)")) == [(500, 400_000)]
    ticker_partitions_df = (
        captured_dfs[0].selectExpr("ticker", "spark_partition_id()").distinct()
    )
    partition_counts = dict(ticker_partitions_df.groupBy("ticker").count().collect())
    assert partition_counts.pop("busy") > 4 and set(partition_counts.values()) == {1}


def test_heavily_duplicated_ticks_are_deduplicated_before_shuffle(spark):
    bars_df = prices.monthly_ohlcv(
        make_df(spark, "ticks", [make_tick(1, "2024-01-05", 7.0, 3)] * 20_000)
    )
    assert rows(bars_df, "volume", "tick_count") == [(3, 1)]
    assert "REPARTITION" not in get_executed_plan(bars_df)


def test_ticks_with_shared_ids_or_null_keys_are_counted(spark):
    regular_ticks = [
        make_tick(n, "2024-01-05", 7.0, 1, ticker="B") for n in range(2, 2_002)
    ]
    edge_case_ticks = [make_tick(1, "2024-01-05", 7.0, qty) for qty in (2, 3)]
    edge_case_ticks += [
        make_tick(1, "2024-01-05", 7.0, 4, ticker=None),
        make_tick(None, None, 7.0, 6),
    ]
    ticks_df = make_df(
        spark, "ticks", edge_case_ticks + regular_ticks + edge_case_ticks
    )
    assert rows(prices.monthly_ohlcv(ticks_df), "ticker", "date", "volume") == [
        (None, day("2024-01-01"), 4),
        ("A", None, 6),
        ("A", day("2024-01-01"), 5),
        ("B", day("2024-01-01"), 2_000),
    ]
    assert prices.monthly_ohlcv(ticks_df.limit(0)).isEmpty()
