"""Tests that streams match batch results despite out-of-order input, failures and restarts."""

from functools import partial
from itertools import count

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from earnlens.operators import lookup
from earnlens.plans import sql
from earnlens.settings import DEFAULT_RUN
from earnlens.sources.keyed_table import AppendOnlyTable
from earnlens.sources.landing import Landing
from earnlens.sources.layout import MONTHLY_PARTITION_SPEC
from earnlens.sources.valuation_table import ValuationTable
from earnlens.streaming import bars, jumps, monitors, upserts
from tests.support import (
    assert_results_equal,
    make_bar,
    get_changed_partitions,
    get_data_folder,
    day,
    list_files_by_partition,
    get_executed_plan,
    make_df,
    write_landing_file,
    month,
    make_quote_response,
    rows,
    run_sql,
    make_staged_row,
    make_valuation_row,
    parse_utc,
)


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path))


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def stop_at_append(monkeypatch):
    """Return a function that makes the nth table append (1-based) fail after a partial write."""
    original_append = AppendOnlyTable.append

    def inject_failure(failing_append):
        append_counter = count(1)

        def append_with_failure(self, df):
            should_fail = next(append_counter) == failing_append
            original_append(self, df.limit(3) if should_fail else df)
            if should_fail:
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(AppendOnlyTable, "append", append_with_failure)

    return inject_failure


@pytest.fixture
def deliver(tmp_path, stop_at_commit, stop_at_append):
    """Write the static tables and return a function that streams the others in two halves."""
    source_dir = get_data_folder("sf0.001")
    for table_name in ("symbols", "raw_bars", "stored_valuations"):
        write_landing_file(
            tmp_path, table_name, pq.read_table(f"{source_dir}/{table_name}.parquet")
        )

    def run_stream(
        start_stream, *streamed_tables, failing_commit=1, failing_append=None
    ):
        for half in (0, 1):
            for table_name in streamed_tables:
                source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
                shuffled_indices = np.random.default_rng(1).permutation(
                    source_table.num_rows
                )
                write_landing_file(
                    tmp_path, table_name, source_table.take(shuffled_indices[half::2])
                )
                if table_name != "staged_rows":
                    write_landing_file(
                        tmp_path, table_name, source_table.take(shuffled_indices[:20])
                    )
            if half:
                (
                    stop_at_append(failing_append)
                    if failing_append
                    else stop_at_commit(failing_commit)
                )
                with pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start_stream().awaitTermination()
            start_stream().awaitTermination()

    return run_stream


def run_reference_query(name):
    return run_sql(get_data_folder("sf0.001"), sql.statement(name))


def test_monthly_bars(spark, landing, path, deliver):
    deliver(lambda: bars.stream_monthly_bars(landing, path), "ticks", failing_append=1)
    assert_results_equal(
        bars.read_monthly_bars(spark, path), run_reference_query("monthly_ohlcv")
    )


def test_ticks_are_deduplicated_across_micro_batches(
    spark, path, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    first_tick, last_tick = (
        {"tick_id": n, "ticker": "A", "ts": f"2025-01-0{n}", "price": n, "qty": 10}
        for n in (1, 2)
    )
    for batch in ([last_tick], [last_tick, first_tick], [first_tick]):
        write_landing_file(tmp_path, "ticks", batch)
    rate_limited_landing = Landing(spark, str(tmp_path), bytes_per_batch=1)
    query = bars.stream_monthly_bars(rate_limited_landing, path)
    query.awaitTermination()
    assert len(query.recentProgress) == 3
    assert rows(bars.read_monthly_bars(spark, path), "open", "close", "volume") == [
        (1, 2, 20)
    ]


def test_live_valuation_is_deferred_until_first_tick_of_month(
    spark, landing, path, tmp_path
):
    write_landing_file(tmp_path, "symbols", [{"ticker": "A", "symbol": "X"}])
    write_landing_file(
        tmp_path,
        "quote_responses",
        [make_quote_response(1, "2025-01-05", {"index": "X", "pe": 25})],
    )
    tick = {"tick_id": 1, "ticker": "A", "ts": "2025-01-09", "price": 100}
    for ticks, expected_rows in (([], []), ([tick], [(100, 4, "live")])):
        write_landing_file(tmp_path, "ticks", ticks)
        bars.stream_live_valuations(landing, path).awaitTermination()
        valuations_df = bars.read_live_valuations(spark, path)
        assert rows(valuations_df, "close", "eps_ttm", "pe_source") == expected_rows


def test_live_valuations_with_symbols_too_large_to_broadcast(
    spark, landing, path, deliver, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    deliver(
        lambda: bars.stream_live_valuations(landing, path), "ticks", "quote_responses"
    )
    assert_results_equal(
        bars.read_live_valuations(spark, path),
        run_reference_query("stream_live_valuations"),
    )


@pytest.mark.parametrize("append", [None, 1])
def test_feed_health(spark, landing, path, deliver, append):
    start_stream = partial(monitors.stream_feed_health, landing, path)
    deliver(start_stream, "quote_responses", failing_append=append)
    assert_results_equal(
        monitors.read_feed_health(spark, path),
        run_reference_query("stream_feed_health"),
    )


def test_feed_status(spark, landing, path, deliver):
    deliver(lambda: monitors.stream_feed_status(landing, path), "quote_responses")
    assert_results_equal(
        monitors.read_feed_status(spark, path),
        run_reference_query("stream_feed_status"),
    )


def test_late_successful_response_clears_alert_in_running_stream(
    spark, landing, path, tmp_path
):
    write_landing_file(
        tmp_path,
        "quote_responses",
        [make_quote_response(1, "2025-01-05T10:00", status=503)],
    )
    query = monitors.stream_feed_health(landing, path, interval="1 second")
    try:
        query.processAllAvailable()
        assert rows(monitors.read_feed_health(spark, path), "responses", "alert") == [
            (1, True)
        ]
        write_landing_file(
            tmp_path,
            "quote_responses",
            [make_quote_response(2, "2025-01-05T09:00", {})],
        )
        query.processAllAvailable()
        assert rows(monitors.read_feed_health(spark, path), "responses", "alert") == [
            (2, False)
        ]
    finally:
        query.stop()


def test_valuation_alerts(spark, landing, path, deliver):
    history_df = landing.read("stored_valuations")
    deliver(
        lambda: monitors.stream_valuation_alerts(landing, history_df, path),
        "quote_responses",
    )
    alerts_df = monitors.read_valuation_alerts(spark, path)
    assert_results_equal(alerts_df, run_reference_query("stream_valuation_alerts"))


def test_ratio_jumps(spark, landing, path, deliver):
    deliver(
        lambda: jumps.stream_ratio_jumps(landing, path),
        "quote_responses",
        failing_append=2,
    )
    assert_results_equal(
        jumps.read_ratio_jumps(spark, path), run_reference_query("stream_ratio_jumps")
    )


def test_refresh(spark, landing, path, deliver):
    table = ValuationTable(spark, path)
    table.upsert(landing.read("stored_valuations"))
    start_stream = partial(upserts.refresh_stream, landing, table, DEFAULT_RUN)
    deliver(start_stream, "quote_responses", failing_commit=2)
    assert_results_equal(table.read(), run_reference_query("refresh_stream"))


def test_staged_upserts(spark, landing, path, deliver):
    table = ValuationTable(spark, path)
    table.upsert(landing.read("stored_valuations"))
    deliver(
        lambda: upserts.stream_staged_upserts(landing, table),
        "staged_rows",
        failing_commit=2,
    )
    assert_results_equal(table.read(), run_reference_query("stream_staged_upserts"))
    violations = run_reference_query("constraint_violations").to_pylist()
    expected_violations = [row for row in violations if row["rule"] != "repeated_key"]
    quarantined_df = (
        upserts.get_quarantine_table(table)
        .read()
        .selectExpr("row_id", "explode(broken_rules)")
    )
    assert rows(quarantined_df) == sorted(
        (row["row_id"], row["rule"]) for row in expected_violations
    )


def test_late_quote_retracts_jump_flag_in_later_month(spark, landing, path, tmp_path):
    def ingest_quotes(*quotes):
        responses = [
            make_quote_response(n, fetched_at, {"index": "X", "pe": ratio})
            for n, fetched_at, ratio in quotes
        ]
        write_landing_file(tmp_path, "quote_responses", responses)
        jumps.stream_ratio_jumps(landing, path).awaitTermination()
        jumps_df = jumps.read_ratio_jumps(spark, path)
        return rows(jumps_df, "snapshot_id", "previous_snapshot_id")

    write_landing_file(tmp_path, "symbols", [{"ticker": "A", "symbol": "X"}])
    assert ingest_quotes((1, "2025-01-05", 20), (2, "2025-01-06", 10)) == [(2, 1)]
    assert ingest_quotes((3, "2025-05-05", 14)) == [(2, 1), (3, 2)]
    assert ingest_quotes((4, "2025-03-05", 12.5)) == [(2, 1)]
    assert ingest_quotes((5, "2025-06-05", "-")) == [(2, 1)]


def test_timestamp_ties_are_broken_by_id_across_batches(spark, landing, path, tmp_path):
    table = ValuationTable(spark, path)
    stored_rows = [
        make_valuation_row("A", "2025-01-01", 1),
        make_valuation_row("B", "2025-01-01", 1, updated_at="2025-06-01"),
    ]
    table.upsert(make_df(spark, "stored_valuations", stored_rows))
    for first_id in (20, 10):
        staged_rows = [
            make_staged_row(first_id + n, 1, t, "2025-01-01", first_id)
            for n, t in enumerate("AB")
        ]
        write_landing_file(tmp_path, "staged_rows", staged_rows)
        upserts.stream_staged_upserts(landing, table).awaitTermination()
    assert rows(table.read(), "ticker", "pe_ratio") == [("A", 20), ("B", 1)]


def test_quote_overwrites_stored_row_unless_it_is_live_and_newer(
    spark, landing, path, tmp_path
):
    table = ValuationTable(spark, path)
    pe_sources = ("live", "seed")
    stored_rows = [
        make_valuation_row(
            source, "2025-01-01", 1, pe_source=source, updated_at="2025-02-01"
        )
        for source in pe_sources
    ]
    table.upsert(make_df(spark, "stored_valuations", stored_rows))
    write_landing_file(
        tmp_path,
        "symbols",
        [{"ticker": ticker, "symbol": "X"} for ticker in (*pe_sources, "no bar")],
    )
    write_landing_file(
        tmp_path,
        "raw_bars",
        [make_bar(1, "live", "2025-01-01"), make_bar(2, "seed", "2025-01-01")],
    )
    valid_entry, overflow_entry = ({"index": "X", "pe": ratio} for ratio in (25, 1e-9))
    responses = [
        make_quote_response(1, "2025-01-05", valid_entry),
        make_quote_response(2, "2025-01-06", overflow_entry),
    ]
    write_landing_file(tmp_path, "quote_responses", responses)
    upserts.refresh_stream(landing, table, DEFAULT_RUN).awaitTermination()
    assert rows(table.read(), "ticker", "pe_ratio") == [("live", 1), ("seed", 25)]


def test_single_row_upsert_rewrites_one_partition(spark, landing, path, tmp_path):
    table = ValuationTable(spark, path, MONTHLY_PARTITION_SPEC)
    stored_rows = [
        make_valuation_row(f"T{n}", f"2025-0{month}-01", 1)
        for n in range(20)
        for month in (1, 2)
    ]
    table.upsert(make_df(spark, "stored_valuations", stored_rows))
    files_before = list_files_by_partition(path)
    write_landing_file(
        tmp_path, "staged_rows", [make_staged_row(1, 1, "T7", "2025-02-01", 2)]
    )
    upserts.stream_staged_upserts(landing, table).awaitTermination()
    assert (
        len(get_changed_partitions(files_before, list_files_by_partition(path))),
        len(files_before),
    ) == (1, 8)
    assert rows(table.read().filter("pe_ratio = 2"), "ticker") == [("T7",)]


def test_late_quote_rewrites_only_its_own_and_next_quote_partitions(
    spark, landing, path, tmp_path, monkeypatch
):
    def ingest_quotes(*quotes):
        responses = [
            make_quote_response(n, f"2025-0{n}-05", {"index": "X", "pe": ratio})
            for n, ratio in quotes
        ]
        write_landing_file(tmp_path, "quote_responses", responses)
        jumps.stream_ratio_jumps(landing, path).awaitTermination()
        return list_files_by_partition(path)

    write_landing_file(tmp_path, "symbols", [{"ticker": "A", "symbol": "X"}])
    files_before = ingest_quotes((1, 10), (2, 20), (4, 40), (5, 80), (6, 160))
    original_read = AppendOnlyTable.read
    scanned_periods = set()

    def read_spy(self, partitions):
        partitions = list(partitions)
        scanned_periods.update(
            partition.period
            for partition in partitions
            if self.path.endswith("/quotes")
        )
        return original_read(self, partitions)

    monkeypatch.setattr(AppendOnlyTable, "read", read_spy)
    changed_partitions = get_changed_partitions(files_before, ingest_quotes((3, 39)))
    assert [partition.split("/")[0] for partition in changed_partitions] == [
        "period=202503",
        "period=202504",
    ]
    assert scanned_periods == {20250205, 20250305, 20250405}
    jump_rows = rows(
        jumps.read_ratio_jumps(spark, path), "snapshot_id", "previous_snapshot_id"
    )
    assert jump_rows == [(2, 1), (3, 2), (5, 4), (6, 5)]


def test_alerts_use_decile_thresholds_and_report_first_triggering_quote_per_day(
    spark, landing, path, tmp_path
):
    write_landing_file(
        tmp_path,
        "symbols",
        [{"ticker": "A", "symbol": "X"}, {"ticker": "young", "symbol": "X"}],
    )
    history_rows = [
        make_valuation_row(t, month(n), n + 1)
        for t, num_months in (("A", 40), ("young", 35))
        for n in range(num_months)
    ]
    quotes = [
        ("12:00", 50),
        ("11:00", 36.5),
        ("10:00", 36),
        ("09:00", 5),
        ("13:00", 4.5),
        ("08:00", -1),
    ]
    responses = [
        make_quote_response(n, f"2025-01-02T{time}", {"index": "X", "pe": ratio})
        for n, (time, ratio) in enumerate(quotes)
    ]
    write_landing_file(tmp_path, "quote_responses", responses)
    history_df = make_df(spark, "stored_valuations", history_rows)
    monitors.stream_valuation_alerts(landing, history_df, path).awaitTermination()
    assert rows(monitors.read_valuation_alerts(spark, path)) == [
        ("A", day("2025-01-02"), "cheap", 1, 4, parse_utc("2025-01-02T13:00"), 4.5),
        ("A", day("2025-01-02"), "dear", 2, 1, parse_utc("2025-01-02T11:00"), 36.5),
    ]


def test_feed_is_down_if_latest_fetch_failed(spark, landing, path, tmp_path):
    fetches = [
        (1, 3, 503),
        (1, 1, 200),
        (1, 2, 200),
        (2, 2, 200),
        (2, 1, 503),
        (3, 1, None),
    ]
    responses = [
        make_quote_response(
            n,
            f"2025-01-0{day_of_month}",
            {"index": "X"},
            feed_id=feed_id,
            status=status,
        )
        for n, (feed_id, day_of_month, status) in enumerate(fetches)
    ]
    write_landing_file(tmp_path, "quote_responses", responses)
    monitors.stream_feed_status(landing, path).awaitTermination()
    assert rows(monitors.read_feed_status(spark, path)) == [
        (1, parse_utc("2025-01-03"), "http_error", parse_utc("2025-01-02"), True),
        (2, parse_utc("2025-01-02"), "ok", parse_utc("2025-01-02"), False),
        (3, parse_utc("2025-01-01"), "no_response", None, True),
    ]


def test_price_lookup_reads_only_quoted_tickers_and_months(
    spark, landing, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "4000"})
    # These UTC month-end timestamps fall on the first day of the next month in Tokyo.
    month_ends = [
        "2025-01-31T15:00",
        "2025-02-28T15:00",
        "2025-03-31T15:00",
        "2025-04-30T15:00",
    ]
    raw_bars = [
        make_bar(n, t, bar_ts, n, tz_name="Asia/Tokyo")
        for n, bar_ts in enumerate(month_ends, 2)
        for t in "ABC"
    ]
    write_landing_file(tmp_path, "raw_bars", raw_bars)
    write_landing_file(
        tmp_path,
        "symbols",
        [{"ticker": ticker, "symbol": ticker * 2} for ticker in "ABC"],
    )

    def lookup_prices(*symbol_months):
        quotes = [
            {"symbol": symbol, "date": month(n - 1, 2025)}
            for symbol, n in symbol_months
        ]
        quotes = make_df(spark, "symbol string, date date", quotes)
        return upserts.get_prices_for_quotes(quotes, landing, DEFAULT_RUN)

    multi_quote_df = lookup_prices(
        ("AA", 2), ("AA", 2), ("AA", 3), ("CC", 5), ("untracked", 4)
    )
    assert rows(multi_quote_df, "symbol", "close") == [("AA", 2), ("AA", 3), ("CC", 5)]
    assert rows(lookup_prices()) == []

    single_quote_df = lookup_prices(("BB", 3))
    assert rows(single_quote_df, "ticker", "close") == [("B", 3)]
    post_shuffle_plan, pre_shuffle_plan = get_executed_plan(single_quote_df).split(
        "Exchange hashpartitioning"
    )
    assert "LeftSemi" in pre_shuffle_plan and "LeftSemi" not in post_shuffle_plan
    for pushed_filter in ("GreaterThanOrEqual(ticker,B)", "LessThanOrEqual(ticker,B)"):
        assert pushed_filter in pre_shuffle_plan
    for pushed_filter in (
        "GreaterThanOrEqual(bar_ts,2025-02-2",
        "LessThanOrEqual(bar_ts,2025-04-0",
    ):
        assert pushed_filter in pre_shuffle_plan
