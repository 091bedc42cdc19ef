"""End-to-end refresh tests, using one ticker with hand-calculated expected values."""

import math

import pytest
from earnlens.errors import NoPricesError
from earnlens.jobs import catch_up
from earnlens.operators import valuations
from earnlens.session import materialize, get_checkpoint_dir
from earnlens.settings import Run
from earnlens.sources.landing import Landing
from earnlens.sources.valuation_table import ValuationTable
from tests.support import (
    make_bar,
    day,
    make_df,
    write_landing_file,
    local_path,
    month,
    make_quote_response,
    rows,
    corrupt_partitions_except,
    make_valuation_row,
    parse_utc,
)

RUN = Run(parse_utc("2024-03-15T06:00"))

# Inputs (month, close, raw seed ratio), then the expected P/E ratio, EPS and source label.
MONTHS = [
    ("2023-01-01", 1000.01, "40", 40, 25.0002, "seed"),
    ("2023-02-01", 1000.37, "40", 40, 25.0093, "seed"),
    ("2023-03-01", 1100.00, "0", 0, None, "seed"),
    ("2023-04-01", 1150.00, "abc", None, None, "unavailable"),
    ("2024-01-01", 1200.00, "30", 30, 40, "seed"),
    ("2024-02-01", 1250.00, "-5", -5, None, "seed"),
    ("2024-03-01", 1300.00, "21", 26, 50, "live"),
]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("landing")
    bars = [
        make_bar(n, "A", month, close) for n, (month, close, *_) in enumerate(MONTHS)
    ]
    bars += [
        make_bar(8, "BAD", "2024-01-01"),
        make_bar(9, "BAD", "2024-02-01", math.nan),
    ]
    write_landing_file(landing_dir, "raw_bars", bars)
    csv_lines = "".join(
        f"{month},{raw_ratio},seed\n" for month, _, raw_ratio, *_ in MONTHS
    )
    content = f"date,pe_ratio,pe_source\n2022-12-01,9,seed\n{csv_lines}"
    write_landing_file(
        landing_dir,
        "ratio_files",
        [{"ticker": "A", "content": content}, {"ticker": "BAD"}],
    )
    write_landing_file(landing_dir, "symbols", [{"ticker": "A", "symbol": "ALPHA"}])
    write_landing_file(
        landing_dir,
        "quote_responses",
        [make_quote_response(1, "2024-03-01T05:00", {"index": "Alpha", "pe": 26})],
    )
    return Landing(spark, str(landing_dir))


def test_due_runs_exclude_future_runs():
    due_runs = catch_up.get_due_runs(
        day("2023-11-20"), Run(parse_utc("2024-02-01T05:59"), years=3)
    )
    assert due_runs == [
        Run(parse_utc(f"{month}-01T06:00"), 3)
        for month in ("2023-11", "2023-12", "2024-01")
    ]


def test_catch_up_resumes_from_first_unfinished_run(
    spark, landing, tmp_path, stop_at_commit
):
    target = ValuationTable(spark, str(tmp_path))
    target.upsert(
        make_df(spark, "stored_valuations", [make_valuation_row("A", "2023-04-01", 7)])
    )
    catch_up_args = day("2024-01-01"), Run(parse_utc("2024-02-20"))
    january = parse_utc("2024-01-01T06:00")
    february = parse_utc("2024-02-01T06:00")
    expected_log = [
        (january, "A", "written", 4, 1, 1, 5),
        (january, "BAD", "written", 1, 0, 0, 1),
        (february, "A", "written", 1, 5, 0, 6),
        (february, "BAD", "refused", 0, 0, 0, 1),
    ]
    stop_at_commit(2)
    with pytest.raises(InterruptedError):
        catch_up.catch_up(landing, target, *catch_up_args)
    assert rows(catch_up.read_run_log(target)) == expected_log[:2]

    catch_up.catch_up(landing, target, *catch_up_args)
    final_marker = target.marker()
    catch_up.catch_up(landing, target, *catch_up_args)
    assert target.marker() == final_marker
    assert rows(catch_up.read_run_log(target)) == expected_log


def test_catch_up_can_preserve_known_ratios_and_writes_reports(
    spark, landing, tmp_path
):
    target = ValuationTable(spark, str(tmp_path))
    target.upsert(
        make_df(spark, "stored_valuations", [make_valuation_row("A", "2023-04-01", 7)])
    )
    catch_up.catch_up(landing, target, day("2024-03-01"), RUN, preserve_known=True)
    assert rows(catch_up.read_run_log(target), "ticker", "ratios_erased") == [
        ("A", 0),
        ("BAD", 0),
    ]
    assert rows(target.read().filter("date = '2023-04-01'"), "pe_ratio") == [(7,)]
    assert (
        rows(target.reports("refresh").read("refused_rows"), "ticker") == [("BAD",)] * 2
    )


def test_catch_up_reports_rejected_rows_per_run(spark, tmp_path):
    # The bar with a null close drops out of the one-year window between the two runs.
    write_landing_file(
        tmp_path,
        "raw_bars",
        [make_bar(1, "A", "2023-03-01", None), make_bar(2, "A", "2024-01-01")],
    )
    target = ValuationTable(spark, str(tmp_path / "table"))
    current_run = Run(parse_utc("2024-04-02"), years=1)
    catch_up.catch_up(
        Landing(spark, str(tmp_path)), target, day("2024-03-01"), current_run
    )
    march = parse_utc("2024-03-01T06:00")
    april = parse_utc("2024-04-01T06:00")
    run_log = rows(catch_up.read_run_log(target), "run_ts", "status")
    assert run_log == [(march, "refused"), (april, "written")]
    rejected_dfs = [
        target.reports("refresh").of_run(run_ts).read("refused_rows")
        for run_ts in (march, april)
    ]
    assert [rows(df, "broken_rules") for df in rejected_dfs] == [
        [([],), (["null_close"],)],
        [],
    ]


def test_single_ticker_catch_up_reads_only_its_bucket(spark, landing, tmp_path):
    target = ValuationTable(spark, str(tmp_path))
    stored_rows = [
        make_valuation_row(ticker, f"{year}-01-01")
        for ticker in "ABCDEFGH"
        for year in (2001, 2024)
    ]
    target.upsert(make_df(spark, "stored_valuations", stored_rows))
    corrupt_partitions_except(target, target.cells_of(target.read_range("A")))
    catch_up.catch_up(landing, target, day("2024-03-01"), Run(RUN.time, tickers=("A",)))
    assert rows(catch_up.read_run_log(target), "ticker", "replaced", "table_rows") == [
        ("A", 1, 8)
    ]


def test_missed_runs_materialize_only_their_own_month(spark, tmp_path, monkeypatch):
    write_landing_file(
        tmp_path,
        "raw_bars",
        [make_bar(n, "A", f"2023-{n:02d}-01") for n in range(1, 13)],
    )
    target = ValuationTable(spark, str(tmp_path / "table"))
    materialized_counts = []
    monkeypatch.setattr(
        catch_up,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    catch_up_args = day("2023-11-01"), Run(parse_utc("2023-12-20"))
    catch_up.catch_up(Landing(spark, str(tmp_path)), target, *catch_up_args)
    assert rows(catch_up.read_run_log(target), "table_rows", "replaced") == [
        (11, 0),
        (12, 11),
    ]
    assert max(materialized_counts) == 1
    assert not list(local_path(get_checkpoint_dir(spark)).glob("earnlens/columns-*"))


def test_run_log_distinguishes_all_dates_in_long_window(spark, tmp_path):
    months = [f"{year}-{n:02d}-01" for year in range(2012, 2024) for n in range(1, 13)]
    write_landing_file(
        tmp_path,
        "raw_bars",
        [make_bar(n, "A", month) for n, month in enumerate(months[:100])],
    )
    stored_rows = [
        make_valuation_row("A", month, n % 2 or None)
        for n, month in enumerate(months[20:])
    ]
    target = ValuationTable(spark, str(tmp_path / "table"))
    target.upsert(
        make_df(
            spark,
            "stored_valuations",
            [*stored_rows, make_valuation_row("A", "2012-01-31", 7)],
        )
    )
    catch_up.catch_up(Landing(spark, str(tmp_path)), target, day("2024-03-01"), RUN)
    assert rows(catch_up.read_run_log(target).drop("run_ts")) == [
        ("A", "written", 20, 80, 40, 145)
    ]
    assert target.read().count() == 145


def test_earlier_runs_are_committed_when_later_run_has_no_prices(spark, tmp_path):
    write_landing_file(tmp_path, "raw_bars", [make_bar(1, "A", "2023-03-01")])
    target = ValuationTable(spark, str(tmp_path / "table"))
    current_run = Run(parse_utc("2024-04-02"), years=1)
    with pytest.raises(NoPricesError):
        catch_up.catch_up(
            Landing(spark, str(tmp_path)), target, day("2024-03-01"), current_run
        )
    assert rows(catch_up.read_run_log(target), "run_ts") == [
        (parse_utc("2024-03-01T06:00"),)
    ]
    assert not list(local_path(get_checkpoint_dir(spark)).glob("earnlens/columns-*"))
