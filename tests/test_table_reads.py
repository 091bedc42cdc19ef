"""Tests for snapshot isolation and partition pruning when reading the valuation table."""

import re
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from earnlens.analytics.views import year_over_year
from earnlens.errors import InvalidFolderError
from earnlens.jobs import updates
from earnlens.jobs.migrate import migrate
from earnlens.sources.layout import Filing, Grain
from earnlens.sources.valuation_table import ValuationTable, read_valuations
from tests.support import (
    day,
    get_executed_plan,
    make_df,
    local_path,
    month,
    rows,
    corrupt_partitions_except,
    make_staged_row,
    make_valuation_row,
)

TICKERS = ["A", "a", "A ", "it's", *(f"T{n}" for n in range(8))]
DAYS = [
    month(0, 2022),
    month(11, 2023),
    *map(day, ("2024-02-01", "2024-02-29", "2024-03-01")),
]
STORED_ROWS = sorted((ticker, date, 1) for ticker in TICKERS for date in DAYS)


@pytest.fixture
def published(spark, tmp_path):
    def create_table(partition_spec=Filing()):
        name = f"table_{uuid4().hex}"
        table = migrate(spark, name, str(tmp_path / "a table"), filing=partition_spec)
        table.draft_by_key(
            make_df(
                spark,
                "stored_valuations",
                [make_valuation_row(*r) for r in STORED_ROWS],
            )
        ).publish()
        return name, table

    return create_table


def collect_keyed_ratios(df, ratio_column="pe_ratio"):
    return rows(df, "ticker", "date", ratio_column)


def get_file_mtimes(table):
    return {path: path.stat().st_mtime_ns for path in local_path(table.path).rglob("*")}


def assert_all_readers_see(spark, name, table, expected):
    mtimes_before = get_file_mtimes(table)
    assert (
        collect_keyed_ratios(spark.table(name))
        == collect_keyed_ratios(read_valuations(spark, table.path))
        == expected
    )
    assert collect_keyed_ratios(spark.table(f"{name}_yoy"), "pe_current") == expected
    assert collect_keyed_ratios(spark.table(f"{name}_latest")) == [
        row for row in expected if row[1] == DAYS[-1]
    ]
    assert get_file_mtimes(table) == mtimes_before


def test_interrupted_write_keeps_rows_visible_and_reads_modify_no_files(
    spark, published, stop_at_rename
):
    name, table = published()
    updates_df = table.read_range("A").withColumn("pe_ratio", F.lit(2))

    def merge_with_task_failure(existing, incoming):
        return F.when(F.col("date") == DAYS[-1], F.raise_error("lost")).otherwise(
            incoming
        )

    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        table.draft_by_key(updates_df, merge_with_task_failure)
    assert_all_readers_see(spark, name, table, STORED_ROWS)

    draft = table.draft_by_key(updates_df)
    for rename_pattern in ("markers/.*", "current/.*"):
        stop_at_rename(rename_pattern, 1)
        with pytest.raises(InterruptedError):
            draft.publish()
        assert_all_readers_see(spark, name, table, STORED_ROWS)

    ValuationTable(spark, table.path).upsert(updates_df)
    assert_all_readers_see(
        spark, name, table, [(t, d, 1 + (t == "A")) for t, d, _ in STORED_ROWS]
    )


def test_failed_audit_publishes_nothing(spark, published):
    name, table = published()
    staged_df = make_df(
        spark, "staged_rows", [make_staged_row(1, 1, "A", "2024-03-01", 900)]
    )

    def audit(candidate_df):
        assert candidate_df.count() == len(STORED_ROWS)
        if not candidate_df.filter("pe_ratio > 500").isEmpty():
            raise ValueError("implausible")

    with pytest.raises(ValueError, match="implausible"):
        updates.upsert_valuations(staged_df, table, audit=audit)
    assert collect_keyed_ratios(spark.table(name)) == STORED_ROWS


def test_reads_during_writes_see_consistent_snapshots(spark, published):
    name, table = published()
    initial_df, snapshots = spark.table(name), []

    def write_ratio(ratio):
        table.draft_by_key(table.read().withColumn("pe_ratio", F.lit(ratio))).publish()

    write_ratio(2)
    assert collect_keyed_ratios(initial_df) == STORED_ROWS
    with ThreadPoolExecutor(1) as pool:
        for ratio in (3, 4, 5):
            write_future = pool.submit(write_ratio, ratio)
            while not write_future.done():
                snapshots.append(collect_keyed_ratios(spark.table(name)))
    assert snapshots and all(
        snapshot == [(t, d, snapshot[0][2]) for t, d, _ in STORED_ROWS]
        for snapshot in snapshots
    )


def test_view_lists_commit_marker_before_data_and_fails_if_missing(spark, published):
    name, table = published()
    for marker in local_path(table.path).glob("current/*.json"):
        marker.rename(marker.with_name(f"_{marker.name}"))
    with pytest.raises((PySparkException, Py4JJavaError), match="the marker is gone"):
        spark.table(name).collect()
    local_path(table.path).rename(local_path(f"{table.path} elsewhere"))
    with pytest.raises(AnalysisException, match="a table/current"):
        spark.table(name)


def test_range_filters_return_exact_rows_in_python_and_sql(spark, published):
    name, table = published(Filing(Grain.MONTH, buckets=3))
    cases = [
        (None, None, None),
        ("A", None, None),
        ("it's", day("2023-12-01"), day("2024-02-28")),
        (None, day("2024-02-02"), None),
        ("A ", None, day("2023-11-30")),
        ("", None, None),
        (None, day("2024-03-01"), day("2024-02-01")),
    ]
    for ticker, start_date, end_date in cases:
        expected = [
            (row_ticker, date, ratio)
            for row_ticker, date, ratio in STORED_ROWS
            if ticker in (None, row_ticker)
            and (start_date or date) <= date <= (end_date or date)
        ]
        assert (
            collect_keyed_ratios(table.read_range(ticker, start_date, end_date))
            == expected
        )
        filters = {"ticker = ?": ticker, "date >= ?": start_date, "date <= ?": end_date}
        active_filters = {
            predicate: value
            for predicate, value in filters.items()
            if value is not None
        }
        conditions = " AND ".join(["true", *active_filters])
        sql_df = spark.sql(
            f"SELECT * FROM {name} WHERE {conditions}", [*active_filters.values()]
        )
        assert (
            collect_keyed_ratios(sql_df) == expected
            and sql_df.dtypes == table.read().dtypes
        )
    assert collect_keyed_ratios(table.read_range(["a", "T1"])) == [
        row for row in STORED_ROWS if row[0] in ("a", "T1")
    ]
    assert collect_keyed_ratios(table.read_range([])) == []


def test_ticker_filter_prunes_other_buckets(spark, published):
    name, table = published()
    expected = [row for row in STORED_ROWS if row[0] == "A"]
    corrupt_partitions_except(
        table, table.cells_of(table.read().filter("ticker = 'A'"))
    )
    assert collect_keyed_ratios(read_valuations(spark, table.path, "A")) == expected
    assert (
        collect_keyed_ratios(spark.sql(f"SELECT * FROM {name} WHERE ticker = 'A'"))
        == expected
    )
    assert (
        collect_keyed_ratios(
            spark.sql(f"SELECT * FROM {name}_latest WHERE ticker = 'A'")
        )
        == expected[-1:]
    )
    recent_df = spark.sql(f"SELECT * FROM {name}_recent_yoy WHERE ticker = 'A'")
    assert collect_keyed_ratios(recent_df, "pe_current") == expected


@pytest.mark.parametrize("grain", [Grain.YEAR, Grain.MONTH])
def test_date_filter_prunes_other_periods(spark, published, configure, grain):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    name, table = published(Filing(grain))
    expected = [row for row in STORED_ROWS if row[1].year == 2023]
    corrupt_partitions_except(
        table, table.cells_of(table.read().filter("year(date) = 2023"))
    )
    assert (
        collect_keyed_ratios(
            table.read_range(first=day("2023-01-01"), last=day("2023-12-31"))
        )
        == expected
    )
    for date_filter in (
        "date BETWEEN '2023-06-16' AND '2023-12-31'",
        "year(date) = 2023",
    ):
        filtered_df = spark.sql(f"SELECT * FROM {name} WHERE {date_filter}")
        assert collect_keyed_ratios(filtered_df) == expected
    assert re.search(
        r"PartitionFilters: .*dynamicpruningexpression\(period",
        get_executed_plan(filtered_df),
    )
    assert (
        collect_keyed_ratios(
            spark.table(name).filter("date = '2023-12-01' AND ticker = 'A'")
        )
        == expected[:1]
    )


def test_read_newest_scans_only_latest_period(spark, published):
    name, table = published(Filing(Grain.MONTH, buckets=2))
    table.rewrite(
        [p for p in table.cells() if p.period == 202403], lambda df: df.limit(0)
    )
    corrupt_partitions_except(
        table, [partition for partition in table.cells() if partition.period == 202402]
    )
    assert collect_keyed_ratios(spark.table(f"{name}_newest")) == [("A", DAYS[3], 1)]
    assert collect_keyed_ratios(table.read_newest(1)) == [("A", DAYS[3], 1)]
    assert collect_keyed_ratios(table.read_newest(2, "it's")) == [
        ("it's", date, 1) for date in DAYS[2:4]
    ]


def test_read_newest_scans_older_periods_only_for_tickers_missing_rows(
    spark, published
):
    _, table = published(Filing(Grain.MONTH, buckets=2))
    delisted_df = make_df(
        spark, "stored_valuations", [make_valuation_row("gone", DAYS[0], 7)]
    )
    table.draft_by_key(delisted_df).publish()
    newest_first = sorted(STORED_ROWS, key=lambda row: row[1], reverse=True)
    assert collect_keyed_ratios(table.read_newest(40)) == sorted(newest_first[:40])
    assert (
        collect_keyed_ratios(table.read_newest(3, []))
        == collect_keyed_ratios(table.read_newest(3, "unknown"))
        == []
    )

    (delisted_partition,) = table.cells_of(delisted_df)
    active_ticker = (
        table.read(p for p in table.cells() if p.bucket != delisted_partition.bucket)
        .first()
        .ticker
    )
    required_partitions = [
        p
        for p in table.cells()
        if p.bucket == delisted_partition.bucket or p.period == 202403
    ]
    corrupt_partitions_except(table, required_partitions)
    expected = sorted([(active_ticker, DAYS[-1], 1), ("gone", DAYS[0], 7)])
    assert (
        collect_keyed_ratios(table.read_newest(1, [active_ticker, "gone", "gone"]))
        == expected
    )


def test_yoy_by_date_scans_only_requested_and_prior_year_periods(spark, tmp_path):
    name = f"table_{uuid4().hex}"
    table = migrate(spark, name, str(tmp_path), filing=Filing(Grain.MONTH, buckets=1))
    assert spark.table(f"{name}_newest").isEmpty()
    month_days = ("02-27", "02-28", "03-01", "03-28", "03-29")
    dates = [
        f"{year}-{month_day}"
        for year in (2021, 2023, 2024, 2025)
        for month_day in month_days
    ] + ["2024-02-29"]
    records = [make_valuation_row("A", date, n + 1) for n, date in enumerate(dates)]
    records += [
        make_valuation_row("B", date, (None, 0, -4)[n % 3])
        for n, date in enumerate(dates)
        if n % 4 != 3
    ]
    table.draft_by_key(make_df(spark, "stored_valuations", records)).publish()
    window_yoy_df = year_over_year(table.read())
    view = f"{name}_yoy_by_date"
    expected = rows(window_yoy_df)
    assert (
        rows(spark.table(view)) == expected
        and spark.table(view).dtypes == window_yoy_df.dtypes
    )

    corrupt_partitions_except(
        table,
        [
            partition
            for partition in table.cells()
            if partition.period in (202302, 202402)
        ],
    )
    actual = rows(
        spark.table(view).filter("date BETWEEN '2024-02-01' AND '2024-02-29'")
    )
    assert actual == [row for row in expected if f"{row[1]:%Y%m}" == "202402"]
    assert ("A", day("2024-02-29"), 100, 21, 7, 200) in actual


def test_superseded_partitions_are_not_scanned(spark, published):
    name, table = published()
    table.draft_by_key(table.read()).publish()
    for path in table.superseded():
        for file in local_path(path).glob("*.parquet"):
            file.write_bytes(b"made up, and no Parquet")
    assert (
        collect_keyed_ratios(spark.table(name))
        == collect_keyed_ratios(table.read())
        == STORED_ROWS
    )


def test_unversioned_partitions_are_not_treated_as_empty_table(spark, tmp_path):
    (tmp_path / "data" / "period=2024" / "bucket=0").mkdir(parents=True)
    with pytest.raises(InvalidFolderError, match="load it into a new table"):
        ValuationTable(spark, str(tmp_path))
