import json
import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from earnlens.errors import (
    ConcurrentWriteError,
    ConstraintError,
    TableNameConflictError,
    InvalidFolderError,
)
from earnlens.jobs.migrate import migrate
from earnlens.operators.selection import upsert_rows
from earnlens.plans import storage
from earnlens.settings import DEFAULT_RUN, DEFAULT_TICKER
from earnlens.sources import exports, keyed_table
from earnlens.sources.layout import Filing, Grain, TableLayout
from earnlens.sources.reports import Reports
from earnlens.sources.schemas import VALUATION_COLUMNS
from earnlens.sources.valuation_table import ValuationTable
from tests.support import (
    assert_results_equal,
    get_changed_partitions,
    get_data_folder,
    day,
    list_files_by_partition,
    make_df,
    month,
    rows,
    run_sql,
    make_staged_row,
    make_valuation_row,
    parse_utc,
)


@pytest.fixture
def valuations(spark):
    return lambda *records: make_df(spark, "stored_valuations", list(records))


@pytest.fixture
def table(spark, tmp_path, valuations):
    table = ValuationTable(spark, str(tmp_path / "a table"))
    initial_rows = [
        ("A", "2023-01-01", 1),
        ("A", "2024-01-01", 2),
        ("B", "2024-01-01", 3),
    ]
    table.upsert(valuations(*(make_valuation_row(*row) for row in initial_rows)))
    return table


def collect_ratios(df):
    return [ratio for *_, ratio in rows(df, "ticker", "date", "pe_ratio")]


def get_2024_partitions(table):
    return [partition for partition in table.cells() if partition.period == 2024]


def test_upsert_rewrites_only_affected_partitions(spark, table, valuations):
    table.upsert(
        valuations(
            *(make_valuation_row(f"T{n:02}", "2024-01-01", 9) for n in range(20))
        )
    )
    files_before = list_files_by_partition(table.path)
    assert len(get_2024_partitions(table)) == Filing().buckets
    table.upsert(
        valuations(
            make_valuation_row("A", "2024-01-01"),
            make_valuation_row("C", "2025-01-01", 5),
        )
    )
    changed_partitions = get_changed_partitions(
        files_before, list_files_by_partition(table.path)
    )
    assert [partition.split("/")[0] for partition in changed_partitions] == [
        "period=2024",
        "period=2025",
    ]
    migrate(spark, "touched", table.path)
    for df in (table.read(), spark.table("touched")):
        assert collect_ratios(df) == [1, None, 3, 5] + [9] * 20


def test_upsert_rows_is_lazy(spark):
    failing_df = spark.range(1).filter(F.raise_error("computed too early").isNull())
    assert upsert_rows(spark.range(3), failing_df, ["id"]).columns == ["id"]


def test_interrupted_write_leaves_table_unchanged(
    spark, table, valuations, stop_at_commit
):
    updates_df = valuations(
        make_valuation_row("A", "2023-01-01", 7),
        make_valuation_row("A", "2024-01-01", 8),
    )
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        table.upsert(updates_df)
    reopened_table = ValuationTable(spark, table.path)
    assert collect_ratios(reopened_table.read()) == [1, 2, 3]
    reopened_table.upsert(updates_df)
    assert collect_ratios(table.read()) == [7, 8, 3]


def test_rewrite_fails_if_concurrent_writer_commits_first(spark, table, valuations):
    def commit_concurrent_write(existing_df):
        ValuationTable(spark, table.path).upsert(
            valuations(make_valuation_row("B", "2024-01-01", 9))
        )
        return existing_df

    with pytest.raises(ConcurrentWriteError):
        table.rewrite(get_2024_partitions(table), commit_concurrent_write)
    assert collect_ratios(table.read()) == [1, 2, 9]


def test_rewrite_can_empty_partition(table):
    table.rewrite(get_2024_partitions(table), lambda df: df.limit(0))
    assert collect_ratios(table.read()) == [1]


def test_rewrite_rejects_rows_outside_target_partitions(table, valuations):
    other_partition_df = valuations(make_valuation_row("A", "2023-06-01"))
    with pytest.raises(ValueError, match="2023"):
        table.rewrite(
            get_2024_partitions(table), lambda df: df.union(other_partition_df)
        )
    assert collect_ratios(table.read()) == [1, 2, 3]


def test_reopened_table_keeps_original_partition_spec(spark, tmp_path, valuations):
    initial_df = valuations(
        make_valuation_row("A", "2023-12-31", 1),
        make_valuation_row("A", "2024-01-01", 2),
    )
    migrate(
        spark,
        "by_month",
        str(tmp_path),
        [initial_df],
        filing=Filing(Grain.MONTH, buckets=1),
    )
    files_before = list_files_by_partition(tmp_path)
    ValuationTable(spark, str(tmp_path)).upsert(
        valuations(make_valuation_row("A", "2024-02-01", 3))
    )
    assert get_changed_partitions(files_before, list_files_by_partition(tmp_path)) == [
        "period=202402/bucket=0"
    ]
    assert collect_ratios(spark.table("by_month").filter("date >= '2024-01-01'")) == [
        2,
        3,
    ]


def test_append_only_table_skips_existing_keys(spark, tmp_path):
    archive = keyed_table.AppendOnlyTable(
        spark, str(tmp_path), TableLayout("id bigint", ["id"], time=None)
    )
    for size in (2, 3):
        archive.insert_new(spark.range(size))
    assert rows(archive.read()) == [(0,), (1,), (2,)]


@pytest.mark.parametrize(
    "bad",
    [
        make_valuation_row(None, "2025-01-01"),
        make_valuation_row("D", "2025-01-01", close=None),
        make_valuation_row("C", "2025-01-01"),
    ],
)
def test_load_with_invalid_row_writes_nothing(table, valuations, bad):
    with pytest.raises(ConstraintError):
        table.load(valuations(make_valuation_row("C", "2025-01-01"), bad))
    assert collect_ratios(table.read()) == [1, 2, 3]


def test_migrate_is_idempotent_and_views_reflect_later_writes(
    spark, tmp_path, valuations
):
    path = str(tmp_path / "it's a table")
    missing_columns_df = valuations(make_valuation_row("x", "2024-01-01", 40)).drop(
        "ticker", "updated_at"
    )
    for _ in range(2):
        migrate(spark, "followed", path, [missing_columns_df], DEFAULT_RUN.time)
    assert rows(spark.table("followed_latest"), "ticker", "updated_at", "volume") == [
        (DEFAULT_TICKER, DEFAULT_RUN.time, None)
    ]

    new_rows = make_valuation_row(DEFAULT_TICKER, "2024-01-01", 50), make_valuation_row(
        DEFAULT_TICKER, "2025-01-01", 60
    )
    ValuationTable(spark, path).upsert(valuations(*new_rows))
    assert rows(spark.table("followed_latest"), "date") == [(day("2025-01-01"),)]
    assert rows(spark.table("followed_yoy"), "pe_change_pct") == [(None,), (20.0,)]


def test_views_are_empty_until_first_write(spark, tmp_path, valuations):
    table = migrate(spark, "filling", str(tmp_path))
    assert (
        spark.table("filling_newest").isEmpty()
        and spark.table("filling_recent_yoy").isEmpty()
    )
    table.upsert(
        valuations(
            *(
                make_valuation_row(ticker, month(n), 10)
                for ticker in "éa"
                for n in range(30)
            )
        )
    )
    assert rows(spark.table("filling_newest"), "ticker", "date") == [("a", month(29))]
    recent_df = spark.table("filling_recent_yoy").filter("ticker = 'a'")
    assert rows(recent_df, "date") == [(month(n),) for n in range(6, 30)]


@pytest.mark.parametrize(
    ("when", "close"), [("2024", "1"), ("2030", "NULL"), ("2030", "1")]
)
def test_sql_insert_is_rejected(spark, table, when, close):
    name = f"guarded_{when}_{close}"
    migrate(spark, name, table.path)
    row = f"DATE '{when}-01-01', 'A', 1, 1, 1, {close}, 1, 1, 1, 'sql', current_timestamp()"
    with pytest.raises(AnalysisException, match="view"):
        spark.sql(f"INSERT INTO {name} VALUES ({row})")
    assert (
        collect_ratios(spark.table(name)) == collect_ratios(table.read()) == [1, 2, 3]
    )


def test_load_converts_nan_to_null_and_preserves_null_volume(spark, table):
    table.load(
        make_df(
            spark, "staged_rows", [make_staged_row(1, 1, "C", "2024-01-01", math.nan)]
        )
    )
    assert rows(table.read().filter("ticker = 'C'"), "pe_ratio", "volume") == [
        (None, None)
    ]


def test_rejected_write_reports_all_invalid_rows(table, valuations):
    with pytest.raises(ConstraintError):
        table.upsert(
            valuations(
                *(make_valuation_row("C", month(n), close=None) for n in range(9))
            )
        )
    rejected_df = table.reports("load").read("refused_rows")
    assert rows(rejected_df, "broken_rules") == [(["null_close"],)] * 9


def test_rerun_overwrites_only_its_own_reports(spark, tmp_path):
    reports = Reports(spark, str(tmp_path))
    first_run = parse_utc("2025-01-01")
    second_run = parse_utc("2025-02-01")
    for run_time, size in ((first_run, 1), (second_run, 2), (first_run, 3)):
        reports.of_run(run_time).publish({"ids": spark.range(size)})
    assert reports.run_times() == [first_run, second_run]
    assert (
        reports.of_run(first_run).read("ids").count(),
        reports.read("ids").count(),
    ) == (3, 2)


def test_migrate_does_not_replace_unrelated_table_with_same_name(spark, table):
    spark.range(2).selectExpr("id", "2020 AS year").write.partitionBy(
        "year"
    ).saveAsTable("taken")
    with pytest.raises(TableNameConflictError):
        migrate(spark, "taken", table.path)
    assert spark.table("taken").count() == 2


def test_table_path_cannot_be_reused_for_other_layout_or_export(spark, table):
    with pytest.raises(InvalidFolderError):
        keyed_table.KeyedTable(spark, table.path, TableLayout("date date", ["date"]))
    with pytest.raises(InvalidFolderError):
        exports.export_json_batches(table.read(), table.path)
    assert collect_ratios(table.read()) == [1, 2, 3]


def test_json_export_writes_explicit_nulls_and_overwrites_on_rerun(
    spark, tmp_path, valuations
):
    valuations_df = valuations(
        *(make_valuation_row(f"T{n}", "2024-01-01") for n in range(7))
    ).coalesce(1)
    exports.export_json_batches(valuations_df, str(tmp_path), size=3)
    batch_sizes = rows(exports.read_json_batches(spark, str(tmp_path)), "batch_rows")
    assert batch_sizes == [(1,)] + [(3,)] * 6

    record = make_valuation_row(
        "line\nbreak", "2024-02-29", updated_at="2025-01-01T23:00:00.000001"
    )
    folder = exports.export_json_batches(valuations(record), str(tmp_path))
    exported_json = "".join(file.read_text() for file in Path(folder).glob("*.json"))
    assert json.loads(exported_json) == dict.fromkeys(VALUATION_COLUMNS) | record | {
        "volume": 0,
        "updated_at": "2025-01-01T23:00:00.000001Z",
    }
    assert rows(exports.read_json_batches(spark, str(tmp_path)), "ticker") == [
        ("line\nbreak",)
    ]
    assert spark.read.json(str(tmp_path)).count() == 1


def test_json_export_returns_every_stored_row(spark):
    folder = get_data_folder("sf0.01")
    exported_df = storage.export_json_batches(spark, folder)
    expected_sql = "SELECT * EXCLUDE id REPLACE (coalesce(volume, 0) AS volume) FROM stored_valuations"
    assert_results_equal(
        exported_df.select(VALUATION_COLUMNS), run_sql(folder, expected_sql)
    )
    batches_df = exported_df.groupBy("batch_file", "batch_rows", "key_count").agg(
        F.count("*")
    )
    assert all(
        batch_rows == row_count <= 500 and key_count == 11
        for _, batch_rows, key_count, row_count in batches_df.collect()
    )


def test_seed_csv_round_trips_special_characters_and_full_precision(spark, tmp_path):
    labels = [None, " padded ", "a,b", 'say "so"', "révisé"]
    labels += ["two\nlines", "cr\rinside", "back\\", "#"]
    tickers = ["", " A", "#B", *(f"T{n}" for n in range(6))]
    history_df = make_df(
        spark,
        "ticker string, date date, pe_ratio double, pe_source string",
        [
            {
                "ticker": ticker,
                "date": "2024-01-15",
                "pe_ratio": 1e-7 / 3,
                "pe_source": label,
            }
            for ticker, label in zip(tickers, labels)
        ],
    )
    for _ in range(2):
        exports.export_seed_csv(history_df, str(tmp_path))
    assert rows(exports.read_seed_csv(spark, str(tmp_path))) == rows(history_df)
