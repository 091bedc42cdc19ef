"""Tests for the cost of table writes: shuffles, renames and retained files."""

import re

import pytest
from pyspark.sql import functions as F

from earnlens.errors import ConcurrentWriteError, InvalidFolderError
from earnlens.jobs import updates
from earnlens.sources import keyed_table
from earnlens.sources.files import Folder
from earnlens.sources.keyed_table import KeyedTable
from earnlens.sources.layout import Filing, TableLayout
from earnlens.sources.valuation_table import ValuationTable
from tests.support import (
    get_executed_plan,
    make_df,
    local_path,
    month,
    rows,
    make_staged_row,
    make_valuation_row,
)


def make_numbers_table(spark, path, buckets=4, expire=False):
    layout = TableLayout(
        "id bigint, value bigint", ["id"], None, Filing(buckets=buckets)
    )
    return KeyedTable(spark, str(path), layout, expire)


def make_constant_value_df(spark, value, *range_args):
    return spark.range(*range_args).withColumn("value", F.lit(value))


def list_visible_paths(path):
    return {
        entry for entry in local_path(path).rglob("*") if not entry.name.startswith(".")
    }


@pytest.mark.parametrize("preserve_known", [False, True])
def test_stored_rows_are_scanned_shuffled_and_sorted_once(
    spark, tmp_path, configure, monkeypatch, preserve_known
):
    configure({"spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"})
    table = ValuationTable(spark, str(tmp_path))
    written_dfs = []
    original_writer = KeyedTable._writer
    table.upsert(
        make_df(
            spark,
            "stored_valuations",
            [make_valuation_row("A", month(n), 1) for n in range(30)],
        )
    )
    monkeypatch.setattr(
        KeyedTable,
        "_writer",
        lambda self, df: written_dfs.append(df) or original_writer(self, df),
    )
    staged_rows = [make_staged_row(n, n, "A", month(n), 2) for n in range(20, 40)]
    updates.upsert_valuations(
        make_df(spark, "staged_rows", staged_rows), table, preserve_known
    )
    assert rows(table.read(), "pe_ratio") == [(1,)] * 20 + [(2,)] * 20

    (merged_df,) = written_dfs
    plan = get_executed_plan(
        merged_df.sortWithinPartitions("period", "bucket", "ticker", "date")
    )
    plan_above_scan, _ = plan.split("FileScan")
    assert re.findall(r"\b(Exchange|Sort|\w*Join)\b", plan_above_scan) == [
        "Sort",
        "Exchange",
    ]


def test_large_partition_is_merged_by_multiple_tasks(
    spark, tmp_path, monkeypatch, many_partitions
):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 100)
    table = make_numbers_table(spark, tmp_path, buckets=1)
    table.upsert(make_constant_value_df(spark, 1, 1000))
    table.upsert(make_constant_value_df(spark, 2, 995, 1005))
    assert rows(table.read()) == [(n, 1 + (n >= 995)) for n in range(1005)]
    assert (
        len({re.search(r"part-\d+", file)[0] for file in table.read().inputFiles()})
        >= 4
    )


def test_large_merge_does_not_coalesce_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 100)
    table = make_numbers_table(spark, tmp_path, buckets=30)
    table.upsert(make_constant_value_df(spark, 1, 500))
    table.upsert(make_constant_value_df(spark, 2, 500))
    assert rows(table.read()) == [(n, 2) for n in range(500)]
    assert (
        len({re.search(r"part-\d+", file)[0] for file in table.read().inputFiles()})
        >= 15
    )


def test_single_rename_commits_all_partitions(spark, tmp_path, monkeypatch):
    table = make_numbers_table(spark, tmp_path, buckets=30)
    rename_targets = []
    original_rename = Folder.rename
    table.upsert(make_constant_value_df(spark, 1, 500))
    previous_df = table.read()
    monkeypatch.setattr(
        Folder,
        "rename",
        lambda *args: rename_targets.append(args[2]) or original_rename(*args),
    )
    table.upsert(make_constant_value_df(spark, 2, 500))
    assert rename_targets == ["current/0000000002.json"] and len(table.cells()) == 30
    assert set(rows(table.read(), "value")) == {(2,)} and set(
        rows(previous_df, "value")
    ) == {(1,)}


def test_stale_draft_is_rejected_after_any_number_of_commits(spark, tmp_path):
    table = make_numbers_table(spark, tmp_path)
    stale_draft = table.draft_by_key(make_constant_value_df(spark, 0, 5))
    for value in range(4):
        table.upsert(spark.range(0), notes={"value": value})
        with pytest.raises(ConcurrentWriteError):
            stale_draft.publish()
    assert table.notes() == {"value": 3} and table.read().isEmpty()


def test_rejects_glob_paths_and_writes_with_stale_partition_spec(spark, tmp_path):
    with pytest.raises(InvalidFolderError, match="pattern"):
        make_numbers_table(spark, tmp_path / "[live]")
    stale_table = make_numbers_table(spark, tmp_path, buckets=9)
    make_numbers_table(spark, tmp_path).upsert(make_constant_value_df(spark, 1, 3))
    with pytest.raises(ConcurrentWriteError):
        stale_table.upsert(make_constant_value_df(spark, 2, 3))


def test_expiry_bounds_file_count_and_keeps_files_from_other_writers(spark, tmp_path):
    make_numbers_table(spark, tmp_path).upsert(make_constant_value_df(spark, 0, 100))
    preexisting_paths = list_visible_paths(tmp_path / "data")
    table = make_numbers_table(spark, tmp_path, expire=True)
    path_counts = []
    table.upsert(make_constant_value_df(spark, 1, 100))
    for value in range(2, 7):
        previous_df = table.read()
        table.upsert(make_constant_value_df(spark, value, 1))
        assert previous_df.count() == 100
        path_counts.append(len(list_visible_paths(tmp_path)))
    assert len(set(path_counts[1:])) == 1 and preexisting_paths <= list_visible_paths(
        tmp_path
    )
    assert rows(table.read()) == [(0, 6), *((n, 1) for n in range(1, 100))]


def test_superseded_files_are_retained_and_listed_without_expiry(spark, tmp_path):
    table = make_numbers_table(spark, tmp_path)
    for size in (100, 1, 1):
        table.upsert(make_constant_value_df(spark, size, size))
    table.draft_by_key(make_constant_value_df(spark, 9, 1))
    superseded_paths = list(map(local_path, table.superseded()))
    superseded_files = {
        file for path in superseded_paths for file in path.rglob("*.parquet")
    }
    live_files = {
        local_path(file.replace("///", "/")) for file in table.read().inputFiles()
    }
    assert superseded_files | live_files == set(tmp_path.rglob("*.parquet"))
    assert (len(superseded_paths), len(superseded_files), len(live_files)) == (4, 3, 4)
