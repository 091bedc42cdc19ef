"""Tests for repartitioning a table and the effect on its readers and writers."""

from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from earnlens.cli import main
from earnlens.errors import ConcurrentWriteError
from earnlens.jobs.refile import refile, choose_bucket_count
from earnlens.sources.landing import Landing
from earnlens.sources.layout import Filing, Grain
from earnlens.sources.sql_names import publish_views
from earnlens.sources.valuation_table import ValuationTable
from earnlens.streaming.upserts import stream_staged_upserts
from tests.support import (
    get_changed_partitions,
    list_files_by_partition,
    make_df,
    write_landing_file,
    month,
    rows,
    make_staged_row,
    make_valuation_row,
)

STORED_ROWS = sorted(
    (f"T{n}", month(offset, 2023), 1) for n in range(12) for offset in (10, 11, 12)
)


@pytest.fixture
def table(spark, tmp_path):
    table = ValuationTable(spark, str(tmp_path / "table"), Filing(buckets=1))
    stored_df = make_df(
        spark, "stored_valuations", [make_valuation_row(*row) for row in STORED_ROWS]
    )
    table.draft_by_key(stored_df).publish({"progress": 7})
    return table


def collect_keyed_ratios(df):
    return rows(df, "ticker", "date", "pe_ratio")


def test_retried_repartition_preserves_rows_and_metadata_and_narrows_rewrites(
    table, stop_at_commit
):
    rows_before = rows(table.read())
    stop_at_commit(1)
    with pytest.raises(InterruptedError):
        refile(table, Grain.MONTH, 3)
    assert table.layout.filing == table.marker().filing == Filing(buckets=1)

    assert (
        refile(table, Grain.MONTH, 3)
        == refile(table, buckets=3)
        == Filing(Grain.MONTH, 3)
    )
    assert rows(table.read()) == rows_before and table.notes() == {"progress": 7}
    assert (table.marker().number, len(table.cells())) == (2, 9)

    files_before = list_files_by_partition(table.path)
    table.draft_by_key(table.read_range("T0", first=month(0, 2024))).publish()
    assert (
        len(get_changed_partitions(files_before, list_files_by_partition(table.path)))
        == 1
    )


def test_stale_table_handle_reads_all_rows_but_cannot_write(spark, table):
    other_handle = ValuationTable(spark, table.path)
    refile(other_handle, buckets=2)
    other_handle.draft_by_key(other_handle.read_range("T0")).publish()
    assert (
        collect_keyed_ratios(table.read())
        == collect_keyed_ratios(table.read_range({row[0] for row in STORED_ROWS}))
        == STORED_ROWS
    )
    with pytest.raises(ConcurrentWriteError):
        table.read(table.cells())
    with pytest.raises(ConcurrentWriteError):
        table.draft_by_key(table.read())


def test_views_on_old_partition_spec_fail_until_republished(spark, table, capsys):
    view_name = f"table_{uuid4().hex}"
    publish_views(table, view_name)
    command = ["refile", "--table", table.path, "--grain", "month"]
    assert main(command, spark) == 0
    for source in (f"{view_name} WHERE ticker = 'T0'", f"{view_name}_newest"):
        with pytest.raises((PySparkException, Py4JJavaError), match="has been refiled"):
            spark.sql(f"SELECT * FROM {source}").collect()

    assert main([*command, "--name", view_name], spark) == 0
    assert collect_keyed_ratios(spark.table(view_name)) == STORED_ROWS
    assert main(["newest", "1", "--table", table.path, "--tickers", "T3"], spark) == 0
    stdout = capsys.readouterr().out
    assert "|2024-01-01|T3" in stdout and "|2023-" not in stdout


def test_stream_preserves_upsert_precedence_after_repartition(spark, table, tmp_path):
    def ingest_batch(first_id, ratio):
        staged_rows = [
            make_staged_row(first_id + n, 1, f"T{n}", "2024-01-01", ratio)
            for n in range(12)
        ]
        write_landing_file(
            tmp_path,
            "staged_rows",
            [row | {"updated_at": "2025-02-01T00:00"} for row in staged_rows],
        )
        stream_staged_upserts(Landing(spark, str(tmp_path)), table).awaitTermination()

    ingest_batch(first_id=100, ratio=20)
    refile(table, Grain.MONTH, 2)
    ingest_batch(first_id=0, ratio=10)
    assert rows(table.read_range(first=month(0, 2024)), "pe_ratio") == [(20,)] * 12


def test_bucket_count_is_sized_for_largest_period(spark):
    stored_df = make_df(
        spark, "stored_valuations", [make_valuation_row(*row) for row in STORED_ROWS]
    )
    assert choose_bucket_count(stored_df, Grain.YEAR, cell_rows=3) == 8
    assert choose_bucket_count(stored_df, Grain.MONTH, cell_rows=1) == 16
    assert choose_bucket_count(stored_df.limit(0), Grain.YEAR) == Filing().buckets
