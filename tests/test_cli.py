import pytest

from earnlens.cli import main
from earnlens.sources import exports
from earnlens.sources.valuation_table import ValuationTable
from tests.support import (
    make_bar,
    write_landing_file,
    make_quote_response,
    rows,
    make_staged_row,
    make_valuation_row,
)


@pytest.fixture
def command(spark, tmp_path):
    write_landing_file(
        tmp_path,
        "raw_bars",
        [make_bar(1, "A", "2025-01-01"), make_bar(2, "A", "2025-02-01")],
    )
    write_landing_file(tmp_path, "symbols", [{"ticker": "A", "symbol": "X"}])
    write_landing_file(
        tmp_path,
        "quote_responses",
        [make_quote_response(1, "2025-01-20", {"index": "X", "pe": 25})],
    )
    return lambda command_line: main(
        [arg.format(tmp=tmp_path) for arg in command_line.split()], spark
    )


def test_refresh_preserves_quotes_rolled_into_seed(spark, tmp_path, command):
    run_args = "--inputs {tmp} --run-time 2025-02-10T06:00"
    assert command(f"roll-seed {run_args} --output {{tmp}}/seed") == 0
    assert (
        command(
            f"refresh {run_args} --table {{tmp}}/table --history {{tmp}}/seed --years 1"
        )
        == 0
    )
    assert command("export --table {tmp}/table --output {tmp}/json") == 0
    exported_df = exports.read_json_batches(spark, f"{tmp_path}/json")
    assert rows(exported_df, "pe_ratio", "pe_source") == [
        (None, "unavailable"),
        (25, "live"),
    ]


def test_query_reads_table_written_by_stream(spark, tmp_path, command):
    assert command("setup --table {tmp}/table --name streamed") == 0
    assert (
        command(
            "stream refresh --inputs {tmp} --table {tmp}/table --run-time 2025-02-10"
        )
        == 0
    )
    query = "query latest_snapshot --inputs {tmp} --valuations {tmp}/table --output {tmp}/out"
    assert command(query) == 0
    assert (
        rows(spark.read.parquet(f"{tmp_path}/out"))
        == rows(spark.table("streamed_latest"))
        != []
    )


def test_query_shows_latest_rows_for_selected_ticker(tmp_path, command, capsys):
    stored_rows = [
        ("A", "2023-01-01", 40),
        ("A", "2024-01-01", 30),
        ("B", "2025-01-01", 7),
    ]
    write_landing_file(
        tmp_path, "stored_valuations", [make_valuation_row(*row) for row in stored_rows]
    )
    assert command("query year_over_year --inputs {tmp} --tickers A --rows 1") == 0
    stdout = capsys.readouterr().out
    assert "-25.00" in stdout and "2023" not in stdout and "2025" not in stdout


def test_sql_command_can_query_table_and_views(spark, tmp_path, command):
    assert (
        command("refresh --inputs {tmp} --table {tmp}/table --run-time 2025-01-25") == 0
    )
    statement = "SELECT price, pe_source FROM valuations_yoy JOIN valuations_latest USING (date)"
    path_args = ["--table", f"{tmp_path}/table", "--output", f"{tmp_path}/out"]
    assert main(["sql", *path_args, statement], spark) == 0
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == [(100, "live")]


def test_export_of_missing_table_fails_without_writing_output(tmp_path, command):
    assert command("export --table {tmp}/tabel --output {tmp}/json") == 1
    assert not (tmp_path / "json").exists()


def test_rejected_refresh_exits_with_error(spark, tmp_path, command):
    assert command("refresh --inputs {tmp} --table {tmp}/table --tickers UNKNOWN") == 1
    assert ValuationTable(spark, f"{tmp_path}/table").read().isEmpty()


def test_catch_up_correction_and_repair_commands_update_table(spark, tmp_path, command):
    write_landing_file(
        tmp_path, "staged_rows", [make_staged_row(1, 1, "A", "2025-01-01", 10)]
    )
    release = {
        "ticker": "A",
        "date": "2025-02-01",
        "eps_ttm": 5,
        "published_on": "2025-02-09",
    }
    write_landing_file(tmp_path, "published_eps", [release | {"release_id": 1}])
    path_args = " --inputs {tmp} --table {tmp}/table"
    assert command("catch-up --since 2025-02-01 --run-time 2025-02-10" + path_args) == 0
    for job in ("revisions --output {tmp}/revisions", "upsert", "insert", "apply-eps"):
        assert command(job + path_args) == 0
    assert rows(ValuationTable(spark, f"{tmp_path}/table").read(), "pe_ratio") == [
        (10,),
        (20,),
    ]

    assert command("repair" + path_args) == 0
    repaired_df = ValuationTable(spark, f"{tmp_path}/table").read()
    assert rows(repaired_df, "eps_ttm", "pe_source") == [
        (5, "actual"),
        (10, "unavailable"),
    ]


def test_reads_date_range_and_lists_superseded_partitions(
    spark, tmp_path, command, capsys
):
    path_args = " --inputs {tmp} --table {tmp}/table"
    assert (
        command(
            "catch-up --since 2025-01-01 --run-time 2025-02-10 --expire" + path_args
        )
        == 0
    )
    assert command("read --table {tmp}/table --tickers A --first 2025-01-02") == 0
    stdout = capsys.readouterr().out
    assert "|2025-02-01|A" in stdout and "|2025-01-01|" not in stdout
    assert command("superseded --table {tmp}/table") == 0
    (superseded_path,) = capsys.readouterr().out.splitlines()
    assert "/data/edition=1_" in superseded_path
