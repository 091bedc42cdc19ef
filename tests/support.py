"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnlens.sources.keyed_table import KeyedTable, Manifest
from earnlens.sources.layout import Partition
from earnlens.sources.schemas import INPUT_SCHEMAS


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def day(text: str) -> date:
    return date.fromisoformat(text)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def month(number: int, first_year: int = 2003) -> date:
    """Return the first day of the month `number` months after January of `first_year`."""
    return date(first_year + number // 12, number % 12 + 1, 1)


def make_arrow_table(schema: str, records: list[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema or input name, coercing dates and decimals."""
    fields = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema)))
    columns = [
        [_coerce(row.get(field.name), field.type) for row in records]
        for field in fields
    ]
    return pa.table(columns, schema=fields)


def make_df(spark: SparkSession, schema: str, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, records), INPUT_SCHEMAS.get(schema, schema)
    )


def write_landing_file(folder: Path, name: str, records: list[dict] | pa.Table) -> None:
    """Add a Parquet file to a landing folder input, atomically since a stream may be reading it."""
    input_dir = folder / f"{name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records if isinstance(records, pa.Table) else make_arrow_table(name, records)
    )
    pq.write_table(table, input_dir / ".landing")
    (input_dir / ".landing").rename(input_dir / f"{uuid4().hex}.parquet")


def make_valuation_row(
    ticker: str, row_date: str | date, ratio=None, **overrides
) -> dict:
    """Build a valuation row with defaults for the required columns."""
    row = {"ticker": ticker, "date": row_date, "close": 100, "pe_ratio": ratio}
    return row | {"updated_at": "2025-01-01T00:00"} | overrides


def make_bar(
    number: int, ticker: str, timestamp: str, close: float | None = 100.0, **overrides
) -> dict:
    """Build a raw provider bar that needs no price adjustment."""
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), close)
    return (
        {"bar_id": number, "ticker": ticker, "bar_ts": timestamp, "volume": 1}
        | prices
        | overrides
    )


def make_quote_response(number: int, timestamp: str, *entries, **overrides) -> dict:
    """Build a synthetic quote response whose `data` field contains `entries`."""
    return {
        "snapshot_id": number,
        "feed_id": 1,
        "fetched_at": timestamp,
        "status": 200,
        "content_type": "application/json",
        "body": json.dumps({"data": entries}),
    } | overrides


def make_staged_row(
    number: int,
    batch: int,
    ticker: str | None,
    row_date: str | None,
    ratio=None,
    **overrides,
) -> dict:
    return {"row_id": number, "batch_id": batch} | make_valuation_row(
        ticker, row_date, ratio, **overrides
    )


def list_files_by_partition(table: str | Path) -> dict[str, set[str]]:
    """Return the names of the active data files in each partition of a local table."""
    folder = local_path(table)
    manifest = Manifest.parse(max(folder.glob("current/*.json")).read_text())
    return {
        Partition.at(name).folder: {
            file.name for file in (folder / name).glob("*.parquet")
        }
        for name in manifest.folders()
    }


def local_path(path: str | Path) -> Path:
    return Path(str(path).removeprefix("file:"))


def corrupt_partitions_except(table: KeyedTable, excluded: Iterable[Partition]) -> None:
    """Overwrite the files of all other partitions with invalid bytes so that reading them fails."""
    other_folders = table.marker().folders(set(table.cells()) - set(excluded))
    assert other_folders
    for name in other_folders:
        for file in local_path(f"{table.path}/{name}").glob("*.parquet"):
            file.write_bytes(b"no Parquet")


def get_changed_partitions(
    before: dict[str, set[str]], after: dict[str, set[str]]
) -> list[str]:
    return sorted(
        partition
        for partition in before | after
        if before.get(partition) != after.get(partition)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started inside the block."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as sorted tuples, converting decimals to floats."""
    table = (df.select(*columns) if columns else df).toArrow()
    row_tuples = (
        tuple(
            float(value) if isinstance(value, Decimal) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
    return sorted(row_tuples, key=_row_sort_key)


def run_sql(folder: str | Path, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement with the landing folder's inputs registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_results_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual = df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def _row_sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _coerce(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(f"{value:.{data_type.scale}f}")
    if isinstance(value, str) and pa.types.is_date(data_type):
        return day(value)
    if isinstance(value, str) and pa.types.is_timestamp(data_type):
        return parse_utc(value) if data_type.tz else datetime.fromisoformat(value)
    return value
