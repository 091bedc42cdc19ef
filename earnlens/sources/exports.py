"""Text exports for other systems: JSON batches of valuations and CSV seed history.

Each export is written to a staging directory that then replaces the previous export, so the output
directory never contains a partial export or a mix of two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from earnlens.sources.files import publishing
from earnlens.sources.schemas import VALUATION_COLUMNS, VALUATION_SCHEMA

# Maximum number of records sent to the downstream database in one upsert call.
MAX_RECORDS_PER_BATCH = 500

_JSON_OPTIONS = {
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_json_batches(
    valuations: DataFrame, path: str, size: int = MAX_RECORDS_PER_BATCH
) -> str:
    """Write JSON Lines files of at most `size` records each and return the output directory.

    Nulls are written explicitly so a downstream upsert clears those fields. Null volume becomes 0.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    writer = (
        valuations.select(VALUATION_COLUMNS).fillna({"volume": 0}).write.format("json")
    )
    writer = writer.options(
        maxRecordsPerFile=size, ignoreNullFields=False, **_JSON_OPTIONS
    )
    return _publish(valuations.sparkSession, writer, path)


def read_json_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read exported records with their JSON key count, source file and that file's row count.

    Batch files are small by construction, so each is read whole and counted without a shuffle.
    """
    batches = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("batch_file"),
        F.array_remove(F.split("value", "\n"), "").alias("lines"),
    )
    records = batches.withColumn("batch_rows", F.size("lines")).select(
        "batch_file", "batch_rows", F.explode("lines").alias("line")
    )
    return records.withColumn(
        "record", F.from_json("line", VALUATION_SCHEMA, _JSON_OPTIONS)
    ).select(
        "record.*",
        F.size(F.json_object_keys("line")).alias("key_count"),
        "batch_file",
        "batch_rows",
    )


def export_seed_csv(history: DataFrame, path: str) -> str:
    """Write ratio history as CSV files with headers and return the output directory."""
    writer = history.select("ticker", "date", "pe_ratio", "pe_source").write.format(
        "csv"
    )
    return _publish(history.sparkSession, writer.options(**_CSV_OPTIONS), path)


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exported ratio history, resolving columns by header name."""
    reader = spark.read.options(multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
    return reader.csv(path).select(
        F.coalesce("ticker", F.lit("")).alias("ticker"),
        F.col("date").cast("date"),
        F.col("pe_ratio").cast("double"),
        "pe_source",
    )


def _publish(spark: SparkSession, writer: DataFrameWriter, path: str) -> str:
    with publishing(spark, path, "export") as staging_path:
        writer.save(staging_path)
    return path
