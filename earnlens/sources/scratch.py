"""Scratch storage for intermediate results that a job reads repeatedly, a few columns at a time."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from earnlens.session import new_scratch_path
from earnlens.sources.files import Folder
from earnlens.sources.layout import disable_numeric_dictionary_options

# A scan cannot split a row group, so small row groups distribute work evenly across cores.
_ROW_GROUP_BYTES = 4 * 2**20


@contextmanager
def kept_in_columns(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in shared scratch storage for the duration of the `with` block.

    Unlike a checkpoint, the copy is stored as Parquet, so readers benefit from column pruning.
    It is written to a new directory, and only that directory is deleted on exit.
    """
    spark = rows.sparkSession
    scratch_dir = Folder(spark, new_scratch_path(spark, "columns"))
    options = disable_numeric_dictionary_options(rows.schema) | {
        "parquet.block.size": _ROW_GROUP_BYTES
    }
    # The write fails if the directory exists, so the cleanup only deletes data created here.
    rows.write.options(**options).parquet(scratch_dir.path)
    try:
        yield spark.read.schema(rows.schema).parquet(scratch_dir.path)
    finally:
        scratch_dir.delete([""])
