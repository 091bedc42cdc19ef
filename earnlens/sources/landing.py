"""The landing zone, where fetchers and other loaders write the inputs for every job."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earnlens.sources.files import Folder
from earnlens.sources.schemas import INPUT_SCHEMAS

# These inputs compress about 10x and are expensive to parse.
_TEXT_INPUTS = ("quote_responses", "ratio_files")

# Parquet scans may not split below one row group, but expensive rows fill a task at a far smaller size.
_ROW_GROUP_BYTES = 128 * 2**20
_COSTLY_TASK_BYTES = 128 * 2**10


@dataclass(frozen=True)
class Landing:
    """Job inputs under `folder`, each stored as a Parquet file or directory `<name>.parquet`.

    A DataFrame in `supplied` overrides the input of the same name. `bytes_per_batch` limits the
    size of a streaming micro-batch; remaining data is processed in later batches.
    """

    spark: SparkSession
    folder: str
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    bytes_per_batch: int = 64 * 2**30

    @classmethod
    def at(cls, spark: SparkSession, inputs: Inputs) -> Landing:
        """Return `inputs` if it is already a `Landing`, otherwise create one for that path."""
        return inputs if isinstance(inputs, cls) else cls(spark, str(inputs))

    def read(self, name: str, costly: bool = False) -> DataFrame:
        """Read an input with its declared schema. Set `costly` if rows are expensive to process."""
        if name in self.supplied:
            return self.supplied[name]
        df = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self._path(name))
        return self._spread(name, df) if costly or name in _TEXT_INPUTS else df

    def read_optional(self, name: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the input does not exist."""
        if name in self.supplied or Folder(self.spark, self._path(name)).exists():
            return self.read(name)
        return empty_dataframe(self.spark, INPUT_SCHEMAS[name])

    def read_as_sent(self, name: str) -> DataFrame:
        """Like `read`, but omit columns missing from every file instead of reading them as null.

        This matters for writes: an omitted column gets its default value, while a null does not.
        """
        df = self.read(name)
        if name in self.supplied:
            return df
        source_columns = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self._path(name))
            .columns
        )
        return df.select(
            [
                column
                for column in df.columns
                if column in map(str.lower, source_columns)
            ]
        )

    def stream(self, name: str) -> DataFrame:
        """Read an input as a stream of arriving files."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name])
        # Files that arrive with an old modification time must not be skipped as expired.
        reader = reader.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge="36500d"
        )
        # The file source accepts a single file only when the path is a glob pattern.
        df = reader.parquet(f"{self.folder}/{{{name}}}.parquet")
        return self._spread(name, df) if name in _TEXT_INPUTS else df

    def _spread(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition an input whose scan would leave cores idle. Large ones are never shuffled."""
        usage = Folder(self.spark, self._path(name)).usage()
        target_tasks = min(
            self.spark.sparkContext.defaultParallelism,
            usage.bytes // _COSTLY_TASK_BYTES,
        )
        scan_tasks = max(usage.files, usage.bytes // _ROW_GROUP_BYTES)
        return df.repartition(target_tasks) if target_tasks > scan_tasks else df

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


# The input source for a named query: a landing zone path or an existing `Landing`.
Inputs = str | Landing


def read_seed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read `<ticker>.csv` files into the `ratio_files` input schema.

    Content that is not valid UTF-8 becomes null. Spark skips empty files, so they count as missing.
    """
    if not Folder(spark, folder).exists():
        return empty_dataframe(spark, INPUT_SCHEMAS["ratio_files"])
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folder)
    )
    return files_df.select(
        F.regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("ticker"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("content"),
    )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer eliminate joins against it."""
    return spark.createDataFrame([], schema).limit(0)
