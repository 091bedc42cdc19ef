"""List WARC files and find the offsets at which they can be split.

Searching for a record boundary would be unsafe, because a payload can itself be an archive. The
`warc` format therefore stores split offsets in a sidecar file next to each archive it writes. For
externally written files, `index_files` finds the offsets by scanning their headers once:

    warc_files.index_files(spark, "s3://crawl/2025", "s3://work/crawl-index")
    warc.read(spark, "s3://crawl/2025", index="s3://work/crawl-index")
"""

from __future__ import annotations

import io
import os
from collections.abc import Iterator, Sequence
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from earnlens.llm.warc_records import CorruptArchiveError, iter_record_offsets

BUFFER_BYTES = 2**18

_FILE_VERSION_SCHEMA = pa.schema(
    {"file": pa.string(), "size": pa.int64(), "modified_ns": pa.int64()}
)
_SCAN_RESULT_SCHEMA = pa.schema(
    {"records": pa.int64(), "cuts": pa.list_(pa.int64()), "damage": pa.string()}
)
_INDEX_SCHEMA = pa.unify_schemas([_FILE_VERSION_SCHEMA, _SCAN_RESULT_SCHEMA])
# Each task writes one index file, so cap the tasks per core to limit the number of small files.
_TASKS_PER_CORE = 4


class FileVersion(NamedTuple):
    """Identifies one version of a file. Offsets indexed for any other version are ignored."""

    file: str
    size: int
    modified_ns: int | None


def index_files(
    spark: SparkSession, path: str, index_path: str, split_bytes: int = 2**22
) -> DataFrame:
    """Append split offsets for the unsplittable archives at `path` to the index at `index_path`.

    A file is scanned if it is larger than `split_bytes`, has no sidecar offsets, and is new or has
    changed since it was indexed. Tasks read the headers, skip the payloads and write nothing next
    to the archives. An interrupted run adds no invalid entries and is safe to retry.

    Returns the full index. Each `FileVersion` has a record count (`records`) and split offsets
    (`cuts`) at least `split_bytes` apart; a file compressed as one gzip member has no offsets. A
    corrupt file is indexed up to the corruption, with the error in `damage` (otherwise null).
    """
    location = to_absolute_path(path)
    indexed_offsets = read_indexed_offsets(index_path, missing_ok=True)
    filesystem, root = fs.FileSystem.from_uri(location)
    unindexed = (
        archive
        for archive in list_archives(filesystem, root)
        if archive not in indexed_offsets
    )
    pending = [
        archive
        for archive in unindexed
        if archive.size > split_bytes and not read_sidecar_offsets(filesystem, archive)
    ]

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_filesystem, _ = fs.FileSystem.from_uri(location)
        for batch in batches:
            for row in batch.to_pylist():
                with open_archive(task_filesystem, row["file"]) as file:
                    scan_result = _scan_archive(file, row["size"], split_bytes)
                yield pa.RecordBatch.from_pylist([row | scan_result], _INDEX_SCHEMA)

    files_df = spark.createDataFrame(
        pa.Table.from_pylist(
            [archive._asdict() for archive in pending], _FILE_VERSION_SCHEMA
        )
    )
    num_partitions = max(
        1, min(len(pending), _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    # Unlike pyarrow, Spark resolves a path without a scheme on the cluster's default filesystem.
    index_uri = (
        index_path if ":/" in index_path else f"file://{to_absolute_path(index_path)}"
    )
    schema = from_arrow_schema(_INDEX_SCHEMA)
    if pending or not indexed_offsets:
        files_df.repartition(num_partitions).mapInArrow(
            scan_partition, schema
        ).write.mode("append").parquet(index_uri)
    return spark.read.schema(schema).parquet(index_uri)


def read_indexed_offsets(
    index_path: str, missing_ok: bool = False
) -> dict[FileVersion, Sequence[int]]:
    """Load the offsets written by `index_files`: at most 8 bytes per `split_bytes` of archives."""
    filesystem, index_dir = fs.FileSystem.from_uri(to_absolute_path(index_path))
    if missing_ok and filesystem.get_file_info(index_dir).type == fs.FileType.NotFound:
        return {}
    table = pq.read_table(index_dir, filesystem=filesystem, schema=_INDEX_SCHEMA)
    versions = (
        FileVersion(**row)
        for row in table.select(_FILE_VERSION_SCHEMA.names).to_pylist()
    )
    return {
        version: offsets.values.to_numpy()
        for version, offsets in zip(versions, table["cuts"])
    }


def read_sidecar_offsets(filesystem: fs.FileSystem, archive: FileVersion) -> list[int]:
    """Read split offsets from the `.splits` sidecar file written by the `warc` format, if any."""
    if not filesystem.get_file_info(f"{archive.file}.splits").is_file:
        return []
    with filesystem.open_input_file(f"{archive.file}.splits") as file:
        return [int(line) for line in file.read().split()]


def list_archives(filesystem: fs.FileSystem, root: str) -> list[FileVersion]:
    """List `root` if it is a file, or else all `.warc` and `.warc.gz` files under it, sorted."""
    files = [filesystem.get_file_info(root)]
    if not files[0].is_file:
        entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        files = [file for file in entries if file.path.endswith((".warc", ".warc.gz"))]
    return sorted(
        FileVersion(file.path, file.size, file.mtime_ns)
        for file in files
        if file.is_file
    )


def open_archive(filesystem: fs.FileSystem, path: str) -> BinaryIO:
    return io.BufferedReader(filesystem.open_input_file(path), BUFFER_BYTES)


def to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _scan_archive(file: BinaryIO, size: int, split_bytes: int) -> dict:
    record_count = 0
    split_offsets = [0]
    error_message = None
    try:
        for offset in iter_record_offsets(file, size):
            record_count += 1
            if offset and offset - split_offsets[-1] >= split_bytes:
                split_offsets.append(offset)
    except CorruptArchiveError as error:
        error_message = str(error)
    return {"records": record_count, "cuts": split_offsets[1:], "damage": error_message}
