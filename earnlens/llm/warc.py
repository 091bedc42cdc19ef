"""The `warc` data source, which reads and writes web archives.

    warc.register(spark)
    records.write.format("warc").mode("append").save(folder)
    warc.read(spark, folder, where="record_type = 'response'", columns=["target_uri", "payload"])

Headers are parsed first and predicates on header columns are pushed down, so the payloads of
filtered-out records are never decoded. No payload is decoded unless a payload column is selected.
Paths are opened with pyarrow, so they can be local or on any filesystem that it supports.
"""

from __future__ import annotations

import logging
import operator
import posixpath
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from earnlens.llm import warc_files, warc_records
from earnlens.llm.warc_files import BUFFER_BYTES, to_absolute_path
from earnlens.llm.warc_records import BLANK_LINE, CorruptArchiveError, Record

COLUMN_TO_HEADER = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_length": "Content-Length",
}
# An HTTP message is split into `http_head` and `payload`. Other blocks go entirely into `payload`.
COLUMN_TYPES = dict.fromkeys(COLUMN_TO_HEADER, "string") | {
    "content_length": "bigint",
    "headers": "map<string,string>",
    "http_head": "binary",
    "payload": "binary",
    "file": "string",
}

_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_BATCH_BYTES = 2**22
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 2**20

_FILTER_OPERATORS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, allowed: value in allowed,
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register the `warc` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read(
    spark: SparkSession,
    path: str,
    *,
    where: Column | str | None = None,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    **options: str | int | bool,
) -> DataFrame:
    """Read records from a file, or from all `.warc` and `.warc.gz` files under a directory.

    `where` can reference any header column, even one that is not in `columns`. Missing headers are
    null, and an empty file or directory returns no rows. The format must be registered first.
    """
    read_columns = dict.fromkeys([*COLUMN_TO_HEADER, *columns])
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in read_columns)
    reader = spark.read.format("warc").schema(schema).options(**options)
    if where is None:
        return reader.load(path).select(*columns)
    # Later predicates cannot be pushed past this nondeterministic filter, so every scan of the
    # result pushes down the same predicates.
    pushdown_barrier = F.spark_partition_id() >= 0
    return (
        reader.load(path, pushDown=True)
        .where(where)
        .where(pushdown_barrier)
        .select(*columns)
    )


class WarcSource(source.DataSource):
    """WARC data source. Read and write schemas must be subsets of `COLUMN_TYPES`.

    Read options: `splitBytes` (target bytes per task), `index` (built by `warc_files.index_files`
    for externally written files), and `ignoreCorruptFiles` (keep the records before the corruption
    instead of failing). Write options: `compressionLevel` (0 for uncompressed files), and
    `splitBytes` (minimum distance between split offsets).

    Predicate pushdown requires the `pushDown` option, which `read` sets. It is off by default
    because Spark 4.1 caches one reader per `load`: if a DataFrame were filtered in two ways, the
    predicates of one query would leak into the scan of the other.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, _validate_schema(schema))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten: append, or write to a new folder"
            )
        _validate_schema(schema)
        return WarcWriter(self.options)


class FileRange(NamedTuple):
    path: str
    start: int
    end: int


class WarcReader(source.DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        self._location = to_absolute_path(options["path"])
        self._schema = to_arrow_schema(schema)
        self._split_bytes = int(options.get("splitBytes", 2**25))
        self._index = options.get("index")
        self._lenient = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self._push_down = options.get("pushDown", "false").lower() == "true"
        self._tests: list[Callable[[dict[str, str]], bool]] = []

    def pushFilters(self, filters: list[source.Filter]) -> Iterator[source.Filter]:
        for condition in filters:
            if self._push_down and (predicate := _build_header_predicate(condition)):
                self._tests.append(predicate)
            else:
                yield condition

    def partitions(self) -> list[source.InputPartition]:
        """Pack small files into shared partitions and split large ones at known record offsets."""
        filesystem, root = fs.FileSystem.from_uri(self._location)
        indexed_offsets = (
            warc_files.read_indexed_offsets(self._index) if self._index else {}
        )
        partitions, partition_bytes = [[]], 0
        for archive in warc_files.list_archives(filesystem, root):
            split_offsets = []
            if archive.size > self._split_bytes:
                known_offsets = map(int, indexed_offsets.get(archive, ()))
                split_offsets = list(known_offsets) or warc_files.read_sidecar_offsets(
                    filesystem, archive
                )
            for start, end in pairwise([0, *split_offsets, archive.size]):
                if partitions[-1] and partition_bytes + end - start > self._split_bytes:
                    partitions.append([])
                    partition_bytes = 0
                partition_bytes += end - start + _OPEN_COST_BYTES * (start == 0)
                if start and partitions[-1]:
                    partitions[-1][-1] = partitions[-1][-1]._replace(end=end)
                else:
                    partitions[-1].append(FileRange(archive.file, start, end))
        return [source.InputPartition(ranges) for ranges in partitions]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._location)
        rows, batch_bytes = [], 0
        for file_range in partition.value:
            for record in self._records(filesystem, file_range):
                rows.append(_record_to_row(record, file_range.path))
                batch_bytes += len(record.block or b"") + sum(
                    map(len, record.headers.values())
                )
                if batch_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, self._schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(
        self, filesystem: fs.FileSystem, file_range: FileRange
    ) -> Iterator[Record]:
        def matches_filters(headers: dict[str, str]) -> bool:
            return all(predicate(headers) for predicate in self._tests)

        include_blocks = not {"http_head", "payload"}.isdisjoint(self._schema.names)
        with warc_files.open_archive(filesystem, file_range.path) as file:
            try:
                yield from warc_records.read_records(
                    file,
                    file_range.start,
                    file_range.end,
                    matches_filters,
                    include_blocks,
                )
            except CorruptArchiveError as error:
                if not self._lenient:
                    raise CorruptArchiveError(f"{file_range.path}: {error}") from error
                logging.getLogger(__name__).warning(
                    "skipping the rest of %s: %s", file_range, error
                )


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    names: list[str]


class WarcWriter(source.DataSourceArrowWriter):
    """Writes one hidden temporary archive per task and renames it only when the job commits."""

    def __init__(self, options: Mapping[str, str]):
        self._location = to_absolute_path(options["path"])
        self._level = int(options.get("compressionLevel", 4))
        self._split_bytes = int(options.get("splitBytes", 2**22))

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = self._encoded(batches)
        if (first_record := next(records, None)) is None:
            return _WarcCommitMessage([])
        filesystem, output_dir = self._folder()
        filename = f"part-{uuid4().hex}.warc" + ".gz" * bool(self._level)
        split_offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            _draft(output_dir, filename), None, BUFFER_BYTES
        ) as file:
            for record in chain([first_record], records):
                if bytes_written - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(bytes_written)
                bytes_written += file.write(record)
        with filesystem.open_output_stream(
            _draft(output_dir, f"{filename}.splits"), None
        ) as file:
            file.write("".join(f"{offset}\n" for offset in split_offsets[1:]).encode())
        return _WarcCommitMessage([f"{filename}.splits", filename])

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, output_dir = self._folder()
        for filename in chain.from_iterable(message.names for message in messages):
            filesystem.move(
                _draft(output_dir, filename), posixpath.join(output_dir, filename)
            )

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, output_dir = self._folder()
        for filename in chain.from_iterable(
            message.names for message in messages if message
        ):
            filesystem.delete_file(_draft(output_dir, filename))

    def _folder(self) -> tuple[fs.FileSystem, str]:
        filesystem, output_dir = fs.FileSystem.from_uri(self._location)
        filesystem.create_dir(output_dir)
        return filesystem, output_dir

    def _encoded(self, batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            rows_per_slice = max(1, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1))
            for start in range(0, len(batch), rows_per_slice):
                for record in map(
                    _serialize_row, batch.slice(start, rows_per_slice).to_pylist()
                ):
                    yield (
                        warc_records.gzip_member(record, self._level)
                        if self._level
                        else record
                    )


def _validate_schema(schema: StructType) -> StructType:
    for field in schema:
        if COLUMN_TYPES.get(field.name) != field.dataType.simpleString():
            raise ValueError(f"{field.simpleString()} is not a column of a WARC record")
    return schema


def _draft(output_dir: str, filename: str) -> str:
    return posixpath.join(output_dir, f".{filename}.draft")


def _header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(COLUMN_TO_HEADER[column].lower())
    return int(value) if column == "content_length" else value


def _build_header_predicate(
    condition: source.Filter,
) -> Callable[[dict[str, str]], bool] | None:
    """Convert a filter to a header predicate with SQL null semantics, or None if unsupported."""
    negated = isinstance(condition, source.Not)
    base_filter = condition.child if negated else condition
    column = ".".join(getattr(base_filter, "attribute", ()))
    if column not in COLUMN_TO_HEADER:
        return None
    if isinstance(base_filter, (source.IsNull, source.IsNotNull)):
        expect_null = isinstance(base_filter, source.IsNull) != negated
        return lambda headers: (_header_value(headers, column) is None) == expect_null
    compare = _FILTER_OPERATORS.get(type(base_filter))
    if (
        compare is None
        or isinstance(base_filter, source.In)
        and None in base_filter.value
    ):
        return None

    def predicate(headers: dict[str, str]) -> bool:
        value = _header_value(headers, column)
        return value is not None and compare(value, base_filter.value) != negated

    return predicate


def _record_to_row(record: Record, path: str) -> dict:
    row = {column: _header_value(record.headers, column) for column in COLUMN_TO_HEADER}
    http_head, payload = None, record.block
    if payload and (row["content_type"] or "").lower().startswith("application/http"):
        head, separator, body = payload.partition(BLANK_LINE)
        if separator:
            http_head, payload = head, body
    return row | {
        "headers": record.headers,
        "http_head": http_head,
        "payload": payload,
        "file": path,
    }


def _serialize_row(row: dict) -> bytes:
    if any(row.get(column) is None for column in _REQUIRED_COLUMNS):
        raise ValueError(f"every record needs {', '.join(_REQUIRED_COLUMNS)}")
    column_headers = {
        name: row.get(column) for column, name in COLUMN_TO_HEADER.items()
    }
    # Columns override `headers` entries with the same name. Content-Length is always recomputed.
    fields = {
        name.lower(): (name, value)
        for name, value in [
            *column_headers.items(),
            *(row.get("headers") or ()),
            *column_headers.items(),
        ]
        if value is not None and name.lower() != "content-length"
    }
    http_head = b"" if row.get("http_head") is None else row["http_head"] + BLANK_LINE
    return warc_records.format_record(
        dict(fields.values()), http_head + (row.get("payload") or b"")
    )
