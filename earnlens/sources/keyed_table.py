"""Partitioned Parquet tables stored under `<path>/data`.

Overwriting partitions in place hides rows from readers during the write and loses them if the job
fails. `KeyedTable` therefore uses copy-on-write: each update writes the affected partitions to a
new edition (a versioned directory, `data/edition=<name>`), and a small manifest records the current
edition of each partition. Committing a new manifest publishes any number of partitions atomically.
Readers see no change until then, so a failed job needs no recovery. Data files are never moved.
"""

from __future__ import annotations

import json
import math
import posixpath
from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from earnlens.errors import ConcurrentWriteError, InvalidFolderError
from earnlens.operators.selection import MergeRule, sent_wins
from earnlens.sources.files import Folder
from earnlens.sources.landing import empty_dataframe
from earnlens.sources.layout import (
    Partition,
    Filing,
    Grain,
    TableLayout,
    disable_numeric_dictionary_options,
)

# Maximum rows per file. A merge task handles at most about two files' worth of rows.
FILE_ROWS = 2_000_000


class _PartitionedTable:
    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, path)
        self.path = self.folder.path

    def cells_of(self, rows: DataFrame) -> dict[Partition, int]:
        """Count `rows` per partition. The result size is bounded by periods times buckets."""
        counts = rows.groupBy(*self.layout.cell_columns().values()).count().collect()
        return {
            Partition(*partition_values): count
            for *partition_values, count in sorted(counts)
        }

    def _scan(self, partition_dirs: Iterable[str], filing: Filing) -> DataFrame:
        """Read partition directories. A period with all its buckets is listed as a single path."""
        paths = []
        for period_dir, bucket_dirs in groupby(
            sorted(partition_dirs), posixpath.dirname
        ):
            bucket_dirs = list(bucket_dirs)
            has_all_buckets = len(bucket_dirs) == filing.buckets
            paths += [
                f"{self.path}/{name}"
                for name in ([period_dir] if has_all_buckets else bucket_dirs)
            ]
        if not paths:
            return empty_dataframe(self.spark, self.layout.schema)
        return self.spark.read.schema(self.layout.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _cells_under(self, name: str) -> list[Partition]:
        return sorted(
            map(Partition.at, self.folder.matching(f"{name}/period=*/bucket=*"))
        )

    def _gathered(self, rows: DataFrame) -> DataFrame:
        with_partition_cols = rows.to(self.layout.columns).withColumns(
            self.layout.cell_columns()
        )
        # Unlike repartition, rebalance splits a large partition across as many tasks as it needs.
        return with_partition_cols.hint("rebalance", *Partition._fields)

    def _writer(self, shuffled_df: DataFrame) -> DataFrameWriter:
        """Build a writer that sorts files by key, so key filters can skip row groups."""
        sorted_df = shuffled_df.sortWithinPartitions(
            *Partition._fields, *self.layout.key
        )
        writer = sorted_df.write.options(
            **disable_numeric_dictionary_options(self.layout.columns)
        )
        return writer.partitionBy(*Partition._fields).option(
            "maxRecordsPerFile", FILE_ROWS
        )


class AppendOnlyTable(_PartitionedTable):
    """An append-only table. An interrupted write may be partial; rerun it to add the rest."""

    def read(self, cells: Iterable[Partition] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table."""
        partition_dirs = {
            f"data/{p.folder}" for p in (self.cells() if cells is None else cells)
        }
        return self._scan(
            filter(self.folder.exists, partition_dirs), self.layout.filing
        )

    def cells(self) -> list[Partition]:
        return self._cells_under("data")

    def append(self, rows: DataFrame) -> None:
        """Append `rows` without checking for duplicate keys."""
        self._writer(self._gathered(rows)).mode("append").parquet(f"{self.path}/data")

    def insert_new(self, rows: DataFrame) -> None:
        """Append only the rows whose key is not already in the table."""
        if affected_partitions := self.cells_of(rows):
            self.append(
                rows.join(self.read(affected_partitions), self.layout.key, "left_anti")
            )


class Manifest(NamedTuple):
    """Table state as of commit `number`, including each partition's edition and job metadata."""

    number: int
    schema: str
    filing: Filing
    editions: dict[Partition, str]
    notes: dict

    @classmethod
    def parse(cls, text: str) -> Manifest:
        payload = json.loads(text)
        editions = {
            Partition(int(period), bucket): edition
            for period, bucket_editions in payload["editions"].items()
            for bucket, edition in enumerate(bucket_editions)
            if edition
        }
        granularity, num_buckets = payload["filing"]
        return cls(
            **payload
            | {"filing": Filing(Grain(granularity), num_buckets), "editions": editions}
        )

    def text(self) -> str:
        """Serialize to one JSON line, indexing editions by period and bucket for SQL lookups."""
        buckets = range(self.filing.buckets)
        editions_by_period = {
            period: [self.editions.get(Partition(period, bucket)) for bucket in buckets]
            for period in sorted({partition.period for partition in self.editions})
        }
        return json.dumps(
            self._asdict() | {"editions": editions_by_period}, separators=(",", ":")
        )

    @property
    def file_name(self) -> str:
        return f"{self.number:010d}.json"

    def folders(self, cells: Iterable[Partition] | None = None) -> list[str]:
        """Return the data directories of the given partitions, or of all partitions."""
        partitions = sorted(
            self.editions if cells is None else self.editions.keys() & set(cells)
        )
        return [f"data/edition={self.editions[p]}/{p.folder}" for p in partitions]


class KeyedTable(_PartitionedTable):
    """A single-writer table with a unique key. It reads as empty until the first write.

    The partition spec is fixed by the first write and changes only through `refile`. Methods that
    take `rows` evaluate them more than once, so materialize expensive DataFrames first.

    Superseded partitions stay on disk, so a DataFrame from `read` remains valid. With `expire`,
    intended for jobs that write repeatedly, this instance deletes the partitions it wrote itself,
    one commit after they are superseded. It deletes nothing else; see `superseded`.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: TableLayout, expire: bool = False
    ):
        super().__init__(spark, path, layout)
        self.expire, self._own = expire, set()
        manifest = self.marker()
        if manifest.schema != layout.schema:
            raise InvalidFolderError(
                f"{self.path} holds another table, of ({manifest.schema})"
            )
        if not manifest.number and self._cells_under("data"):
            raise InvalidFolderError(
                f"{self.path}/data has no editions; load it into a new table"
            )
        self.layout = replace(layout, filing=manifest.filing)

    def marker(self) -> Manifest:
        """Return the current manifest, or an empty one if nothing has been committed."""
        if manifest_files := self.folder.names("current"):
            return Manifest.parse(
                self.folder.read_text(f"current/{manifest_files[-1]}")
            )
        return Manifest(0, self.layout.schema, self.layout.filing, {}, {})

    def read(self, cells: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all) without scanning any others."""
        return self._rows(
            self.marker() if cells is None else self._marker_as_filed(), cells
        )

    def cells(self) -> list[Partition]:
        return sorted(self.marker().editions)

    def notes(self) -> dict:
        """Return the metadata that jobs committed with their writes, such as their progress."""
        return self.marker().notes

    def superseded(self) -> list[str]:
        """Return the paths of superseded partitions, uncommitted writes and old manifests.

        Delete them only when no job is writing and no running query predates the latest commit.
        """
        referenced = _get_referenced_paths(self.marker())
        stored = {
            *self.folder.matching("data/edition=*_*"),
            *self.folder.matching("markers/*"),
        }
        for edition in stored & referenced:
            stored.update(f"{edition}/{p.folder}" for p in self._cells_under(edition))
        return [f"{self.path}/{name}" for name in sorted(stored - referenced)]

    def upsert(self, rows: DataFrame, notes: dict | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Input keys must be unique."""
        self.draft_by_key(rows).publish(notes)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the partitions affected by `rows` with `combine(existing_df, rows)`."""
        if (affected_partitions := self.cells_of(rows)) or notes:
            self.rewrite(
                affected_partitions,
                lambda existing_df: combine(existing_df, rows),
                notes,
            )

    def rewrite(
        self,
        cells: Iterable[Partition],
        change: Callable[[DataFrame], DataFrame],
        notes: dict | None = None,
    ) -> None:
        """Overwrite the given partitions with `change(existing_df)`, which may add new ones."""
        self._draft(
            set(cells), lambda existing_df: self._gathered(change(existing_df))
        ).publish(notes)

    def draft_by_key(
        self,
        rows: DataFrame,
        merge_rule: MergeRule = sent_wins,
        cells: Mapping[Partition, int] | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> PendingWrite:
        """Stage a merge that applies `merge_rule` to the existing and incoming row of each key.

        `rows` must be unique on the key. Both sides are shuffled together by partition, so each
        task matches keys and writes its files with one sort, and existing rows are shuffled once.
        Pass `cells` to skip `cells_of(rows)` when the counts for a superset of `rows` are known.
        `prefilter` filters existing rows before the shuffle, and may drop only rows that
        `merge_rule` would replace entirely.
        """
        if not (cells := self.cells_of(rows) if cells is None else cells):
            return PendingWrite(self, *[self.marker()] * 2)
        if merge_rule is sent_wins and not self.marker().folders(cells):
            return self._draft(set(), lambda _: self._gathered(rows))
        layout = self.layout
        group_cols = [*Partition._fields, *self.layout.key]

        def pack_values(df: DataFrame, name: str) -> DataFrame:
            present_fields = [
                field for field in layout.columns if field.name in df.columns
            ]
            typed_df = df.select(
                [F.col(field.name).cast(field.dataType) for field in present_fields]
            )
            values = F.struct(typed_df.drop(*layout.key).columns).alias(name)
            return typed_df.withColumns(layout.cell_columns()).select(
                *group_cols, values
            )

        def merge_rows(existing_df: DataFrame) -> DataFrame:
            filtered_df = prefilter(existing_df) if prefilter else existing_df
            union_df = pack_values(filtered_df, "held").unionByName(
                pack_values(rows, "sent"), allowMissingColumns=True
            )
            salt = F.pmod(F.hash(*layout.key), _tasks_per_partition(existing_df, cells))
            shuffled_df = _repartition_for_write(
                union_df.withColumn("part", salt), cells
            )
            existing, incoming = (
                F.first(name, ignorenulls=True) for name in ("held", "sent")
            )
            merged_df = shuffled_df.groupBy(*group_cols, "part").agg(
                merge_rule(existing, incoming).alias("row")
            )
            result_df = merged_df.filter(F.isnotnull("row")).select(
                *group_cols, "row.*"
            )
            return result_df.select(*layout.columns.names, *Partition._fields)

        return self._draft(set(cells), merge_rows)

    def refile(self, filing: Filing) -> None:
        """Repartition the table by `filing` in one shuffle and one commit, preserving its notes.

        Jobs that opened the table earlier can still read it, but their writes are rejected.
        """
        base = self.marker()
        layout = replace(self.layout, filing=filing)
        if filing != base.filing:
            shuffled_df = _PartitionedTable(self.spark, self.path, layout)._gathered(
                self._rows(base)
            )
            editions = self._write_edition(base, shuffled_df)
            PendingWrite(
                self, base, base._replace(filing=filing, editions=editions)
            ).publish()
        self.layout = layout

    def _rows(
        self, manifest: Manifest, cells: Iterable[Partition] | None = None
    ) -> DataFrame:
        return self._scan(manifest.folders(cells), manifest.filing)

    def _marker_as_filed(self) -> Manifest:
        """Return the current manifest, failing if its partition spec differs from this layout's."""
        if (manifest := self.marker()).filing != self.layout.filing:
            raise ConcurrentWriteError(
                f"another job has just filed {self.path} differently"
            )
        return manifest

    def _write_edition(
        self, base: Manifest, shuffled_df: DataFrame
    ) -> dict[Partition, str]:
        edition = f"{base.number + 1}_{uuid4().hex[:8]}"
        self._writer(shuffled_df).parquet(f"{self.path}/data/edition={edition}")
        return dict.fromkeys(self._cells_under(f"data/edition={edition}"), edition)

    def _draft(
        self, cells: set[Partition], transform: Callable[[DataFrame], DataFrame]
    ) -> PendingWrite:
        base = self._marker_as_filed()
        written = self._write_edition(base, transform(self._rows(base, cells)))
        unchanged = {
            p: edition for p, edition in base.editions.items() if p not in cells
        }
        if conflicts := sorted(written.keys() & unchanged):
            raise ValueError(f"rows for {conflicts} would hide those stored there")
        return PendingWrite(self, base, base._replace(editions=unchanged | written))

    def _publish(self, base: Manifest, manifest: Manifest) -> None:
        staging_path = f"markers/{uuid4().hex}.json"
        self.folder.write_text(staging_path, manifest.text())
        *older_files, latest_file = self.folder.names("current") or [base.file_name]
        if latest_file != base.file_name:
            raise ConcurrentWriteError(
                f"{self.path} changed while this job was writing to it"
            )
        # Keep the previous manifest next to the new one for queries that are about to read it.
        for name in older_files:
            self.folder.rename(f"current/{name}", f"markers/{name}")
        self.folder.rename(staging_path, f"current/{manifest.file_name}")

        if self.expire:
            old_paths = _get_referenced_paths(base)
            new_paths = _get_referenced_paths(manifest)
            self.folder.delete(self._own - old_paths)
            self._own = self._own & old_paths | new_paths - old_paths


@dataclass(frozen=True)
class PendingWrite:
    """A staged write whose data files are complete but invisible to readers until published."""

    table: KeyedTable
    base: Manifest
    result: Manifest

    def read(self) -> DataFrame:
        """Read the table as it would be after this write is published."""
        return self.table._rows(self.result)

    def publish(self, notes: dict | None = None) -> None:
        """Commit the write and `notes` atomically. Fails if another write was committed first."""
        manifest = self.result._replace(notes=self.base.notes | (notes or {}))
        if manifest != self.base or not self.base.number:
            self.table._publish(
                self.base, manifest._replace(number=self.base.number + 1)
            )


def _get_referenced_paths(manifest: Manifest) -> set[str]:
    """Return the manifest's partition and edition directories and its own eventual archive path."""
    edition_dirs = {f"data/edition={name}" for name in manifest.editions.values()}
    return {*manifest.folders(), *edition_dirs, f"markers/{manifest.file_name}"}


def _repartition_for_write(
    rows: DataFrame, incoming_counts: Mapping[Partition, int]
) -> DataFrame:
    """Shuffle `rows` by partition and the `part` salt, letting AQE coalesce only small writes.

    AQE would pack large partitions into just over one task per core, leaving a few stragglers.
    """
    if sum(incoming_counts.values()) <= FILE_ROWS:
        return rows.repartition(*Partition._fields, "part")
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, len(incoming_counts)), *Partition._fields, "part"
    )


def _tasks_per_partition(
    existing_df: DataFrame, incoming_counts: Mapping[Partition, int]
) -> Column:
    """Return the task count for the largest partition in a row's period.

    The size of a partition's existing data is estimated from its file count.
    """
    file_counts = Counter(map(Partition.at, existing_df.inputFiles()))
    tasks_by_period = {}
    for partition, row_count in incoming_counts.items():
        if (
            num_tasks := math.ceil((file_counts[partition] + row_count / FILE_ROWS) / 2)
        ) > tasks_by_period.get(partition.period, 1):
            tasks_by_period[partition.period] = num_tasks
    return F.coalesce(
        *(
            F.when(F.col("period") == period, n)
            for period, n in tasks_by_period.items()
        ),
        F.lit(1),
    )
