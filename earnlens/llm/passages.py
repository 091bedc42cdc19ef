"""Shard a corpus by content so that per-shard indexes find every repeat in the corpus.

Sharding by document would miss cross-shard repeats, and scanning every document against every
shard is quadratic in corpus size. Instead, documents are split into passages, keyed so that
identical windows share a key (see `windows`), and each key is assigned to a single shard:

1. Passages whose key occurs only once cannot repeat and are dropped before any text is shuffled.
2. Identical passages are deduplicated and indexed once, with their copy count and first and last
   document. They are matched by a 128-bit digest of their bytes, or of their words with whitespace
   normalised.
3. Passages under a skewed key (one shared by many distinct passages, such as around a common
   footer) are split recursively with longer cores, until the core covers the whole window.
4. Keys that first occur close together go to the same shard, where overlapping passages are merged.
5. Each shard is indexed and searched, and the matches are joined back to every copy.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earnlens.llm.arrays import (
    enumerate_segments,
    sizes_to_offsets,
    run_offsets,
    split_by_weight,
)
from earnlens.llm.batches import (
    SLICE_BYTES,
    TextBatch,
    group_offsets,
    text_slices,
    rebatch_by_group,
)
from earnlens.llm.frames import checkpoint, utf8_bytes
from earnlens.llm.windows import SlidingWindows, byte_ranges
from earnlens.operators.lookup import Lookup, salted_join

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_WEIGHT_COLUMNS = ["copies", "first_doc", "last_doc"]
_LOCATION_SCHEMA = (
    "offset int, size int, digest_high long, digest_low long, salted_key long, salt int, "
    "repeats boolean"
)

# Bytes of text per batch for map-side detection of repeated keys. Scaled down for finer splits.
_COMBINE_BATCH_BYTES = 2**23
# Region size in window widths. Keys that first occur in the same region of a text are co-located.
_REGION_WINDOWS = 10


class PassageShard(NamedTuple):
    """A shard of distinct passages, merged into `texts` where they overlap in their document.

    The texts are encoded by `SlidingWindows.numbered`, and passage `i` is
    `texts.data[starts[i]:ends[i]]`. Both arrays are sorted, and no window belongs to two passages.
    `passages` holds each passage's `copies`, `first_doc` and `last_doc`. All passages in one text
    have the same `first_doc`.
    """

    passages: pa.RecordBatch
    texts: TextBatch
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, windows: SlidingWindows) -> PassageShard:
        batch = batch.sort_by(
            [(name, "ascending") for name in ("origin", "first_doc", "offset")]
        )
        encoded = windows.numbered(TextBatch.of(batch["data"]))
        offsets = batch["offset"].to_numpy()
        sizes = np.diff(encoded.offsets)
        overlap = np.maximum(np.roll(offsets + sizes, 1) - offsets, 0)
        overlap[group_offsets(batch, ["origin", "first_doc"])[:-1]] = 0

        trimmed = encoded.extract(encoded.offsets[:-1] + overlap, encoded.offsets[1:])
        texts = TextBatch(trimmed.data, trimmed.offsets[np.append(overlap == 0, True)])
        return cls(
            batch.drop_columns("data"),
            texts,
            trimmed.offsets[1:] - sizes,
            trimmed.offsets[1:],
        )

    def spans(
        self,
        rows: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        **extras: np.ndarray,
    ) -> pa.RecordBatch:
        """Build a search result from ranges of `texts.data`, each within its row's passage."""
        digests = {name: self.passages[name].take(rows) for name in _DIGEST_COLUMNS}
        ranges = {"start": starts - self.starts[rows], "end": ends - self.starts[rows]}
        return pa.record_batch(digests | ranges | extras)


@dataclass(frozen=True)
class PassageSearch:
    """Runs `search` on shards of about `shard_bytes` that together cover every repeated window.

    `search` must return the output of `PassageShard.spans`, including the additional long columns
    named in `extras`. `crowd` is the skew threshold: the maximum number of passages per key in a
    shard.
    """

    windows: SlidingWindows
    search: Callable[[PassageShard], pa.RecordBatch]
    shard_bytes: int
    crowd: int
    extras: tuple[str, ...] = ()

    def spans(self, documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Return matching spans as `id`, `start`, `end`, the extras and `unit`. Ids must be unique."""
        texts = documents.select(F.col(id_col).cast("long"), utf8_bytes(text_col)).toDF(
            "id", "data"
        )
        # This spread leaves a core of over a third of the window, which rarely repeats by chance.
        matches = self._spans(texts, spread=max(1, self.windows.width * 5 // 8))
        return matches.withColumn("unit", F.lit(self.windows.unit))

    def _spans(self, texts: DataFrame, spread: int) -> DataFrame:
        windows = self.windows
        locations = checkpoint(self._places_of_repeated_keys(texts, spread))
        distinct = checkpoint(_deduplicate_passages(locations))
        skewed_keys = Lookup(
            distinct.groupBy("key").count().filter(F.col("count") > self.crowd)
        )

        if spread == 1 or skewed_keys.is_empty:
            matches = self._search_shards(
                _with_passage_bytes(_with_region(distinct, windows), texts, windows)
            )
        else:
            non_skewed = _with_region(
                skewed_keys.join(distinct, "key", "left_anti"), windows
            )
            skewed = skewed_keys.join(distinct, "key", "left_semi")
            passages = non_skewed.unionByName(skewed, allowMissingColumns=True)
            passages = checkpoint(_with_passage_bytes(passages, texts, windows))
            to_split = passages.filter(F.col("region").isNull())
            to_split = checkpoint(
                to_split.select(
                    F.struct(*_DIGEST_COLUMNS).alias("id"), "data", *_WEIGHT_COLUMNS
                )
            )
            skewed_matches = self._spans(
                to_split, _spread_for_skewed_keys(spread, windows.width)
            )
            matches = self._search_shards(passages.filter(F.col("region").isNotNull()))
            matches = matches.unionByName(
                _merge_overlapping_spans(
                    skewed_matches.select("id.*", *skewed_matches.columns[1:])
                )
            )

        return salted_join(
            locations.select("id", "offset", *_DIGEST_COLUMNS),
            matches,
            _DIGEST_COLUMNS,
            "inner",
        ).select(
            "id",
            (F.col("offset") + F.col("start")).alias("start"),
            (F.col("offset") + F.col("end")).alias("end"),
            *self.extras,
        )

    def _places_of_repeated_keys(self, texts: DataFrame, spread: int) -> DataFrame:
        windows = self.windows
        batch_bytes = 1 + _COMBINE_BATCH_BYTES * spread // windows.width

        def locate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in text_slices(batch["data"], batch_bytes):
                    yield _locate_passages(batch[row_slice], windows, spread)

        passthrough_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in texts.drop("data").dtypes
        )
        # Salts depend on row order, so sort to keep them deterministic across task retries.
        locations = texts.sortWithinPartitions("id").mapInArrow(
            locate_partition, f"{passthrough_schema}, {_LOCATION_SCHEMA}"
        )
        key_count = F.sum(_weight_columns(locations)["copies"]).over(
            Window.partitionBy("salted_key")
        )
        repeated = locations.withColumn("met", key_count).filter("met > 1 OR repeats")
        key = F.col("salted_key").bitwiseXOR(F.col("salt"))
        return repeated.withColumn("key", key).drop(
            "met", "salted_key", "salt", "repeats"
        )

    def _search_shards(self, passages: DataFrame) -> DataFrame:
        search = self.search
        windows = self.windows
        shard_bytes = self.shard_bytes

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, ["region"], shard_bytes):
                yield search(PassageShard.of(batch, windows))

        schema = ", ".join(
            f"{name} long" for name in (*_DIGEST_COLUMNS, "start", "end", *self.extras)
        )
        by_region = passages.repartition("region").sortWithinPartitions(
            "region", *_DIGEST_COLUMNS
        )
        return by_region.mapInArrow(search_partition, schema)


def _spread_for_skewed_keys(spread: int, width: int) -> int:
    """Return the spread to use when re-splitting passages with skewed keys.

    An edit to a common passage affects `width` windows. A spread of `s` splits them into
    `2 * width / s` passages and leaves about `s` windows skewed, which must be split individually.
    The chosen spread minimises the sum of the two.
    """
    optimal_spread = math.isqrt(2 * width)
    return optimal_spread if 2 * optimal_spread <= spread else 1


def _locate_passages(
    texts: pa.RecordBatch, windows: SlidingWindows, spread: int
) -> pa.RecordBatch:
    """Return each passage's location in `texts` and whether its key is already known to repeat."""
    slice_results = []
    for row_slice in text_slices(texts["data"]):
        hashed = windows.hashed(TextBatch.of(texts["data"][row_slice]))
        keys, rows, starts, ends, is_periodic = windows.passages(hashed, spread)
        digests = b"".join(map(xxhash.xxh3_128_digest, hashed.ranges(starts, ends)))
        high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        offsets = starts - hashed.offsets[rows]
        slice_results.append(
            (
                keys,
                rows + row_slice.start,
                offsets,
                ends - starts,
                high,
                low,
                is_periodic,
            )
        )
    keys, rows, offsets, sizes, high, low, is_periodic = map(
        np.concatenate, zip(*slice_results)
    )

    # Leave one passage per key unsalted so that it is grouped with those from other tasks. The rest
    # are already known to repeat and can be salted.
    order = keys.argsort(kind="stable")
    key_counts = np.diff(run_offsets(keys[order]))
    salts = np.empty(len(keys), np.int32)
    is_repeated = np.empty(len(keys), bool)
    salts[order], is_repeated[order] = enumerate_segments(key_counts)[1], np.repeat(
        key_counts > 1, key_counts
    )
    passthrough_cols = {
        name: texts[name].take(rows) for name in texts.column_names if name != "data"
    }
    location_cols = {
        "offset": offsets.astype(np.int32),
        "size": sizes.astype(np.int32),
        "digest_high": high,
        "digest_low": low,
        "salted_key": keys ^ salts,
        "salt": salts,
        "repeats": is_repeated | is_periodic,
    }
    return pa.record_batch(passthrough_cols | location_cols)


def _weight_columns(locations: DataFrame) -> dict[str, Column]:
    """Return the weights inherited from a re-split passage, or defaults for a single occurrence."""
    if "copies" in locations.columns:
        return {name: F.col(name) for name in _WEIGHT_COLUMNS}
    return {"copies": F.lit(1), "first_doc": F.col("id"), "last_doc": F.col("id")}


def _deduplicate_passages(locations: DataFrame) -> DataFrame:
    """Return the first location of each distinct passage, with its aggregated weights."""
    groups = locations.withColumns(_weight_columns(locations)).groupBy(
        *_DIGEST_COLUMNS, "key", "size"
    )
    return groups.agg(
        F.min(F.struct("id", "offset")).alias("first"),
        F.sum("copies").alias("copies"),
        F.min("first_doc").alias("first_doc"),
        F.max("last_doc").alias("last_doc"),
    ).select(*_DIGEST_COLUMNS, "key", "size", "first.*", *_WEIGHT_COLUMNS)


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans that belong to the same passage and have equal extra columns.

    A finer split can produce one span per window, and each would be joined back to every copy.
    """
    group_cols = spans.drop("start", "end").columns
    by_start = Window.partitionBy(group_cols).orderBy("start")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start"))
    runs = spans.withColumn("opens", run_start).withColumn(
        "start", F.max("opens").over(by_start)
    )
    return runs.groupBy(*group_cols, "start").agg(F.max("end").alias("end"))


def _with_region(locations: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Add `region`, a hash of where the key first occurs. The input must have no skewed keys."""
    bucket = F.struct(
        "id", F.floor(F.col("offset") / (_REGION_WINDOWS * windows.width))
    )
    return locations.withColumn(
        "region", F.xxhash64(F.min(bucket).over(Window.partitionBy("key")))
    )


def _with_passage_bytes(
    locations: DataFrame, texts: DataFrame, windows: SlidingWindows
) -> DataFrame:
    """Fetch the bytes at each location. Each text is shuffled only once for all its locations."""
    passthrough_cols = [*_DIGEST_COLUMNS, *_WEIGHT_COLUMNS, "region", "origin"]

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["data"]):
                yield from _extract_passages(
                    TextBatch.of(batch["data"][row_slice]),
                    batch["wanted"][row_slice],
                    windows,
                )

    location_list = F.collect_list(F.struct(*passthrough_cols, "offset", "size")).alias(
        "wanted"
    )
    by_text = (
        locations.withColumn("origin", F.xxhash64("id")).repartition("id").groupBy("id")
    )
    schema = ", ".join(
        [*(f"{name} long" for name in passthrough_cols), "offset int, data binary"]
    )
    joined = texts.select("id", "data").join(by_text.agg(location_list), "id")
    return joined.drop("id").mapInArrow(extract_partition, schema)


def _extract_passages(
    texts: TextBatch, location_lists: pa.ListArray, windows: SlidingWindows
) -> Iterator[pa.RecordBatch]:
    locations = pa.RecordBatch.from_struct_array(location_lists.flatten())
    rows = location_lists.value_parent_indices().to_numpy()
    offsets = locations["offset"].to_numpy()
    is_word_unit = np.full(len(rows), windows.unit == "words")
    starts, ends = byte_ranges(
        texts, rows, offsets, offsets + locations["size"].to_numpy(), is_word_unit
    )
    for row_slice in split_by_weight(sizes_to_offsets(ends - starts), SLICE_BYTES):
        data = texts.extract(starts[row_slice], ends[row_slice]).to_arrow()
        yield locations[row_slice].drop_columns("size").append_column("data", data)
