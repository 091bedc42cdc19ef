"""Near-duplicate detection by Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, then split into `max_distance + 2` bit fields. Two fingerprints
within the distance match on at least two fields, so one hash table per pair of fields guarantees
that they share a bucket (Manku et al., 2007). Each bucket is searched with bit slicing and emits a
spanning forest instead of all matching pairs. There are no false negatives.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.llm.batches import group_offsets
from earnlens.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from earnlens.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from earnlens.llm.frames import (
    checkpoint,
    quoted_columns,
    deduplicate_by_id,
    utf8_bytes,
)
from earnlens.llm.tiles import TILE_KEYS, map_tiles
from earnlens.operators.lookup import Lookup, salted_join

_SHINGLE_SEED = 42
_FIELDS_PER_KEY = 2
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text_col: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text column as a signed long.

    Text is split on ASCII whitespace, and A-Z is lowercased. A bit is set if it is set in the XXH64
    hash of more than half the shingles, counting duplicates. A text shorter than a shingle is
    treated as one shingle. Null texts and texts with no words have a fingerprint of zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8_bytes(text_col))


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    *,
    id_col: str = "doc_id",
    part_rows: int = 4096,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Two fingerprints are connected if their Hamming distance is at most `max_distance`. `part_rows`
    limits how much of a skewed bucket one task compares, and does not affect the result.
    """
    if not 0 <= max_distance <= BITS - _FIELDS_PER_KEY:
        raise ValueError(
            f"max_distance must lie between 0 and {BITS - _FIELDS_PER_KEY}"
        )
    members = checkpoint(fingerprints.select(F.col(id_col).alias("id"), "fingerprint"))
    nodes = members.groupBy("fingerprint").agg(F.min("id").cast("long").alias("node"))
    nodes = checkpoint(nodes)

    bucketed = nodes.withColumn("bucket", F.explode(_bucket_keys(max_distance)))
    edges = map_tiles(
        bucketed,
        partial(_link_pairs_in_tiles, radius=max_distance),
        EDGE_SCHEMA,
        part_rows,
    )
    components = nodes.join(connected_components(edges), "node", "left").select(
        "fingerprint", F.coalesce("component_id", "node").alias("component_id")
    )
    return salted_join(members, components, ["fingerprint"], "inner").select(
        F.col("id").alias(id_col), "fingerprint", "component_id"
    )


def find_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `fingerprint` and `component_id` (the smallest id in its cluster).

    Null and empty texts have a fingerprint of zero, which is clustered like any other. Long texts
    are not truncated. Rows are deduplicated by id, and rows with a null id are dropped. Other
    columns are ignored, regardless of their names. Empty input gives empty output.
    """
    fingerprint_col = fingerprint(text_col, shingle_words).alias("fingerprint")
    fingerprints = deduplicate_by_id(documents, id_col).select(id_col, fingerprint_col)
    return cluster_fingerprints(fingerprints, max_distance, id_col=id_col)


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns unchanged.

    The texts are shuffled only if the set of duplicate ids is too large to broadcast.
    """
    documents = deduplicate_by_id(documents, id_col)
    fingerprints = documents.select(
        id_col, fingerprint(text_col, shingle_words).alias("fingerprint")
    )
    clusters = cluster_fingerprints(fingerprints, max_distance, id_col=id_col)
    duplicate_ids = Lookup(
        clusters.filter(F.col(id_col) != F.col("component_id")).select(id_col)
    )
    return duplicate_ids.join(documents, id_col, "left_anti", hot_keys=False).select(
        quoted_columns(documents)
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        columns = (
            words[i : i + _SHINGLE_BATCH_SIZE] for i in range(start, start + width)
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(_SHINGLE_SEED)
        )
        bit_counts += unpack_bits(np.fromiter(hashes, np.uint64)).sum(
            axis=0, dtype=np.uint16
        )
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view(np.int64)[0]
    )


def _bucket_keys(max_distance: int) -> Column:
    num_fields = max_distance + _FIELDS_PER_KEY
    fields = [
        sum(1 << bit for bit in range(field, BITS, num_fields))
        for field in range(num_fields)
    ]
    masks = np.array(
        [sum(key_fields) for key_fields in combinations(fields, _FIELDS_PER_KEY)],
        np.uint64,
    )
    signed_masks = [F.lit(mask).cast("long") for mask in masks.view(np.int64).tolist()]
    return F.array(
        *(
            F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask))
            for mask in signed_masks
        )
    )


def _link_pairs_in_tiles(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    tile_offsets = group_offsets(batch, TILE_KEYS)
    part_offsets = group_offsets(batch, [*TILE_KEYS, "part"])
    tile_end, part_end = (
        np.repeat(offsets[1:], np.diff(offsets))
        for offsets in (tile_offsets, part_offsets)
    )
    is_single_part = batch["low_part"].to_numpy() == batch["high_part"].to_numpy()
    starts = np.where(is_single_part, np.arange(len(batch)) + 1, part_end)

    union_find = UnionFind(batch["node"].to_numpy())
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    for left, right in find_hamming_pairs(fingerprints, starts, tile_end, radius):
        union_find.unite(left, right)
    return union_find.links()
