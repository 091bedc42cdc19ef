import hashlib
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from earnlens.llm import queries
from earnlens.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus
from tests.support import get_data_folder, rows


def reference_feistel(index, size, seed):
    """Compute one row's permuted position using Python integers and the SplitMix64 constants."""
    half_domain = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, half_domain)
        for round_key in struct.unpack(
            "<8Q", hashlib.shake_128(b"%d" % seed).digest(64)
        ):
            mixed = (right + round_key) % 2**64
            for shift, factor in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
                (31, 1),
            ):
                mixed = (mixed ^ mixed >> shift) * factor % 2**64
            left, right = right, left ^ mixed % half_domain
        if (index := left * half_domain + right) < size:
            return index


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=1)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions) == permutation.inverse(positions).tolist() == indices.tolist()
    )


def test_permutation_supports_indices_beyond_32_bits():
    permutation = FeistelPermutation(10**15, seed=0)
    indices = np.array([0, 2**32, 10**15 - 1])
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )


def test_permutation_is_uncorrelated_with_input_order_and_other_seeds():
    indices = np.arange(20_000)
    order_a, order_b = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (1, 2)
    )
    assert (
        np.abs(
            np.corrcoef([indices, order_a, np.roll(order_a, 1), order_b]) - np.eye(4)
        ).max()
        < 0.03
    )


def test_query_assigns_balanced_shards_with_contiguous_slots(spark):
    texts = corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01")
    result_df = queries.shard_assignment(spark, get_data_folder("sf0.01"))
    assert rows(result_df, "slot", "shard") == [
        divmod(position, 24) for position in range(len(texts))
    ]
    assert rows(result_df, "doc_id", "slot", "shard") == [
        (doc_id, *divmod(reference_feistel(index, len(texts), 0), 24))
        for index, doc_id in enumerate(sorted(texts))
    ]
    encoded = sorted((doc_id, (text or "").encode()) for doc_id, text in texts.items())
    assert rows(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(data) + 8, zlib.crc32(data), "rows", None)
        for doc_id, data in encoded
    ]


def test_shard_files_preserve_permutation_order(spark, many_partitions, tmp_path):
    ids = np.arange(-50, 450) * 2**33
    docs_df = corpus.documents(spark, dict.fromkeys(ids.tolist(), "same"))
    write_shards(assign_shards(docs_df, 3, seed=7), str(tmp_path / "out"))
    permuted_ids = ids[
        FeistelPermutation(len(ids), seed=7).inverse(np.arange(len(ids)))
    ]
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        written_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert written_ids == permuted_ids[shard::3].tolist() and len(files) > 1


def test_handles_edge_case_rows(spark):
    result_df = assign_shards(
        corpus.make_dirty_documents(spark, corpus.make_edge_case_texts()), 20
    )
    assert dict(rows(result_df, "doc_id", "text")) == corpus.make_edge_case_texts()
    assert rows(result_df, "shard", "slot") == [
        (shard, 0) for shard in range(len(corpus.make_edge_case_texts()))
    ]


def test_handles_empty_input(spark):
    assert rows(assign_shards(corpus.documents(spark, {}), 2)) == []
