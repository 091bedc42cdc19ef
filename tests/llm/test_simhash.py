import random

import numpy as np
import pytest

from earnlens.llm import queries, simhash
from earnlens.llm.bit_slices import find_hamming_pairs
from tests.llm import corpus
from tests.support import get_data_folder, rows


def clustered_fingerprints(count, seed):
    """Generate fingerprints that are random or copy an earlier one with up to five bits flipped."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        fingerprints.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    fingerprints[0] ^ flip_mask,
                    fingerprints[-1] ^ flip_mask,
                ]
            )
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_search_finds_exactly_the_pairs_within_radius(radius):
    fingerprints = clustered_fingerprints(200, radius)
    starts, stops = np.random.default_rng(radius).integers(201, size=(2, 200))
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), starts, stops, radius
    )
    assert [pair for left, right in pair_batches for pair in zip(left, right)] == [
        (i, j)
        for i in range(200)
        for j in range(starts[i], stops[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "part_rows"), [(3, 16), (1, 4096)])
def test_clustering_matches_brute_force_with_skewed_buckets(spark, radius, part_rows):
    fingerprints = dict(enumerate(clustered_fingerprints(600, 1)))
    signed_rows = [
        (doc_id, value - (value >> 63 << 64)) for doc_id, value in fingerprints.items()
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    result_df = simhash.cluster_fingerprints(
        fingerprints_df, radius, part_rows=part_rows
    )
    assert dict(rows(result_df, "doc_id", "component_id")) == corpus.hamming_components(
        fingerprints, radius
    )


def test_query_matches_all_pairs_comparison(spark):
    texts = corpus.load_column_mapping("documents", "doc_id", "text")
    fingerprints = {doc_id: corpus.simhash(text) for doc_id, text in texts.items()}
    components = corpus.hamming_components(fingerprints)
    result_df = queries.simhash_groups(spark, get_data_folder("sf0.001"))
    assert rows(result_df) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(texts)
    ]


def test_handles_edge_case_rows(spark):
    texts = corpus.make_edge_case_texts() | {
        8: "a tie of two",
        9: "ONE\n",
        10: "É",
        11: "é",
    }
    fingerprints = {doc_id: corpus.simhash(text) for doc_id, text in texts.items()}
    components = corpus.hamming_components(fingerprints)
    docs_df = corpus.make_dirty_documents(spark, texts)
    actual = [
        (doc_id, value % 2**64, component)
        for doc_id, value, component in rows(simhash.find_near_duplicates(docs_df))
    ]
    assert actual == [
        (doc_id, fingerprints[doc_id], components[doc_id]) for doc_id in sorted(texts)
    ]
    assert (fingerprints[-5], components[1], components[9], components[11]) == (
        0,
        -5,
        2,
        11,
    )

    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "doc_id") == [
        (doc_id,) for doc_id in sorted(set(components.values()))
    ]


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(corpus.documents(spark, {})).isEmpty()
