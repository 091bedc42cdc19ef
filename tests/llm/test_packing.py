import struct
import zlib
from collections import Counter
from itertools import combinations, groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import packing, queries, recipe
from tests.llm import corpus
from tests.support import get_data_folder, rows

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def split_into_pieces(texts, capacity):
    for doc_id, text in sorted(texts.items()):
        ids = [*corpus.token_ids(text), recipe.EOS_TOKEN_ID]
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            piece_tokens = ids[max(0, end - capacity) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_tokens)}I", *piece_tokens))
            yield doc_id, piece, end - len(piece_tokens), len(piece_tokens), checksum


def sequence_sizes(packed_df):
    """Return the size of each sequence, asserting that its pieces are contiguous."""
    sizes = []
    for _, pieces in groupby(
        rows(packed_df, "sequence_id", "offset", "length"), lambda row: row[0]
    ):
        sizes.append(0)
        for _, offset, length in pieces:
            assert offset == sizes[-1]
            sizes[-1] += length
    return sizes


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=11))
def test_each_bin_is_optimally_filled_given_its_longest_piece(lengths):
    remaining = Counter(lengths)
    for combination, num_bins in packing.plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(c)
                for n in range(len(others) + 1)
                for c in combinations(others, n)
            )
            assert sum(combination.elements()) == max(
                total for total in sums if total <= 20
            )
            assert combination <= remaining and longest in combination
            remaining -= combination
    assert not remaining


def test_uses_fewer_bins_than_best_fit_decreasing():
    # Best-fit decreasing pairs the length-3 pieces, so it needs three bins for every two used here.
    assert list(packing.plan_bins({3: 2 * 10**9, 2: 4 * 10**9}, 7)) == [
        ({3: 1, 2: 2}, 2 * 10**9)
    ]


def test_query_matches_reference_tokenizer_with_minimal_padding(spark):
    packed_df = queries.packed_pieces(spark, get_data_folder("sf0.01"))
    texts = corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01")
    assert rows(packed_df, *PIECE_COLUMNS) == list(split_into_pieces(texts, 1024))
    sizes = sequence_sizes(packed_df)
    assert max(sizes) == 1024 and sum(sizes) > 0.99 * 1024 * len(sizes)


def test_edge_case_documents_round_trip_through_packing(spark, many_partitions):
    boundary_texts = {10 + size: " a" * (size - 1) for size in (63, 64, 65, 128)}
    texts = (
        corpus.make_edge_case_texts()
        | boundary_texts
        | {100 + n: "same" for n in range(300)}
    )
    docs_df = corpus.make_dirty_documents(spark, texts)
    packed_df = packing.pack_chunks(
        packing.chunk_documents(docs_df, recipe.load_vocabulary(), 64, 2), 64
    )
    assert rows(packed_df, *PIECE_COLUMNS) == list(split_into_pieces(texts, 64))
    assert max(sequence_sizes(packed_df)) == 64

    sequences = dict(rows(packing.assemble_sequences(packed_df), "sequence_id", "ids"))
    restored = {doc_id: [] for doc_id in texts}
    for doc_id, _, sequence_id, offset, length in rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        restored[doc_id] += sequences[sequence_id][offset : offset + length]
    assert restored == {
        doc_id: [*corpus.token_ids(text), 2] for doc_id, text in texts.items()
    }


def test_rejects_pieces_that_do_not_fit(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_chunks(
            spark.range(4).selectExpr("id doc_id", "0 piece", "id length"), 2
        )


def test_handles_empty_input(spark):
    pieces_df = packing.chunk_documents(
        corpus.documents(spark, {}), recipe.load_vocabulary(), 8, 2
    )
    assert rows(packing.pack_chunks(pieces_df, 8)) == []
