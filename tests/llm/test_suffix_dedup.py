import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import queries
from earnlens.llm.batches import TextBatch
from earnlens.llm.fm_index import build_suffix_array
from earnlens.llm.induced_sort import suffix_array
from earnlens.llm.spill import Workspace
from earnlens.llm.suffix_dedup import find_repeated_bytes, find_shared_words
from earnlens.llm.windows import SlidingWindows
from tests.llm import corpus
from tests.support import get_data_folder, rows

RUNS = st.lists(
    st.tuples(st.lists(st.integers(1, 3), max_size=3), st.integers(1, 9)), max_size=12
)


def assert_dedup_matches_brute_force(spans, texts, width):
    masks = corpus.repeated_byte_masks(texts, width)
    actual = {
        doc_id: (remaining, [(span["start"], span["end"]) for span in removed])
        for doc_id, remaining, removed in rows(spans.cut())
    }
    assert actual == {
        doc_id: (
            corpus.remove_masked_bytes(texts[doc_id], mask),
            [m.span() for m in re.finditer(b"\1+", mask)],
        )
        for doc_id, mask in masks.items()
    }


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS, st.sampled_from([1, 2, 5, 400]), st.sampled_from([2, 7, 1000]))
def test_induced_sort_matches_naive_suffix_and_lcp_arrays(runs, max_lcp, block_size):
    text = [symbol for unit, repeats in runs for symbol in unit * repeats] + [0]
    result = suffix_array(np.array(text, np.uint16), 4, max_lcp, Workspace(block_size))
    suffixes = sorted(text[i:] for i in range(len(text)))
    expected_lcp = [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert result.positions.tolist() == [len(text) - len(suffix) for suffix in suffixes]
    assert result.shared.tolist() == [0, *expected_lcp, 0]


def test_sort_peak_memory_is_below_output_size():
    text = np.array([*corpus.generate_prose(1, 100_000).encode(), 0], np.uint16)
    tracemalloc.start()
    result = suffix_array(text, 256, 400, Workspace(block=2**11))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.array_equal(result.positions, build_suffix_array(text))
    assert peak_bytes < (result.positions.nbytes + result.shared.nbytes) / 2


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1), st.integers(1, 6))
def test_each_window_belongs_to_one_passage_with_content_defined_key(texts, spread):
    data = "".join(texts)
    passages = SlidingWindows(6, "bytes").passages(
        TextBatch.of(pa.array(texts).cast(pa.binary())), spread
    )
    window_keys = [
        (pos, key)
        for key, _, start, end, _ in zip(*passages)
        for pos in range(start, end - 5)
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    assert [pos for pos, _ in window_keys] == [
        pos for a, b in zip(offsets, offsets[1:]) for pos in range(a, b - 5)
    ]
    content_keys = {(data[pos : pos + 6], key) for pos, key in window_keys}
    assert len(content_keys) == len(dict(content_keys))
    for *_, start, end, is_periodic in zip(*passages):
        windows = [data[pos : pos + 6] for pos in range(start, end - 5)]
        assert is_periodic or len(windows) == len(set(windows))


def test_query_matches_brute_force(spark):
    texts = corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01")
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            corpus.sha256(remaining_text),
        )
        for doc_id, mask in sorted(corpus.repeated_byte_masks(texts, 400).items())
        for remaining_text in [corpus.remove_masked_bytes(texts[doc_id], mask)]
    ]
    remaining_words = corpus.remove_shared_windows(texts, 51)
    expected = [
        (
            doc_id,
            *row,
            len(corpus.split_words(texts[doc_id])) - len(remaining_words[doc_id]),
        )
        for doc_id, *row in expected
    ]
    assert any(n_words and not n_removed for _, _, n_removed, *_, n_words in expected)
    assert rows(queries.repeated_bytes(spark, get_data_folder("sf0.01"))) == expected


def test_finds_all_repeated_bytes_with_skewed_keys_and_small_shards(spark):
    rng = random.Random(1)
    footer = corpus.generate_prose(0, 14)
    texts = {
        n: corpus.generate_prose(n % 70, 9)
        + footer[: rng.randrange(30, 80)]
        + corpus.generate_prose(n, n % 5)
        for n in range(90)
    }
    texts |= {100: "ab" * 20, 101: "cd" * 21, 102: "e" * 40, 103: "f" * 300}
    spans = find_repeated_bytes(
        corpus.documents(spark, texts),
        40,
        shard_bytes=3000,
        crowd=2,
        workspace=Workspace(256),
    )
    assert_dedup_matches_brute_force(spans, texts, 40)


def test_common_footer_does_not_produce_one_span_per_window(spark):
    texts = {
        n: f"{corpus.generate_prose(n, 20)} {corpus.generate_prose(-99, 20)}{n}"
        for n in range(30)
    }
    spans = find_repeated_bytes(corpus.documents(spark, texts), 40, crowd=2)
    assert spans.rows.count() < 15 * len(texts)


def test_handles_edge_case_rows_and_repeated_bytes_at_length_threshold(spark):
    at_threshold, below_threshold, split_text = (
        corpus.sha256(bytes([n])) * 7 for n in range(3)
    )
    texts = corpus.make_edge_case_texts() | {
        10: f"<{at_threshold[:400]}>{below_threshold[:399]}<",
        11: f"({at_threshold[:400]}){below_threshold[:399]}(",
        12: split_text[:200],
        13: split_text[200:400],
        14: split_text[:400],
    }
    assert_dedup_matches_brute_force(
        find_repeated_bytes(corpus.make_dirty_documents(spark, texts)), texts, 400
    )


def test_removal_preserves_schema_and_utf8_character_boundaries(spark):
    # In UTF-8, "é" and "ĩ" share their last byte, and "ä" and "ö" share their first.
    texts = {
        1: "1é shared words ä2",
        2: "3ĩ shared words ö4",
        3: None,
        4: " shared words ",
    }
    docs_df = corpus.make_dirty_documents(spark, texts)
    deduped_df = find_repeated_bytes(docs_df, 10).remove()
    assert deduped_df.dtypes == docs_df.dtypes
    assert rows(deduped_df, "text", "spans") == [
        (text, "spans") for text in (None, "", "12", "34")
    ]


@pytest.mark.parametrize("texts", [{}, {1: "short"}])
def test_handles_input_without_a_full_window(spark, texts):
    assert_dedup_matches_brute_force(
        find_repeated_bytes(corpus.documents(spark, texts)), texts, 400
    )


def test_finds_all_shared_words_with_skewed_keys_and_small_shards(spark):
    rng = random.Random(2)
    words = [word + space for word in ("a", "bb", "ç") for space in (" ", "\n\t")]
    texts = {n: "".join(rng.choices(words, k=n % 30)) for n in range(-40, 40)}
    spans = find_shared_words(
        corpus.documents(spark, texts),
        7,
        shard_bytes=3000,
        crowd=8,
        workspace=Workspace(64),
    )
    assert corpus.collect_remaining_words(spans.cut()) == corpus.remove_shared_windows(
        texts, 7
    )


def test_handles_edge_case_rows_and_shared_words_at_length_threshold(spark):
    words = [f"w{n}" for n in range(51)]
    unshared_text = corpus.generate_prose(9, 60)
    texts = corpus.make_edge_case_texts() | {
        10: " ".join(["before", *words]),
        11: "\r\n".join([*words, "after"]),
        12: " ".join(words[:50]),
        13: f"{unshared_text} {unshared_text}",
    }
    spans = find_shared_words(corpus.make_dirty_documents(spark, texts))
    assert corpus.collect_remaining_words(spans.cut()) == corpus.remove_shared_windows(
        texts, 51
    )
    coverage = dict(rows(spans.coverage(), "doc_id", "covered"))
    assert coverage == {3: 120, 6: 120, 2**40: 120, 10: 51, 11: 51}
