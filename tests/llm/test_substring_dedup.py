import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import passages, queries
from earnlens.llm.fm_index import FMIndex
from earnlens.llm.statements import COPIED_WORDS_SQL
from earnlens.llm.substring_dedup import find_copied_words
from earnlens.llm.wavelet_tree import WaveletTree
from tests.llm import corpus
from tests.support import assert_results_equal, get_data_folder, rows


def expected_remaining_words(texts, width):
    seen, remaining = set(), {}
    for doc_id in sorted(texts):
        words = corpus.split_words(texts[doc_id])
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        remaining[doc_id] = [word for i, word in enumerate(words) if i not in removed]
        seen.update(windows)
    return remaining


def test_wavelet_tree_has_exact_ranks_and_is_compressed():
    rng = np.random.default_rng(1)
    _, symbols, counts = np.unique(
        rng.zipf(1.5, 20_000), return_inverse=True, return_counts=True
    )
    tree = WaveletTree(symbols)
    query_symbols = rng.integers(len(counts), size=300)
    positions = rng.integers(20_001, size=(2, 300))
    expected = [
        [np.sum(symbols[:pos] == symbol) for pos, symbol in zip(row, query_symbols)]
        for row in positions
    ]
    assert tree.rank(query_symbols, positions).tolist() == expected
    entropy = -(counts * np.log2(counts / len(symbols))).sum()
    assert (
        tree.stored_bits
        < entropy + len(symbols)
        < 0.7 * len(symbols) * np.log2(len(counts))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("12", max_size=25)), st.integers(1, 6))
def test_matches_cover_exactly_the_windows_seen_in_earlier_texts(texts, width):
    texts = ["12", *texts]
    joined = "".join(f"{text}0" for text in texts)
    symbols = np.array(list(joined), int)
    lengths = np.array(list(map(len, texts)))
    doc_ids = np.arange(len(texts))
    ends = np.cumsum(lengths + 1) - 1
    index = FMIndex(symbols, np.repeat(doc_ids, lengths + 1))
    matches = list(zip(*index.matches(symbols, ends - lengths, ends, doc_ids, width)))

    assert sorted(
        pos for _, start, end, _ in matches for pos in range(start, end - width + 1)
    ) == [
        pos
        for doc_id, end in enumerate(ends)
        for pos in range(end - lengths[doc_id], end - width + 1)
        if any(joined[pos : pos + width] in earlier for earlier in texts[:doc_id])
    ]
    for _, start, end, source_id in matches:
        assert source_id == next(
            doc_id for doc_id, text in enumerate(texts) if joined[start:end] in text
        )


def test_query_matches_reference_sql_and_brute_force(spark):
    result_df = queries.copied_words(spark, get_data_folder("sf0.01"))
    assert_results_equal(result_df, corpus.query_documents(COPIED_WORDS_SQL, "sf0.01"))
    remaining = expected_remaining_words(
        corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01"), 13
    )
    digests = [
        (doc_id, corpus.sha256(" ".join(words).encode()))
        for doc_id, words in remaining.items()
    ]
    assert rows(result_df, "doc_id", "kept_sha256") == digests


def test_whitespace_variants_of_a_passage_are_indexed_once(spark, monkeypatch):
    texts = {
        n: "".join(f"w{k}" + " \n"[n >> k & 1] for k in range(13)) for n in range(5000)
    }
    indexed_counts = []
    original_search = passages.PassageSearch._search_shards

    def spy_search_shards(self, passages_df):
        indexed_counts.append(passages_df.count())
        return original_search(self, passages_df)

    monkeypatch.setattr(passages.PassageSearch, "_search_shards", spy_search_shards)
    spans = find_copied_words(corpus.documents(spark, texts))
    assert corpus.collect_remaining_words(spans.cut()) == expected_remaining_words(
        texts, 13
    )
    assert indexed_counts == [1]


def test_finds_all_duplicates_with_skewed_keys_and_small_shards(spark):
    rng = random.Random(1)
    texts = {
        doc_id: "".join(
            rng.choice("abc") + rng.choice([" ", " ", "\n\t"])
            for _ in range(doc_id % 30)
        )
        for doc_id in rng.sample(range(-500, 500), 80)
    }
    spans = find_copied_words(
        corpus.documents(spark, texts), 6, shard_bytes=3000, crowd=8
    )
    assert corpus.collect_remaining_words(spans.cut()) == expected_remaining_words(
        texts, 6
    )


def test_handles_edge_case_rows_and_duplicates_at_length_threshold(spark):
    words = [f"w{n}" for n in range(13)]
    texts = corpus.make_edge_case_texts() | {
        10: " ".join(words * 2),
        11: "\r\n".join(["before", *words, "after"]),
        12: " ".join(words[:12]),
        13: " ".join(words).upper(),
        14: " ".join(words),
    }
    spans = find_copied_words(corpus.make_dirty_documents(spark, texts))
    remaining = corpus.collect_remaining_words(spans.cut())
    assert remaining == expected_remaining_words(texts, 13)
    assert (remaining[10], remaining[11], remaining[12]) == (
        words * 2,
        ["before", "after"],
        words[:12],
    )
    sources = rows(spans.rows.select("id", "source_id").distinct())
    assert sources == [(6, 3), (11, 10), (14, 10), (2**40, 3)]


def test_handles_empty_input(spark):
    assert rows(find_copied_words(corpus.documents(spark, {})).remove()) == []
