import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from earnlens.llm import queries
from earnlens.llm.reduced_words import ReducedWords
from earnlens.llm.spelling import count_words, group_variants
from tests.llm import corpus
from tests.support import get_data_folder, make_df, rows

WORDS = st.text("abé😀", min_size=1, max_size=5)


def generate_single_edits(word, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        a + inserted + b[n_deleted:]
        for a, b in splits
        for inserted in ["", *alphabet]
        for n_deleted in (0, 1)
    }
    return edits - {word}


def brute_force_corrections(counts):
    """Compute expected corrections by trying each single edit of each word over the full alphabet."""
    alphabet = set("".join(counts))
    neighbours = {
        word: generate_single_edits(word, alphabet) & counts.keys() for word in counts
    }
    candidates = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: candidate
        for word, candidate in candidates.items()
        if counts[candidate] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


def count_eligible_words(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    return {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}


def make_vocabulary_df(spark, word_counts):
    return make_df(
        spark,
        "word string, n long",
        [{"word": word, "n": n} for word, n in word_counts],
    )


@settings(deadline=None, database=None)
@given(WORDS, st.integers(1, 8))
def test_reduced_neighbourhood_contains_all_single_edits(word, alphabet_size):
    edits = sorted(generate_single_edits(word, "abé😀z") - {""})
    reduced = ReducedWords(pa.array([word, *edits]), alphabet_size)
    positions = np.arange(len(word) + 1)
    assert set(reduced.codes[1:]) <= set(
        reduced.neighbours(0 * positions, positions).ravel()
    )


@settings(max_examples=500, deadline=None, database=None)
@given(WORDS, WORDS)
def test_verification_accepts_exactly_one_edit(word, candidate):
    (position,) = ReducedWords(pa.array([word, candidate]), 2).place_of_edit(
        *np.array([[0], [1]])
    )
    assert (position >= 0) == (candidate in generate_single_edits(word, "abé😀"))


def test_query_matches_brute_force(spark):
    counts = count_eligible_words(
        corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01").values()
    )
    assert rows(
        queries.spelling_variants(spark, get_data_folder("sf0.01"))
    ) == brute_force_corrections(counts)


@pytest.mark.parametrize(("symbols", "part_rows"), [(1, 1000), (3, 7)])
def test_finds_all_neighbours_with_skewed_buckets_and_any_alphabet_size(
    spark, symbols, part_rows
):
    rng = random.Random(symbols)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(500)]
    words += ["common" + word for word in words[:250]]
    counts = {word: rng.randint(1, 40) for word in words}
    result_df = group_variants(
        make_vocabulary_df(spark, counts.items()), symbols=symbols, part_rows=part_rows
    )
    assert rows(result_df) == brute_force_corrections(counts)


def test_resolves_corrections_ties_and_long_chains(spark):
    chain = {"z" * length: 2**length for length in range(3, 14)}
    word_counts = [
        ("colour", 5),
        ("colour", 5),
        ("color", 20),
        ("colors", 11),
        ("colÿr", 3),
    ]
    word_counts += [
        ("xay", 1),
        ("x😀y", 9),
        ("x\uffffy", 9),
        (None, 9),
        ("", 9),
        ("xy", None),
        ("xby", 0),
    ]
    vocabulary_df = corpus.with_conflicting_columns(
        make_vocabulary_df(spark, [*word_counts, *chain.items()])
    )
    actual = {word: rest for word, *rest in rows(group_variants(vocabulary_df))}
    assert actual["colour"] == ["color", "color", 10, 1, 20]
    assert actual["colors"] == [None, "colors", 11, 1, None]
    assert actual["xay"] == ["x\uffffy", "x\uffffy", 1, 2, 9]
    assert {actual[word][1] for word in chain} == {"z" * 13} and len(actual) == 7 + len(
        chain
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "ab" * 20_000
    texts = corpus.make_edge_case_texts() | {
        10: f"{long_word} " * 6 + f"{long_word[1:]}," * 3,
        11: "ÉCOLE×s1four " * 3,
    }
    docs_df = corpus.make_dirty_documents(spark, texts)
    counts = count_eligible_words(text for (text,) in rows(docs_df, "text"))
    assert counts["École×s"] == 3
    actual = rows(group_variants(count_words(docs_df)))
    expected_short = brute_force_corrections(
        {word: n for word, n in counts.items() if len(word) < 99}
    )
    expected_long = [
        (long_word, None, long_word, 6, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 6),
    ]
    assert actual == sorted(expected_short + expected_long)


def test_handles_empty_input(spark):
    assert rows(group_variants(count_words(corpus.documents(spark, {})))) == []
