import json
import os
import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from earnlens.llm import bpe, queries, recipe
from earnlens.llm.vocabulary import Vocabulary
from earnlens.llm.word_trie import WordTrie
from tests.llm import corpus
from tests.support import get_data_folder, rows

EDGE_CASE_FRAGMENTS = "' 's 'll 're l s a aa é 漢 😀 1 ٣ ! = <|endoftext|> <|".split()
EDGE_CASE_FRAGMENTS += [" ", "  ", "\n", "\t", "\x00", "\x1c", "\x85", " ", " "]


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_vocabulary()


@pytest.fixture(scope="module")
def codec(vocabulary):
    return bpe.Codec(vocabulary)


def encode_texts(codec, texts):
    return pa.concat_arrays(list(codec.encode(pa.array(texts).cast(pa.binary()))))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(codec, texts):
    ids = encode_texts(codec, texts)
    assert ids.to_pylist() == list(map(corpus.token_ids, texts))
    assert codec.decode(ids).to_pylist() == texts


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_tokenizer(codec, ids):
    expected = corpus.library_tokenizer().decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [expected]


@pytest.mark.parametrize("seed", range(5))
def test_random_overlapping_merges_match_reference_tokenizer(tmp_path, seed):
    config, rng = json.loads(corpus.library_tokenizer().to_str()), random.Random(seed)
    token_to_id = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in token_to_id and len(left + right) < 7:
            token_to_id[left + right] = len(token_to_id)
            tokens.append(left + right)
            merges.append([left, right])
    config |= {
        "added_tokens": [],
        "model": config["model"] | {"vocab": token_to_id, "merges": merges},
    }
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))

    texts = ["".join(rng.choices("ab", k=rng.randrange(16))) for _ in range(2000)]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(texts)
    ]
    assert (
        encode_texts(bpe.Codec(Vocabulary.from_file(path)), texts).to_pylist()
        == expected
    )


def test_trie_stores_shared_prefix_once():
    trie = WordTrie.of(pa.array([b"tea", b"to", b"team", b"ten"]))
    assert trie.labels.tobytes() == b"teamno"
    assert (trie.depths.tolist(), trie.word_nodes.tolist()) == (
        [1, 2, 3, 4, 3, 2],
        [2, 5, 3, 4],
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_matches_reference_tokenizer(spark):
    expected = []
    for doc_id, text in sorted(
        corpus.load_column_mapping("documents", "doc_id", "text", "sf0.01").items()
    ):
        ids = corpus.token_ids(text)
        digests = map(
            corpus.sha256, (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.token_round_trip(spark, get_data_folder("sf0.01"))) == expected


def test_round_trip_preserves_edge_case_rows(spark, vocabulary):
    df = corpus.make_dirty_documents(
        spark, corpus.make_edge_case_texts() | {8: "a" * 20_000}
    )
    decoded_df = bpe.decode(bpe.encode(df, vocabulary), vocabulary, text_col="decoded")
    actual = rows(decoded_df, "doc_id", "text", "ids", "decoded")
    assert actual == [
        (doc_id, text, corpus.token_ids(text), text or "")
        for doc_id, text in rows(df, "doc_id", "text")
    ]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = spark.createDataFrame([(None,), ([None, 64, -1, 10**6],)], "ids array<int>")
    assert rows(bpe.decode(df, vocabulary), "text") == [("",), ("a",)]


def test_handles_empty_input(spark, vocabulary):
    assert rows(bpe.encode(corpus.documents(spark, {}), vocabulary)) == []
