"""Byte-level BPE encoding and decoding of a text column, without a shuffle.

Each task splits its texts into words, encodes the distinct words with a trie and maps their token
ids back onto the texts. Results match the tokenizers library with no special tokens added or
skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earnlens.llm.batches import TextBatch, list_offsets, release_memory, text_slices
from earnlens.llm.frames import valid_utf8_bytes
from earnlens.llm.pretokenize import WordSplitter
from earnlens.llm.vocabulary import Vocabulary
from earnlens.llm.word_trie import WordEncoder

# Bytes of text per trie. A larger value re-encodes fewer words but uses more memory.
_TRIE_BYTES = 2**24


class Codec:
    """Encodes and decodes Arrow arrays inside a task."""

    def __init__(self, vocabulary: Vocabulary):
        self._splitter = WordSplitter(vocabulary.reserved)
        self._encoder = WordEncoder(vocabulary)
        self._spellings = pa.array([*vocabulary.spellings, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each UTF-8 text, one chunk of texts at a time."""
        for chunk in text_slices(texts, _TRIE_BYTES):
            yield from self._encode_together(texts[chunk])
            release_memory()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        empty_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(empty_id).to_numpy()
        valid_ids = np.where((flat_ids < 0) | (flat_ids > empty_id), empty_id, flat_ids)
        data, offsets = TextBatch.of(self._spellings.take(valid_ids))
        text_bytes = TextBatch(data, offsets[list_offsets(ids)]).to_arrow()
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )

    def _encode_together(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        word_chunks, first_word_indices = [], []
        for text_slice in text_slices(texts):
            chunk = TextBatch.of(texts[text_slice])
            offsets = self._splitter.word_offsets(chunk)
            word_chunks.append(
                TextBatch(chunk.data, offsets).to_arrow().dictionary_encode()
            )
            first_word_indices.append(np.searchsorted(offsets, chunk.offsets))
        word_chunks = pa.chunked_array(word_chunks).unify_dictionaries().chunks

        encodings = self._encoder.encode(word_chunks[0].dictionary)
        for chunk, first_words in zip(word_chunks, first_word_indices, strict=True):
            ids = encodings.take(chunk.indices)
            yield pa.ListArray.from_arrays(ids.offsets.take(first_words), ids.values)


def encode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_col: str = "text",
    ids_col: str = "ids",
) -> DataFrame:
    """Add a column of token ids. Null and empty texts give an empty list, and no rows are dropped.

    Long texts are not truncated. Invalid UTF-8 bytes are encoded as the replacement character.
    An existing `ids_col` column is replaced, all other columns pass through, and empty input
    gives an empty result.
    """
    codec = _broadcast_codec(df, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(list(codec.value.encode(texts)))

    return df.withColumn(ids_col, encode_texts(valid_utf8_bytes(text_col)))


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Add a column of decoded text. A null list gives an empty string, and no rows are dropped.

    Null and unknown ids are skipped. An incomplete UTF-8 sequence becomes U+FFFD.
    """
    codec = _broadcast_codec(df, vocabulary)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return df.withColumn(text_col, decode_ids(ids_col))


def map_encoded(
    documents: DataFrame,
    vocabulary: Vocabulary,
    func: Callable[[pa.Array, pa.ListArray, Codec], pa.RecordBatch],
    schema: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode texts as `encode` does, then apply `func` to each batch of document ids and token ids.

    `func` runs in the same task, so ids that are only counted, sliced or hashed never leave Python.
    """
    codec = _broadcast_codec(documents, vocabulary)

    def encode_and_apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for ids in codec.value.encode(batch["text"]):
                yield func(batch["id"].slice(offset, len(ids)), ids, codec.value)
                offset += len(ids)

    texts = documents.select(
        F.col(id_col).cast("long"), valid_utf8_bytes(text_col)
    ).toDF("id", "text")
    return texts.mapInArrow(encode_and_apply, schema)


def _broadcast_codec(df: DataFrame, vocabulary: Vocabulary) -> Broadcast[Codec]:
    """Broadcast a codec. Its size depends only on the vocabulary; workers cache it across tasks."""
    return df.sparkSession.sparkContext.broadcast(_PickledByValue(Codec(vocabulary)))


class _PickledByValue:
    """Unpickles to the wrapped value. Unlike a plain broadcast, it ships class definitions too."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (self._pickled,)
