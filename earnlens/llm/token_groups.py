"""Aligning the tokens of two tokenizers on the bytes of the same texts, inside a task.

No token of either reaches back over a space that follows a visible character. So texts are cut into
words there, and each distinct word is encoded and aligned once for all its occurrences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from earnlens.llm.arrays import (
    enumerate_segments,
    sizes_to_offsets,
    run_offsets,
    split_by_weight,
)
from earnlens.llm.batches import TextBatch, list_offsets, release_memory, text_slices
from earnlens.llm.bpe import Codec
from earnlens.llm.characters import CharacterClassifier
from earnlens.llm.vocabulary import Vocabulary

# A pair of ids is one number: the first tokenizer's id, above this many bits of the second's.
ID_BITS = 32

_VISIBLE, _BLANK = 1, 2
_PIECE_SPACE = "▁"
# This much text shares its distinct words, and this many of its words are expanded at a time.
_SHARING_BYTES, _WORDS_AT_ONCE = 2**22, 2**16


class PieceModel:
    """A SentencePiece model that puts a space before each text. `spellings` has each id's bytes."""

    def __init__(self, path: str | Path):
        """Executors do not need the file. A model with pieces of several words is refused."""
        self._model = model = SentencePieceProcessor(
            model_proto=Path(path).read_bytes()
        )
        pieces = model.id_to_piece(list(range(len(model))))
        if any(
            re.search(f"[^{_PIECE_SPACE}]{_PIECE_SPACE}", piece) for piece in pieces
        ):
            raise ValueError(
                f"{path} has pieces that reach from one word into the next"
            )
        self.spellings = [piece.replace(_PIECE_SPACE, " ").encode() for piece in pieces]
        for number in filter(model.is_byte, range(len(model))):
            self.spellings[number] = bytes([int(pieces[number].strip("<>"), 16)])

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """The ids of UTF-8 texts that begin with the model's space, for a few texts at a time."""
        for part in text_slices(texts):
            bare = pc.utf8_slice_codeunits(texts[part].cast(pa.string()), 1)
            lists = self._model.encode(bare.to_pylist(), num_threads=1)
            sizes = np.fromiter(map(len, lists), np.int64)
            yield to_list_array(
                np.fromiter(chain.from_iterable(lists), np.int32),
                sizes_to_offsets(sizes),
            )


class GroupedTokens(NamedTuple):
    """One tokenizer's `ids` of some words, and where each group starts among them."""

    ids: np.ndarray
    groups: np.ndarray

    def tally(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each group's distinct ids, how often it has them, and where each group starts in both."""
        group, _ = enumerate_segments(np.diff(self.groups))
        ordered = np.sort(group << ID_BITS | self.ids)
        runs = run_offsets(ordered)
        return (
            ordered[runs[:-1]] % 2**ID_BITS,
            np.diff(runs),
            runs.searchsorted(self.groups),
        )


class TokenLinks(NamedTuple):
    """Entry `i` stands for `times[i]` links of `pairs[pair[i]]`. `words` parts the entries."""

    pairs: np.ndarray
    pair: np.ndarray
    times: np.ndarray
    words: np.ndarray


class Alignment(NamedTuple):
    """The tokens `a` and `b` of distinct words, whose groups start at `words`.

    `texts` lists the words of each text by their numbers. A text without tokens has no words.
    """

    texts: pa.ListArray
    words: np.ndarray
    a: GroupedTokens
    b: GroupedTokens

    def links(self) -> TokenLinks:
        """Equal tokens of a group are paired once, as tokenizers can be out of step for long."""
        (a, a_times, a_groups), (b, b_times, b_groups) = self.a.tally(), self.b.tally()
        partners = np.repeat(np.diff(b_groups), np.diff(a_groups))
        left, right = enumerate_segments(partners)
        right += np.repeat(b_groups[:-1], np.diff(a_groups))[left]
        pairs = pa.array(a[left] << ID_BITS | b[right]).dictionary_encode()
        times = a_times[left] * b_times[right]
        words = sizes_to_offsets(partners)[a_groups[self.words]]
        return TokenLinks(
            pairs.dictionary.to_numpy(), pairs.indices.to_numpy(), times, words
        )

    def parts(self) -> list[slice]:
        """Ranges of texts that are small enough to be expanded word by word."""
        return split_by_weight(list_offsets(self.texts), _WORDS_AT_ONCE)

    def totals(self, per_word: np.ndarray, part: slice) -> np.ndarray:
        """For each of these texts, the sum of a number over its words."""
        return segment_sums(
            per_word[self.texts[part].flatten()], list_offsets(self.texts[part])
        )

    def joined(self, per_word: pa.Array, part: slice) -> pa.Array:
        """For each of these texts, the lists or byte strings of its words laid end to end."""
        taken = per_word.take(self.texts[part].flatten())
        edges = list_offsets(self.texts[part])
        if pa.types.is_list(taken.type):
            return to_list_array(taken.flatten(), list_offsets(taken)[edges])
        data, offsets = TextBatch.of(taken)
        return TextBatch(data, offsets[edges]).to_arrow()


class Aligner:
    """Aligns the byte-level BPE `a` with the piece model `b`. Special tokens are plain text."""

    def __init__(self, a: Vocabulary, b: PieceModel):
        self.a_size = len(a.spellings)
        self._encoders = Codec(replace(a, reserved={})), b
        self._spellings = [pa.array(side.spellings, pa.binary()) for side in (a, b)]
        self._kinds = CharacterClassifier(_classify_char)
        ids = range(max(map(len, self._spellings)))
        self._labels = pa.array(
            [f"{n}{mark}" for n in ids for mark in ",|;"], pa.binary()
        )

    def align(self, texts: pa.Array) -> Iterator[tuple[slice, Alignment]]:
        """Align a few texts at a time. Each is empty, or valid UTF-8 after one added space."""
        for part in text_slices(texts, _SHARING_BYTES):
            yield part, self._align_together(TextBatch.of(texts[part]))
        release_memory()

    def notation(self, aligned: Alignment) -> pa.Array:
        """Each word's groups, written as `a1,a2|b1;a3|b2,b3;`."""
        _, words, a, b = aligned
        labels = np.empty(len(a.ids) + len(b.ids), np.int64)
        labels[np.arange(len(a.ids)) + np.repeat(b.groups[:-1], np.diff(a.groups))] = (
            3 * a.ids
        )
        labels[np.arange(len(b.ids)) + np.repeat(a.groups[1:], np.diff(b.groups))] = (
            3 * b.ids
        )
        labels[a.groups[1:] + b.groups[:-1] - 1] += 1
        labels[a.groups[1:] + b.groups[1:] - 1] += 2
        data, offsets = TextBatch.of(self._labels.take(labels))
        return TextBatch(data, offsets[a.groups[words] + b.groups[words]]).to_arrow()

    def _align_together(self, texts: TextBatch) -> Alignment:
        offsets = self._word_offsets(texts)
        words = TextBatch(texts.data, offsets).to_arrow().dictionary_encode()
        if not len(words):
            nothing = GroupedTokens(offsets[:0], offsets)
            return Alignment(
                to_list_array(words.indices, texts.offsets), offsets, nothing, nothing
            )

        encoded = [
            pa.concat_arrays(list(side.encode(words.dictionary)))
            for side in self._encoders
        ]
        spelled = list(map(_decode_token_bytes, encoded, self._spellings))
        lossless = np.logical_and(
            *(pc.equal(side, words.dictionary) for side, _ in spelled)
        )
        numbers = words.indices.to_numpy()
        edges = offsets.searchsorted(texts.offsets)
        if not lossless.all():
            sound = segment_sums(~lossless[numbers], edges) == 0
            numbers = sizes_to_offsets(lossless)[
                numbers[np.repeat(sound, np.diff(edges))]
            ]
            edges = sizes_to_offsets(np.diff(edges) * sound)
            encoded = [ids.filter(lossless) for ids in encoded]
            spelled = list(map(_decode_token_bytes, encoded, self._spellings))

        sides_ending = np.bincount(np.concatenate([ends for _, ends in spelled]))
        a, b = (
            GroupedTokens(
                ids.flatten().to_numpy(), np.flatnonzero(sides_ending[ends] == 2)
            )
            for ids, (_, ends) in zip(encoded, spelled)
        )
        first_groups = a.groups.searchsorted(list_offsets(encoded[0]))
        return Alignment(to_list_array(numbers, edges), first_groups, a, b)

    def _word_offsets(self, texts: TextBatch) -> np.ndarray:
        visible = self._kinds.of_bytes(texts.data) == _VISIBLE
        starts = np.zeros(len(texts.data) + 1, bool)
        starts[1:-1] = visible[:-1] & (texts.data[1:] == ord(" "))
        # A piece model makes nothing of its own space alone, so a last space stays with its word.
        starts[texts.offsets - 1] = False
        starts[texts.offsets] = True
        return np.flatnonzero(starts)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_offsets(values)[offsets])


def _decode_token_bytes(
    ids: pa.ListArray, spellings: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """The bytes of each list of ids, and where the tokens of all lists part those bytes."""
    data, offsets = TextBatch.of(spellings.take(ids.flatten()))
    return TextBatch(data, offsets[list_offsets(ids)]).to_arrow(), offsets


def _classify_char(character: str) -> int:
    return _VISIBLE if character.isprintable() and character != " " else _BLANK
