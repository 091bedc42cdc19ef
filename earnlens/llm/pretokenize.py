r"""Pre-tokenise texts into the words within which byte-level BPE applies merges.

This is a vectorised, byte-level implementation of the standard pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import pre_tokenizers

from earnlens.llm.batches import TextBatch
from earnlens.llm.characters import CharacterClassifier

_LETTER, _NUMBER, _OTHER, _SPACE = range(1, 5)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class WordSplitter:
    """Finds word boundaries. Each `reserved` string is treated as one word wherever it occurs."""

    def __init__(self, reserved: Iterable[bytes] = ()):
        longest_first = sorted(reserved, key=len, reverse=True)
        self._reserved = re.compile(b"|".join(map(re.escape, longest_first)))
        self._kinds = CharacterClassifier(_classify_character)

    def word_offsets(self, texts: TextBatch) -> np.ndarray:
        """Return each word's start offset, followed by the total size. Texts must be valid UTF-8."""
        data, raw = texts.data, texts.data.tobytes()
        matches = self._reserved.finditer(raw) if self._reserved.pattern else ()
        reserved = self._reserved_spans(raw, texts.offsets) if any(matches) else []
        # The edges of texts and reserved strings are hard boundaries that no rule crosses.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        is_boundary[np.array(reserved, np.int64).ravel()] = True

        char_class = self._kinds.of_bytes(data)
        is_space = char_class == _SPACE
        is_word_start = is_boundary.copy()
        # A word starts where the character class changes, but includes one leading space.
        is_word_start[1:-1] |= (char_class[1:] != char_class[:-1]) & (
            data[:-1] != ord(" ")
        )
        # The last whitespace character before non-whitespace is split off from the preceding run.
        is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
        is_ascii = data[:-1] < 0x80
        is_word_start[:-2] |= is_last_space & is_ascii
        multibyte_ends = np.flatnonzero(is_last_space & ~is_ascii)
        is_word_start[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True

        _mark_contractions(data, is_boundary, is_word_start)
        for start, end in reserved:
            is_word_start[start + 1 : end] = False
        return np.flatnonzero(is_word_start)

    def _reserved_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        boundaries = offsets.tolist()
        matches_per_text = (
            self._reserved.finditer(raw, *text_range)
            for text_range in zip(boundaries, boundaries[1:])
        )
        return [match.span() for matches in matches_per_text for match in matches]


def _classify_character(character: str) -> int:
    """Classify using the reference library, because Unicode versions disagree on new letters."""
    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(split(example + character)) == 1:
            return char_class
    return _SPACE


def _mark_contractions(
    data: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Mark each word-initial apostrophe and its contraction suffix as a single word, in place."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True
