"""Vectorized character classification for UTF-8 data."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np


class CharacterClassifier:
    """Caches `classify`, which maps a character to a class from 1 to 255, per code point."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._byte_kinds = self._of_code_points(np.arange(256)).tobytes()

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. `data` must be valid UTF-8."""
        classes = np.frombuffer(bytearray(data).translate(self._byte_kinds), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        byte_lengths = 2 + (code_points > 0x7FF) + (code_points > 0xFFFF)
        classes[non_ascii] = np.repeat(self._of_code_points(code_points), byte_lengths)
        return classes

    def _of_code_points(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == 0]
        ).tolist():
            self._kinds[code_point] = self._classify(chr(code_point))
        return self._kinds[code_points]


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
