"""Arrays and a priority queue that spill to disk, so they can exceed a task's memory.

Spill files go to the same local directories as Spark's own sort spills. They are anonymous and
deleted when the task ends, so nothing can depend on them: a failed task is retried from its input.
"""

from __future__ import annotations

import mmap
import os
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from earnlens.llm.arrays import run_offsets


@dataclass(frozen=True)
class Workspace:
    """Scratch space for processing `block` elements at a time. Arrays over a few blocks spill."""

    block: int = 2**17

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        """Allocate a zeroed array, in memory if small and otherwise memory-mapped to a spill file."""
        size_in_bytes = size * np.dtype(dtype).itemsize
        if size_in_bytes <= 64 * self.block:
            return np.zeros(size, dtype)
        with self.spill_file() as file:
            file.truncate(size_in_bytes)
            return np.frombuffer(mmap.mmap(file.fileno(), size_in_bytes), dtype)

    def spill_file(self) -> BinaryIO:
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        return tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )


class ExternalPriorityQueue:
    """A disk-backed priority queue of 64-bit items whose priorities are the ranks 0 to `size - 1`.

    One block of ranks is held in memory. Items for later blocks are sorted by block, appended to
    `file`, and read back when their block is loaded.
    """

    def __init__(self, size: int, workspace: Workspace, file: BinaryIO):
        self._blocks = workspace.blocks(size)
        self._block_size = workspace.block
        self._file = file
        self._items = np.empty(min(size, workspace.block), np.int64)
        self._arrived = np.zeros(len(self._items) + 1, bool)
        self._current = self._blocks[0]
        self._waiting: list[np.ndarray] = []
        self._waiting_count = 0
        self._extents: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def push(self, ranks: np.ndarray, items: np.ndarray) -> None:
        in_current_block = ranks < self._current.stop
        if in_current_block.all():
            self._admit(ranks, items)
            return
        self._admit(ranks[in_current_block], items[in_current_block])
        self._waiting.append(
            np.array([ranks, items]).compress(~in_current_block, axis=1)
        )
        self._waiting_count += self._waiting[-1].shape[1]
        if self._waiting_count > self._block_size:
            self._spill()

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop all items in order, yielding `(first_rank, items)` for each run of consecutive ranks.

        A run stops at the first missing rank, which must be pushed before the next run is requested.
        """
        for block_id, block in enumerate(self._blocks):
            if block_id:
                self._load(block_id)
            consumed = 0
            while block.start + consumed < block.stop:
                run_length = int(self._arrived[consumed:].argmin())
                if not run_length:
                    raise LookupError(
                        f"rank {block.start + consumed} is due but was never pushed"
                    )
                yield block.start + consumed, self._items[
                    consumed : consumed + run_length
                ]
                consumed += run_length

    def _admit(self, ranks: np.ndarray, items: np.ndarray) -> None:
        indices = ranks - self._current.start
        self._items[indices] = items
        self._arrived[indices] = True

    def _spill(self) -> None:
        if not self._waiting:
            return
        entries = np.concatenate(self._waiting, axis=1)
        self._waiting, self._waiting_count = [], 0
        block_ids = (entries[0] // self._block_size).astype(
            np.min_scalar_type(len(self._blocks))
        )
        order = block_ids.argsort(kind="stable")
        boundaries = run_offsets(block_ids[order]).tolist()
        offset = self._file.seek(0, os.SEEK_END)
        for start, stop in zip(boundaries, boundaries[1:]):
            size = self._file.write(entries.take(order[start:stop], axis=1))
            self._extents[int(block_ids[order[start]])].append((offset, size))
            offset += size

    def _load(self, block_id: int) -> None:
        self._spill()
        self._current = self._blocks[block_id]
        self._arrived[:] = False
        for offset, size in self._extents.pop(block_id, ()):
            self._file.seek(offset)
            self._admit(*np.frombuffer(self._file.read(size), np.int64).reshape(2, -1))
