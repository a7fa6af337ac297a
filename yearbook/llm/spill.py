"""Arrays and a priority queue that spill to disk when a task's data does not fit in memory.

Spill files are anonymous temporary files in the executor's Spark local directory, deleted when the
last reference is released. No other task reads them, so losing an executor loses no results.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_ITEM_BATCH_SIZE = 32_768


def create_spill_file() -> BinaryIO:
    return tempfile.TemporaryFile(
        dir=os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
    )


def mapped(file: BinaryIO, dtype: type) -> np.ndarray:
    """Flush the file and return its contents as a read-only memory-mapped array."""
    file.flush()
    return np.memmap(file, dtype, "r").view(np.ndarray)


@dataclass(frozen=True)
class SpillAllocator:
    """Allocates arrays of up to ``items`` elements in memory and memory-maps larger ones."""

    items: int

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        if size <= self.items:
            return np.zeros(size, dtype)
        with create_spill_file() as file:
            return np.memmap(file, dtype, "w+", shape=size).view(np.ndarray)

    def parts(self, size: int) -> Iterator[slice]:
        """Return slices that split an array into batches small enough to process in memory."""
        step = min(self.items, _ITEM_BATCH_SIZE)
        return (slice(start, min(start + step, size)) for start in range(0, size, step))


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end of the last run."""
    is_boundary = np.empty(len(keys) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def claim_bucket_slots(
    tails: np.ndarray, keys: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Assign each grouped key the next free slot in its bucket, advancing ``tails`` in place."""
    starts = bounds[:-1]
    sizes = bounds[1:] - bounds[:-1]
    buckets = keys.take(starts).astype(np.intp)
    next_slots = tails[buckets]
    tails[buckets] = next_slots + sizes
    return (next_slots - starts).repeat(sizes) + np.arange(len(keys))


class RankQueue:
    """Monotone priority queue of pairs, where each rank in ``[0, size)`` is a priority used once.

    Only the page with the lowest ranks is held in memory. Pairs for later pages are appended to a
    per-page log on disk and replayed when that page is loaded, so all disk access is sequential.
    """

    def __init__(self, size: int, dtype: type, space: SpillAllocator) -> None:
        self.size = size
        self.dtype = dtype
        self.page_size = space.items
        self.logs = space.zeros(3 * max(size - self.page_size, 0), dtype).reshape(-1, 3)
        self.log_ends = np.arange(-self.page_size, size, self.page_size)
        self._open(0)

    def push(self, ranks: np.ndarray, firsts: np.ndarray, seconds: np.ndarray) -> None:
        """Enqueue pairs. Their ranks must not be lower than any rank already popped."""
        if self.page_end < self.size and (spill_mask := ranks >= self.page_end).any():
            pages = ranks[spill_mask] // self.page_size
            order = pages.argsort(kind="stable")
            pages = pages[order]
            spill_indices = spill_mask.nonzero()[0][order]
            slots = claim_bucket_slots(self.log_ends, pages, group_bounds(pages))
            for column, values in enumerate((ranks, firsts, seconds)):
                self.logs[slots, column] = values[spill_indices]
            ranks = ranks[~spill_mask]
            firsts = firsts[~spill_mask]
            seconds = seconds[~spill_mask]
        slots = ranks - self.page_start
        self.firsts[slots], self.seconds[slots], self.filled[slots] = (
            firsts,
            seconds,
            True,
        )

    def pop(self) -> tuple[int, np.ndarray, np.ndarray]:
        """Dequeue the next batch of consecutive ranks and return its lowest rank and its pairs."""
        if self.next == self.page_end:
            self._open(self.next)
        rank = self.next
        start = self.next - self.page_start
        is_filled = self.filled[start : start + _ITEM_BATCH_SIZE]
        if not is_filled[0]:
            raise LookupError(f"rank {rank} has not been pushed")
        count = int(is_filled.argmin()) or len(is_filled)
        self.next += count
        return (
            rank,
            self.firsts[start : start + count],
            self.seconds[start : start + count],
        )

    def __bool__(self) -> bool:
        return self.next < self.size

    def _open(self, start: int) -> None:
        self.next = self.page_start = start
        self.page_end = min(start + self.page_size, self.size)
        self.firsts, self.seconds = np.zeros((2, self.page_end - start), self.dtype)
        self.filled = np.zeros(self.page_end - start, bool)
        if start:
            log = self.logs[
                start - self.page_size : self.log_ends[start // self.page_size]
            ]
            for offset in range(0, len(log), _ITEM_BATCH_SIZE):
                self.push(*log[offset : offset + _ITEM_BATCH_SIZE].T)
