"""NumPy helpers for sliding windows and ranges within one text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def sliding_reduce(
    items: np.ndarray, window_size: int, combine: Callable, item_width: int = 1
) -> np.ndarray:
    """Reduce each sliding window of ``window_size`` positions in O(log window_size) passes.

    Each item already covers ``item_width`` positions. The two halves in the last pass may overlap.
    """
    while item_width < window_size:
        step = min(item_width, window_size - item_width)
        items = combine(items[:-step], items[step:])
        item_width += step
    return items


def chain_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine unsigned 64-bit hashes into an order-sensitive hash."""
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Convert half-open ranges to a mask of length ``size``. Ranges may overlap or be out of bounds."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.clip(starts, 0, size), np.int32(1))
    np.subtract.at(deltas, np.clip(ends, 0, size), np.int32(1))
    return deltas.cumsum(dtype=np.int32)[:-1] > 0


def mask_to_ranges(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices in each range, concatenated in range order."""
    offsets = lengths.cumsum() - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the slices of ``data`` between consecutive 64-bit offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
