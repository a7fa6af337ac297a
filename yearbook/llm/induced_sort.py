"""Build suffix and longest common prefix (LCP) arrays in bounded memory by induced sorting (SA-IS).

A suffix is L-type (``_FALLING``) if it is greater than the next one, and S-type (``_RISING``)
otherwise. A leftmost S-type or LMS suffix (``_VALLEY``) is an S-type suffix that follows an L-type
one. Given the sorted LMS suffixes, one ascending pass through a priority queue induces all L-type
suffixes, and one descending pass induces all S-type suffixes: popping a suffix pushes its
predecessor. LMS suffixes are sorted by naming (ranking) the LMS substrings and recursively sorting
the reduced text of names. Substrings that do not fit in memory are named by the same two passes.
The recursion ends when the reduced text fits in memory and has mostly distinct names.

Each queue entry holds a suffix and its LCP with the previous entry. The LCP of two predecessors in
the same bucket is one plus the minimum LCP between the suffixes that induced them. See Bingmann,
Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013). Unlike in the paper,
the text and its per-symbol tables use random access to memory-mapped files; the queues and sorted
runs, which make up most of the data, are only streamed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow.compute as pc

from yearbook.llm.arrays import to_binary_array
from yearbook.llm.spill import (
    RankQueue,
    SpillAllocator,
    claim_bucket_slots,
    group_bounds,
)

# A run of consecutive suffixes: the start position of each and its LCP with the previous suffix.
SuffixRun = tuple[np.ndarray, np.ndarray]

_FALLING, _RISING, _VALLEY = range(3)
_IS_FALLING = 1
_IS_VALLEY = 2
_AFTER_FALLING = 4
_AFTER_RISING = 8
_FLAG_BITS = 4
_RUN_ITEMS = 16_384


def descending_suffixes(
    text: np.ndarray, alphabet_size: int, space: SpillAllocator
) -> Iterator[SuffixRun]:
    """Yield all suffixes in descending order. Symbols must be less than ``alphabet_size``."""
    if len(text):
        level = _RecursionLevel(text, alphabet_size, space)
        yield from level.induce(level.ascending_valleys(), naming=False)


class _RecursionLevel:
    """The text, suffix types and first-symbol buckets for one level of the recursion."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, space: SpillAllocator
    ) -> None:
        self.text = text
        self.alphabet = alphabet_size
        self.space = space
        self.index_type = np.int32 if len(text) < 2**31 - 1 else np.int64
        # Pack each suffix's flags with its preceding symbol so that popping it needs one lookup.
        self.marks = space.zeros(
            len(text), np.min_scalar_type(alphabet_size << _FLAG_BITS)
        )
        self.counts = [self._zeros(alphabet_size) for _ in range(3)]
        self.longest_repeats = [self._zeros(alphabet_size) for _ in range(3)]
        self._classify()
        self.totals = [int(counts.sum()) for counts in self.counts]

    def induce(
        self, lms_runs: Iterable[SuffixRun], naming: bool
    ) -> Iterator[SuffixRun]:
        """Induce all suffixes in descending order from the LMS suffixes in ascending order.

        If ``naming`` is true, the input may be in any order. Only LMS suffixes are returned,
        sorted by LMS substring and without computing LCPs.
        """
        ascending_runs = _coalesce_runs(
            self._sweep(lms_runs, _VALLEY, _FALLING, naming)
        )
        descending_runs = self._turned(ascending_runs, self.totals[_FALLING])
        return _coalesce_runs(self._sweep(descending_runs, _FALLING, _RISING, naming))

    def ascending_valleys(self) -> Iterator[SuffixRun]:
        """Yield LMS suffixes in ascending order, extending reduced-text LCPs to the original text."""
        starts = self._valley_starts()
        last_position = len(self.text)
        for lms_indices, reduced_lcps in self._ascending_names(*self._names(starts)):
            positions = starts[lms_indices]
            known_lcps = starts[lms_indices + reduced_lcps] - positions
            prev_positions = np.append(last_position, positions[:-1])
            last_position = positions[-1]
            yield positions, self._common_prefixes(
                positions, prev_positions, known_lcps, len(self.text)
            )

    def _zeros(self, size: int) -> np.ndarray:
        return self.space.zeros(size, self.index_type)

    def _classify(self) -> None:
        """Classify each suffix, and record the count and longest repeat per type and symbol."""
        text, size = self.text, len(self.text)
        repeat_end = size
        for chunk in reversed(list(self.space.parts(size))):
            positions = np.arange(chunk.start, chunk.stop)
            symbols = text[chunk]
            ends = np.where(
                symbols != text.take(positions + 1, mode="clip"),
                positions + 1,
                repeat_end,
            )
            ends = np.minimum.accumulate(ends[::-1])[::-1]
            repeat_end = ends[0]
            repeat_lengths = (ends - positions).astype(self.index_type)
            is_s_type = symbols < text.take(ends, mode="clip")
            prev_symbols = text.take(positions - 1, mode="clip")
            prev_is_s_type = (prev_symbols < symbols) | (
                prev_symbols == symbols
            ) & is_s_type
            is_lms = is_s_type & ~prev_is_s_type
            metadata = prev_symbols.astype(self.marks.dtype)
            for flag in (prev_is_s_type, ~prev_is_s_type, is_lms, ~is_s_type):
                metadata = metadata << 1 | flag
            self.marks[chunk] = metadata
            for suffix_type, indices in enumerate(
                map(np.flatnonzero, (~is_s_type, is_s_type, is_lms))
            ):
                buckets = symbols[indices].astype(np.intp)
                np.add.at(self.counts[suffix_type], buckets, self.index_type(1))
                np.maximum.at(
                    self.longest_repeats[suffix_type], buckets, repeat_lengths[indices]
                )
        self.marks[0] &= _IS_FALLING

    def _sweep(
        self,
        seeds: Iterable[SuffixRun],
        seed_type: int,
        induced_type: int,
        naming: bool,
    ) -> Iterator[SuffixRun]:
        """Run one induction pass from the seeds and yield the suffixes needed by the next step."""
        queue, tails = self._seeded_queue(seeds, seed_type, induced_type)
        lcp_tracker = _LcpTracker(self._zeros(self.alphabet))
        induce_flag = _AFTER_RISING
        output_flag = _IS_VALLEY if naming else None
        if induced_type == _FALLING:
            induce_flag = _AFTER_FALLING
            output_flag = _IS_FALLING
            # The empty suffix sorts first and induces the suffix at the text's last symbol.
            last_symbol = self.text[-1:]
            queue.push(
                claim_bucket_slots(tails, last_symbol, np.arange(2)),
                np.array([len(self.text) - 1]),
                0 * last_symbol,
            )
            lcp_tracker.open_bucket(last_symbol)
        while queue:
            rank, positions, lcps = queue.pop()
            metadata = self.marks.take(positions)
            output_indices = (
                _flagged_indices(metadata, output_flag) if output_flag else slice(None)
            )
            yield positions[output_indices], lcps[output_indices]
            sources = _flagged_indices(metadata, induce_flag)
            symbols = (metadata.take(sources) >> _FLAG_BITS).astype(self.text.dtype)
            order = symbols.argsort(kind="stable")
            sources = sources.take(order)
            symbols = symbols.take(order)
            bounds = group_bounds(symbols)
            if naming:
                induced_lcps = np.zeros(len(sources), self.index_type)
            else:
                induced_lcps = lcp_tracker.induced(rank, lcps, sources, symbols, bounds)
            queue.push(
                claim_bucket_slots(tails, symbols, bounds),
                positions.take(sources) - 1,
                induced_lcps,
            )

    def _seeded_queue(
        self, seeds: Iterable[SuffixRun], seed_type: int, induced_type: int
    ) -> tuple[RankQueue, np.ndarray]:
        """Return a queue with the seeds at the end of their buckets, and each bucket's first rank."""
        tails = self._zeros(self.alphabet)
        seed_tails = self._zeros(self.alphabet)
        direction = slice(None, None, 1 if induced_type == _FALLING else -1)
        np.add(self.counts[induced_type], self.counts[seed_type], out=tails)
        np.cumsum(tails[direction], dtype=self.index_type, out=seed_tails[direction])
        seed_tails -= self.counts[seed_type]
        np.subtract(seed_tails, self.counts[induced_type], out=tails)
        queue = RankQueue(
            self.totals[induced_type] + self.totals[seed_type],
            self.index_type,
            self.space,
        )
        for positions, lcps in seeds:
            symbols = self.text.take(positions)
            order = symbols.argsort(kind="stable")
            positions, lcps, symbols = positions[order], lcps[order], symbols[order]
            # A bucket's first seed follows its last induced suffix. Each has the longest repeat
            # of the symbol for its suffix type, so their LCP is the length of the shorter repeat.
            first_seeds = np.flatnonzero(lcps == 0)
            repeat_lengths = (
                self.longest_repeats[t][symbols[first_seeds]]
                for t in (induced_type, seed_type)
            )
            lcps[first_seeds] = np.minimum(*repeat_lengths)
            queue.push(
                claim_bucket_slots(seed_tails, symbols, group_bounds(symbols)),
                positions,
                lcps,
            )
        return queue, tails

    def _valley_starts(self) -> np.ndarray:
        """Return the LMS positions in text order, followed by the text length as a sentinel."""
        starts = self._zeros(self.totals[_VALLEY] + 1)
        offset = 0
        for chunk in self.space.parts(len(self.text)):
            positions = _flagged_indices(self.marks[chunk], _IS_VALLEY) + chunk.start
            starts[offset : offset + len(positions)] = positions
            offset += len(positions)
        starts[-1] = len(self.text)
        return starts

    def _names(self, starts: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct ranks."""
        if len(self.text) <= 2 * self.space.items:
            return _rank_lms_substrings(self.text, starts[:-1])
        num_lms = len(starts) - 1
        lms_lookup = self._zeros(len(self.text) // 2 + 1)
        ranks = self._zeros(num_lms)
        for chunk in self.space.parts(num_lms):
            lms_lookup[starts[chunk] // 2] = np.arange(chunk.start, chunk.stop)
        unsorted_runs = (
            (starts[chunk], np.ones_like(starts[chunk]))
            for chunk in self.space.parts(num_lms)
        )
        num_distinct = 0
        last_position = len(self.text)
        last_length = 0
        for positions, _ in self.induce(unsorted_runs, naming=True):
            lms_indices = lms_lookup[positions // 2]
            lengths = starts[lms_indices + 1] + 1 - positions
            limits = np.where(
                lengths == np.append(last_length, lengths[:-1]), lengths, 0
            )
            prev_positions = np.append(last_position, positions[:-1])
            is_new = (
                self._common_prefixes(positions, prev_positions, 0 * lengths, limits)
                < lengths
            )
            ranks[lms_indices] = num_distinct + is_new.cumsum()
            num_distinct = int(ranks[lms_indices[-1]])
            last_position = positions[-1]
            last_length = lengths[-1]
        names = self.space.zeros(num_lms, np.min_scalar_type(num_distinct))
        for chunk in self.space.parts(num_lms):
            names[chunk] = num_distinct - ranks[chunk]
        return names, num_distinct

    def _ascending_names(
        self, names: np.ndarray, num_distinct: int
    ) -> Iterator[SuffixRun]:
        if len(names) <= min(2 * num_distinct, self.space.items // 4):
            order, lcps = _sort_by_prefix_doubling(names)
            return (
                (order[chunk], lcps[chunk]) for chunk in self.space.parts(len(names))
            )
        return self._turned(
            descending_suffixes(names, num_distinct, self.space), len(names)
        )

    def _common_prefixes(
        self,
        left: np.ndarray,
        right: np.ndarray,
        known_lcps: np.ndarray,
        limits: np.ndarray | int,
    ) -> np.ndarray:
        """Compute the LCP of each suffix pair by extending ``known_lcps`` up to ``limits``."""
        stops = left + np.minimum(limits, len(self.text) - np.maximum(left, right))
        match_ends = np.add(left, known_lcps, dtype=np.intp)
        offsets = right - left
        active = np.flatnonzero(match_ends < stops)
        positions = match_ends.take(active)
        while len(active):
            is_match = self.text.take(positions) == self.text.take(
                positions + offsets.take(active)
            )
            match_ends[active] = positions = positions + is_match
            still_active = np.flatnonzero(is_match & (positions < stops.take(active)))
            active = active.take(still_active)
            positions = positions.take(still_active)
        return match_ends - left

    def _turned(self, runs: Iterable[SuffixRun], size: int) -> Iterator[SuffixRun]:
        """Materialize a sorted sequence and yield it in reverse order."""
        all_positions = self._zeros(size)
        all_lcps = self._zeros(size + 1)
        end = size
        for positions, lcps in runs:
            start = end - len(positions)
            all_positions[start:end] = positions[::-1]
            all_lcps[start + 1 : end + 1] = lcps[::-1]
            end = start
        for chunk in self.space.parts(size):
            yield all_positions[chunk], all_lcps[chunk]


class _LcpTracker:
    """Derives the LCPs of induced suffixes from those of popped suffixes.

    Keeps a monotonic stack of the popped entries whose LCP is smaller than every later one.
    """

    def __init__(self, pushed_at: np.ndarray) -> None:
        # For each bucket, two more than the rank that last pushed to it, or 0 while it is empty.
        self.pushed_at = pushed_at
        self.ranks = np.zeros(0, np.intp)
        self.minima = np.zeros(0, pushed_at.dtype)

    def open_bucket(self, symbol: np.ndarray) -> None:
        self.pushed_at[symbol] = 1

    def induced(
        self,
        rank: int,
        lcps: np.ndarray,
        sources: np.ndarray,
        symbols: np.ndarray,
        bounds: np.ndarray,
    ) -> np.ndarray:
        """Return LCPs of the suffixes that a popped run's ``sources`` induce in buckets ``symbols``."""
        first_indices = bounds[:-1]
        last_indices = bounds[1:] - 1
        buckets = symbols.take(first_indices).astype(np.intp)
        prev_pushed_at = self.pushed_at[buckets]
        self.pushed_at[buckets] = sources[last_indices] + (rank + 2)

        ranks = np.concatenate((self.ranks, np.arange(rank, rank + len(lcps))))
        values = np.concatenate((self.minima, lcps))
        ends = sources + (len(self.ranks) + 1)
        starts = np.empty_like(ends)
        starts[1:] = ends[:-1]
        starts[first_indices] = self.ranks.searchsorted(prev_pushed_at - 1)
        induced_lcps = _range_minima(values, starts, ends) + 1
        induced_lcps[first_indices[prev_pushed_at == 0]] = 0

        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        stack_indices = group_bounds(suffix_minima)[1:] - 1
        self.ranks, self.minima = ranks[stack_indices], values[stack_indices]
        return induced_lcps


def _flagged_indices(metadata: np.ndarray, flag: int) -> np.ndarray:
    return (metadata & flag != 0).nonzero()[0]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray
) -> tuple[np.ndarray, int]:
    """Rank the distinct LMS substrings as byte strings.

    Each is terminated by the next LMS symbol followed by the maximum symbol. A substring that is a
    prefix of another ends at an S-type position where the other is L-type, so it must sort later.
    """
    terminator_offsets = lms_positions + 2 * np.arange(len(lms_positions))
    encoded = np.empty(len(text) + 2 * len(lms_positions), text.dtype.newbyteorder(">"))
    is_text = np.ones(len(encoded), bool)
    is_text[terminator_offsets] = is_text[terminator_offsets + 1] = False
    encoded[is_text] = text
    encoded[terminator_offsets], encoded[terminator_offsets + 1] = (
        text.take(lms_positions),
        np.iinfo(text.dtype).max,
    )
    bounds = np.append(terminator_offsets + 2, len(encoded)) * text.itemsize
    substrings = to_binary_array(encoded.tobytes(), bounds).dictionary_encode()
    num_distinct = len(substrings.dictionary)
    ranks = (pc.rank(substrings.dictionary).to_numpy() - 1).astype(
        np.min_scalar_type(num_distinct)
    )
    return ranks.take(substrings.indices.to_numpy()), num_distinct


def _sort_by_prefix_doubling(names: np.ndarray) -> SuffixRun:
    """Sort suffixes in ascending order, doubling the prefix length until all ranks are distinct."""
    keys = np.append(names.astype(np.int64), -1)
    order, ranks_by_level = keys.argsort(), []
    while not (is_new := np.diff(keys.take(order)) > 0).all():
        ranks = np.zeros(len(keys), np.int32)
        ranks[order[1:]] = is_new.cumsum()
        prefix_length = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks)
        keys = ranks * np.int64(len(ranks))
        keys[:-prefix_length] += ranks[prefix_length:]
        order = order.take(keys.take(order).argsort(kind="stable"))
    lcps = np.zeros(len(names), np.intp)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcps += (ranks.take(order[:-1] + lcps) == ranks.take(order[1:] + lcps)) << level
    return order[1:], lcps


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over half-open ranges using a sparse table."""
    levels = np.frexp(ends - starts)[1] - np.intp(1)
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts), table.take(row_offsets + ends - (1 << levels))
    )


def _coalesce_runs(runs: Iterable[SuffixRun]) -> Iterator[SuffixRun]:
    """Concatenate consecutive runs into larger ones, preserving order."""
    buffer, size = [], 0
    for run in runs:
        buffer.append(run)
        size += len(run[0])
        if size >= _RUN_ITEMS:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
