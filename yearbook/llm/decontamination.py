"""Detect benchmark contamination in documents by exact or approximate substring matching.

If an item occurs with at most k edits, one of any k + 1 disjoint pieces matches exactly. A single
Aho-Corasick pass finds all pieces of all items. Each hit is then verified with the bit-parallel
edit distance of Myers (1999) in two stages: first its group of neighbouring pieces, vectorised over
thousands of hits, then the whole item. The first stage has no false negatives, because the
pigeonhole principle also applies to groups: some group of g pieces has fewer than g edits, and
therefore contains an exactly matching piece.

Texts are case-folded and their whitespace is collapsed. Edits are counted in UTF-8 bytes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, islice, pairwise
from math import ceil

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import chunked_udf, values
from yearbook.llm import corpus
from yearbook.llm.arrays import expand_ranges
from yearbook.operators.merge import union_all
from yearbook.runtime import broadcast_if_small

MATCHES_SCHEMA = "array<struct<distance: int, item_id: long>>"
ERROR_RATE = 0.1
BLOCK_BYTES = 1024 * 1024

_PIECES_PER_GROUP = 4
_WORD_BITS = 64
_HIT_BATCH_SIZE = 16_384


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and benchmark ``matches``, in ascending order of edit distance.

    ``items`` has an integer ``item_id`` and a ``text``. An item of n bytes matches if a substring
    of the document is within ``error_rate * n`` edits of it. Items are broadcast in blocks of
    ``block_bytes``. Each block requires one scan of the documents and stores only its matches.

    Rows are evaluated independently, so duplicate rows and null ids are kept. Null or empty text
    has no matches, null or blank items match nothing, and duplicate items are listed once.
    """
    annotated = _with_matches(
        docs.select("doc_id", "text"), items, error_rate, block_bytes
    )
    return annotated.select(
        "row.doc_id", F.array_sort(F.array_distinct("matches")).alias("matches")
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    error_rate: float = ERROR_RATE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` matches, preserving all columns."""
    annotated = _with_matches(docs, items, error_rate, block_bytes)
    return annotated.filter(F.size("matches") == 0).select("row.*")


def normalise_text(text: str | None) -> bytes:
    return " ".join((text or "").casefold().split()).encode()


def _with_matches(
    docs: DataFrame, items: DataFrame, error_rate: float, block_bytes: int
) -> DataFrame:
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    empty_matches = F.array().cast(MATCHES_SCHEMA)
    match_exprs = (
        _match_block(docs, block, error_rate)
        for block in _iter_item_blocks(items, block_bytes)
    )
    row = F.struct("*").alias("row")
    first_matches = next(match_exprs, empty_matches).alias("matches")
    remaining_dfs = [
        _find_contaminated_texts(docs, match_expr) for match_expr in match_exprs
    ]
    if not remaining_dfs:
        return docs.select(row, first_matches)
    extra_matches = (
        union_all(remaining_dfs)
        .groupBy("digest")
        .agg(F.collect_list("match").alias("more"))
    )
    joined = docs.select(row, first_matches, _text_digest()).join(
        broadcast_if_small(extra_matches), "digest", "left"
    )
    return joined.select(
        "row", F.concat("matches", F.coalesce("more", empty_matches)).alias("matches")
    )


def _find_contaminated_texts(docs: DataFrame, match_expr: Column) -> DataFrame:
    """Materialise the distinct pairs of text ``digest`` and ``match`` for one block of items."""
    annotated = docs.select(_text_digest(), match_expr.alias("matches"))
    matches = annotated.select("digest", F.explode("matches").alias("match"))
    return corpus.stored(matches.distinct(), "leaks")


def _text_digest() -> Column:
    return F.sha2(corpus.text(), 256).alias("digest")


def _match_block(
    docs: DataFrame, block: list[tuple[int, bytes]], error_rate: float
) -> Column:
    broadcast_block = docs.sparkSession.sparkContext.broadcast(block)
    search_udf = chunked_udf(
        lambda: _BenchmarkMatcher(broadcast_block.value, error_rate).search,
        MATCHES_SCHEMA,
    )
    return search_udf(corpus.text())


def _iter_item_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int, bytes]]]:
    """Yield non-blank items in blocks of at most ``block_bytes``. A larger item gets its own block."""
    block, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        if not (pattern := normalise_text(text)):
            continue
        if block and size + len(pattern) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, pattern))
        size += len(pattern)
    if block:
        yield block


class _BenchmarkMatcher:
    """Aho-Corasick index over the pieces of one block of items, with bit masks to verify hits."""

    def __init__(self, items: Sequence[tuple[int, bytes]], error_rate: float) -> None:
        self.items = items
        self.budgets = [int(error_rate * len(pattern)) for _, pattern in items]
        groups, postings = [], defaultdict(list)
        for item_index, (_, pattern) in enumerate(items):
            num_pieces = self.budgets[item_index] + 1
            bounds = [
                len(pattern) * piece // num_pieces for piece in range(num_pieces + 1)
            ]
            for pieces in np.array_split(
                np.arange(num_pieces), ceil(num_pieces / _PIECES_PER_GROUP)
            ):
                group_bounds = bounds[pieces[0] : pieces[-1] + 2]
                for start, end in pairwise(group_bounds):
                    postings[pattern[start:end]].append((len(groups), end))
                groups.append(
                    (
                        item_index,
                        group_bounds[0],
                        min(group_bounds[-1] - group_bounds[0], _WORD_BITS),
                        len(pieces) - 1,
                    )
                )

        self.groups = np.array(groups)
        self.masks = np.zeros((len(groups), 256), np.uint64)
        for masks, (item_index, start, length, _) in zip(
            self.masks, groups, strict=True
        ):
            masks[:] = _byte_masks(items[item_index][1][start : start + length])
        self.uses = np.array(list(chain.from_iterable(postings.values())))
        self.use_counts = np.array(
            [len(occurrences) for occurrences in postings.values()]
        )
        self.first_uses = self.use_counts.cumsum() - self.use_counts
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(postings):
            self.automaton.add_word(piece.decode("latin-1"), piece_id)
        self.automaton.make_automaton()

    def search(self, column: pa.Array) -> list[list[tuple[int, int]]]:
        texts = [normalise_text(text) for text in values(column)]
        matches = [[] for _ in texts]
        for (row, item_index), starts in self._candidates(texts).items():
            (item_id, pattern), max_edits = (
                self.items[item_index],
                self.budgets[item_index],
            )
            distance = _min_edit_distance(pattern, texts[row], starts, max_edits)
            if distance <= max_edits:
                matches[row].append((distance, item_id))
        return matches

    def _candidates(self, texts: list[bytes]) -> dict[tuple[int, int], set[int]]:
        """Map (row, item) indices to candidate start offsets, from hits that pass the group check."""
        joined = b"\n".join(texts)
        data = np.frombuffer(joined, np.uint8)
        offsets = np.cumsum([0] + [len(text) + 1 for text in texts])
        candidates = defaultdict(set)
        for hit_ends, groups, piece_ends in self._hits(joined):
            starts = hit_ends + 1 - piece_ends
            is_close = self._group_is_close(data, groups, starts)
            rows = np.searchsorted(offsets, hit_ends[is_close], "right") - 1
            locations = np.c_[
                rows, self.groups[groups[is_close], 0], starts[is_close] - offsets[rows]
            ]
            for row, item_index, start in locations.tolist():
                candidates[row, item_index].add(start)
        return candidates

    def _hits(self, text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of exact hits: last byte offset in the text, group, and end offset in the item."""
        hits = chain.from_iterable(self.automaton.iter(text.decode("latin-1")))
        # Keep the expanded batch bounded even if every hit matches the most widely shared piece.
        batch_size = min(
            _HIT_BATCH_SIZE, ceil(64 * _HIT_BATCH_SIZE / self.use_counts.max())
        )
        while len(batch := np.fromiter(islice(hits, 2 * batch_size), np.int64)):
            hit_ends, piece_ids = batch[::2], batch[1::2]
            counts = self.use_counts[piece_ids]
            groups, piece_ends = self.uses[
                expand_ranges(self.first_uses[piece_ids], counts)
            ].T
            yield np.repeat(hit_ends, counts), groups, piece_ends

    def _group_is_close(
        self, data: np.ndarray, groups: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        _, offsets, lengths, max_edits = self.groups[groups].T
        window_starts = item_starts + offsets - max_edits
        mask_offsets = groups * 256
        masks = (
            self.masks.take(mask_offsets + data.take(window_starts + step, mode="clip"))
            for step in range((lengths + 2 * max_edits).max())
        )
        high_bits = np.uint64(1) << (lengths - 1).astype(np.uint64)
        return (
            reduce(np.minimum, _iter_edit_distances(masks, high_bits, lengths))
            <= max_edits
        )


def _min_edit_distance(
    pattern: bytes, text: bytes, starts: set[int], max_edits: int
) -> int:
    """Return the minimum edit distance from the pattern to a substring near any candidate start."""
    windows = []
    for start in sorted(starts):
        window_start = max(start - max_edits, 0)
        window_end = start + len(pattern) + max_edits
        if windows and window_start <= windows[-1].stop:
            window_start = windows.pop().start
        windows.append(slice(window_start, window_end))
    get_mask = _byte_masks(pattern).__getitem__
    high_bit = 1 << (len(pattern) - 1)
    return min(
        min(_iter_edit_distances(map(get_mask, text[window]), high_bit, len(pattern)))
        for window in windows
    )


def _byte_masks(pattern: bytes) -> list[int]:
    """Build a bit mask for each byte value, marking its positions in the pattern."""
    masks = [0] * 256
    for position, byte in enumerate(pattern):
        masks[byte] |= 1 << position
    return masks


def _iter_edit_distances(masks: Iterable, high_bit, length) -> Iterator:
    """Yield the edit distance from the pattern to the closest substring ending at each text byte.

    ``masks`` has one mask per text byte, and ``high_bit`` marks the pattern's last position. Both
    use Python integers for one pattern of any length, or uint64 arrays for many short patterns.
    """
    # Notation follows Myers (1999): p/m are the +1/-1 deltas, v/h are vertical/horizontal.
    all_ones = high_bit | (high_bit - 1)
    pv, mv, distance = all_ones, 0, length
    for eq in masks:
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph, mh = mv | ~(xh | pv), pv & xh
        distance = distance + (ph & high_bit != 0) - (mh & high_bit != 0)
        ph, mh = ph << 1, mh << 1
        pv, mv = (mh | ~(xv | ph)) & all_ones, ph & xv
        yield distance
