"""Deduplicate passages across documents using difference cover sampling.

Given a difference cover modulo a period, any two positions can be shifted into the cover by a
common offset smaller than the period. Two identical windows therefore share an anchor (a sub-window
of ``window - period + 1`` words) that starts at a cover position in each document. Only anchors are
hashed and shuffled for the full corpus.

Each anchor shared between documents is then extended to every full window that contains it.
Identical windows are grouped in a single aggregation, so even a passage that occurs in a million
documents needs no pairwise comparisons. Windows are compared by 128-bit fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import row_udf
from yearbook.llm import corpus
from yearbook.llm.arrays import (
    chain_hash,
    ranges_to_mask,
    mask_to_ranges,
    sliding_reduce,
)
from yearbook.operators.skew import prepare_for_skew_join

# Perfect difference sets keyed by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_EXTENSIONS_SCHEMA = "struct<high: array<long>, low: array<long>, start: array<int>>"
_RESULT_SCHEMA = (
    "struct<n_words: long, spans: array<struct<start: long, end: long>>, text: binary>"
)


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Return each ``doc_id`` with ``n_words``, the removed ``spans`` and the remaining ``text``.

    Text is split on ASCII whitespace. A word is removed if it is part of ``window`` consecutive
    words that also occur in a document with a smaller id; repeats within a document are kept. Spans
    are zero-based word offsets with exclusive ends. Remaining words are joined with single spaces.

    Null text has no words, and text shorter than the window keeps all its words. Rows with a null
    id are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    cover = _DifferenceCover(
        window,
        max(period for period in DIFFERENCE_COVERS if 3 * period <= 2 * window + 1),
    )
    texts = corpus.utf8_texts_by_id(docs)
    anchor_hashes = row_udf(cover.anchors, "array<long>")("text").alias("anchors")
    with corpus.briefly_stored(
        texts.select("doc_id", anchor_hashes), "anchors"
    ) as anchors:
        shared_anchors = corpus.stored(_find_shared_anchors(anchors), "shared-anchors")
    first_occurrences = corpus.stored(
        _find_first_occurrences(texts.join(shared_anchors, "doc_id"), cover),
        "first-windows",
    )
    joined_df = texts.join(shared_anchors, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    result = row_udf(cover.remove, _RESULT_SCHEMA)("text", "shared", "firsts")
    deduplicated_df = joined_df.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
    return deduplicated_df.withColumn("text", F.col("text").cast("string"))


def _find_shared_anchors(doc_anchors: DataFrame) -> DataFrame:
    """Return, per document, the indices of anchors that also occur in another document."""
    anchors = doc_anchors.select(
        "doc_id", F.posexplode("anchors").alias("number", "anchor")
    )
    flagged_anchors = anchors.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    )
    shared_anchors = prepare_for_skew_join(
        flagged_anchors.filter("is_shared").select("anchor")
    )
    matches = anchors.join(shared_anchors, "anchor", "left_semi")
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("number")).alias("shared")
    )


def _find_first_occurrences(
    candidates: DataFrame, cover: _DifferenceCover
) -> DataFrame:
    """Return, per document, one start offset for each extended window first seen in it."""
    extensions = row_udf(cover.extensions, _EXTENSIONS_SCHEMA)("text", "shared")
    doc_windows = candidates.select("doc_id", extensions.alias("lists")).select(
        "doc_id", "lists.*"
    )
    windows = doc_windows.select(
        "doc_id", F.inline(F.arrays_zip("high", "low", "start"))
    )
    first_occurrences = windows.groupBy("high", "low").agg(
        F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id")
    )
    return first_occurrences.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("start")).alias("firsts")
    )


@dataclass(frozen=True)
class _DifferenceCover:
    """Per-document anchor hashing, extension and passage removal for a given window length."""

    window: int
    period: int

    def anchors(self, text: bytes) -> np.ndarray:
        words = text.split()
        if len(words) < self.window:
            return np.empty(0, np.int64)
        candidates = sliding_window_view(_word_hashes(words)[:, 0], len(self._weights))
        max_anchors = (len(candidates) // self.period + 1) * len(
            DIFFERENCE_COVERS[self.period]
        )
        positions = self._positions(np.arange(max_anchors))
        return (
            candidates[positions[positions < len(candidates)]] @ self._weights
        ).view(np.int64)

    def extensions(
        self, text: bytes, shared_anchors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        starts, fingerprints = self._extended(text.split(), shared_anchors)
        high, low = np.ascontiguousarray(fingerprints.T).view(np.int64)
        return high, low, starts.astype(np.int32)

    def remove(
        self, text: bytes, shared_anchors: np.ndarray, first_occurrences: np.ndarray
    ) -> tuple:
        words = text.split()
        if not len(shared_anchors):
            return len(words), [], b" ".join(words)
        starts, fingerprints = self._extended(words, shared_anchors)
        window_keys = fingerprints.view("V16").ravel().tolist()
        first_seen_keys = {
            window_keys[i] for i in np.searchsorted(starts, first_occurrences).tolist()
        }
        duplicate_starts = starts[[key not in first_seen_keys for key in window_keys]]
        is_duplicate = ranges_to_mask(
            duplicate_starts, duplicate_starts + self.window, len(words)
        )
        segments = (
            b" ".join(words[start:end])
            for start, end in zip(*mask_to_ranges(~is_duplicate), strict=True)
        )
        return (
            len(words),
            list(zip(*mask_to_ranges(is_duplicate), strict=True)),
            b" ".join(segments),
        )

    @cached_property
    def _weights(self) -> np.ndarray:
        """Odd hash multipliers, one per word position in an anchor."""
        positions = [b"%d" % i for i in range(self.window - self.period + 1)]
        return _word_hashes(positions)[:, 1] | np.uint64(1)

    def _positions(self, indices: np.ndarray) -> np.ndarray:
        residues = np.array(DIFFERENCE_COVERS[self.period])
        return (
            indices // len(residues) * self.period + residues[indices % len(residues)]
        )

    def _extended(
        self, words: list[bytes], shared_anchors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and fingerprints of windows that contain a shared anchor."""
        fingerprints = sliding_reduce(_word_hashes(words), self.window, chain_hash)
        ends = self._positions(shared_anchors) + 1
        starts = np.flatnonzero(
            ranges_to_mask(ends - self.period, ends, len(fingerprints))
        )
        return starts, fingerprints[starts]


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64
    ).reshape(-1, 2)
