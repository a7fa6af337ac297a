"""Exact substring deduplication of a corpus using suffix arrays.

A single suffix array over the whole corpus would run as one task, so the text is sharded such that
identical windows are co-located. A window's anchor (minimizer) is its substring with the smallest
hash, which depends only on the window's bytes. Consecutive windows with the same anchor form a
segment, and segments are partitioned by anchor. Segments with a unique anchor cannot contain
duplicates and are filtered out before sharding, and identical segments are deduplicated.

Each shard's suffix array is built by external induced sorting. Adjacent suffixes whose common
prefix covers a full window are occurrences of that window, and only the earliest is kept. Hashes
are used only for partitioning; duplicates are confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.batches import row_udf, values
from yearbook.llm import corpus
from yearbook.llm.arrays import (
    chain_hash,
    ranges_to_mask,
    mask_to_ranges,
    sliding_reduce,
)
from yearbook.llm.induced_sort import descending_suffixes
from yearbook.llm.spill import SpillAllocator, group_bounds, mapped, create_spill_file
from yearbook.operators.skew import prepare_for_skew_join
from yearbook.runtime import broadcast_if_small, observe_metrics

# Each shard is one partition. At this limit, shards grow and spill to disk instead of being added.
MAX_SHARDS = 1 << 17

_WORD_BYTES = 8
_WINDOW_BATCH_SIZE = 1 << 16

# A segment is a run of `windows` consecutive windows in a document, beginning at offset `start`.
_SEGMENTS_SCHEMA = "struct<anchor: array<long>, start: array<int>, windows: array<int>>"
_FIRST_OCCURRENCES_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "start": pa.int64(), "windows": pa.int64()}
)
_RESULT_SCHEMA = (
    "struct<n_bytes: long, spans: array<struct<start: long, end: long>>, kept: binary>"
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 100,
    shard_bytes: int = 1 << 22,
    memory_items: int = 1 << 22,
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_bytes``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a run of ``window`` UTF-8 bytes that also occurs earlier, either
    in a document with a smaller id or at a lower offset in the same one. Spans are maximal and
    end-exclusive. They may split a character, so ``kept`` is binary. Each shard holds about
    ``shard_bytes``, keeps ``memory_items`` entries per array or queue in memory, and spills the
    rest to disk.

    Null texts are treated as empty, and texts shorter than the window are unchanged. Rows with a
    null id are dropped, and rows that share an id are deduplicated by taking the maximum text.
    """
    if window < _WORD_BYTES:
        raise ValueError(f"a window needs at least {_WORD_BYTES} bytes")
    texts = corpus.utf8_texts_by_id(docs)
    segment_arrays = row_udf(partial(_segment_text, window=window), _SEGMENTS_SCHEMA)(
        "text"
    ).alias("lists")
    with corpus.briefly_stored(
        texts.select("doc_id", segment_arrays), "segments"
    ) as segments:
        candidates = corpus.stored(
            _find_candidate_segments(segments.select("doc_id", "lists.*")), "suspects"
        )
    shards = _partition_by_shard(
        _extract_segment_contents(texts, candidates, window), window, shard_bytes
    )
    search_shard = partial(
        _find_first_occurrences, window=window, space=SpillAllocator(memory_items)
    )
    first_occurrences = shards.mapInArrow(
        search_shard, "doc_id long, start long, windows long"
    )
    first_occurrences = corpus.stored(
        _group_by_document(first_occurrences, "firsts"), "first-windows"
    )

    joined = texts.join(candidates, "doc_id", "left").join(
        first_occurrences, "doc_id", "left"
    )
    segment_cols = (
        F.col(name)[field].alias(f"{name}_{field}")
        for name in ("suspects", "firsts")
        for field in ("start", "windows")
    )
    result = row_udf(partial(_remove_duplicate_windows, window=window), _RESULT_SCHEMA)(
        "text", *segment_cols
    )
    return joined.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def _find_candidate_segments(segment_arrays: DataFrame) -> DataFrame:
    """Return each document's segments whose anchor occurs more than once in the corpus."""
    segments = segment_arrays.select(
        "doc_id", F.inline(F.arrays_zip("start", "windows", "anchor"))
    )
    anchor_counts = (
        segment_arrays.select(F.explode("anchor").alias("anchor"))
        .groupBy("anchor")
        .count()
    )
    duplicate_anchors = prepare_for_skew_join(
        anchor_counts.filter(F.col("count") > 1).select("anchor")
    )
    candidates = segments.join(duplicate_anchors, "anchor", "left_semi")
    return _group_by_document(candidates.select(segments.columns), "suspects")


def _group_by_document(segments: DataFrame, output_col: str) -> DataFrame:
    segment = F.struct(*(column for column in segments.columns if column != "doc_id"))
    return segments.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(segment)).alias(output_col)
    )


def _extract_segment_contents(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    segments = texts.join(candidates, "doc_id").select(
        "doc_id", "text", F.inline("suspects")
    )
    content = _slice_bytes("text", F.col("start"), F.col("windows") + (window - 1))
    return _deduplicate_segments(segments.withColumn("content", content))


def _slice_bytes(column: str, start: Column, length: Column | int) -> Column:
    return F.substring(column, (start + 1).cast("int"), length)


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    """Deduplicate on ``anchor`` and ``content``, keeping the earliest ``doc_id`` and ``start``."""
    first = F.min(F.struct("doc_id", "start")).alias("first")
    return (
        segments.groupBy("anchor", "content")
        .agg(first)
        .select("anchor", "content", "first.*")
    )


def _partition_by_shard(
    segments: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Repartition segments into one partition per shard, each sorted in corpus order.

    A skewed anchor, such as a boilerplate phrase in many different contexts, can exceed the shard
    size on its own. Its segments are split into single windows and partitioned by content hash.
    """
    content_bytes = F.sum(F.length("content"))
    segments, metrics = observe_metrics(segments, bytes=content_bytes)
    segments = corpus.stored(segments, "distinct-segments")
    anchor_sizes = segments.groupBy("anchor").agg(content_bytes.alias("bytes"))
    skewed_anchors = broadcast_if_small(
        anchor_sizes.filter(F.col("bytes") > shard_bytes).select("anchor")
    )
    shifts = F.explode(F.sequence(F.lit(0), F.length("content") - window))
    windows = segments.join(skewed_anchors, "anchor", "left_semi").withColumn(
        "shift", shifts
    )
    content = _slice_bytes("content", F.col("shift"), window)
    start = F.col("start") + F.col("shift")
    windows = windows.withColumns({"content": content, "start": start})
    windows = windows.withColumn("anchor", F.xxhash64("content"))
    balanced = segments.join(skewed_anchors, "anchor", "left_anti").unionByName(
        _deduplicate_segments(windows)
    )
    parallelism = segments.sparkSession.sparkContext.defaultParallelism
    num_shards = min(
        max(ceil((metrics.get["bytes"] or 0) / shard_bytes), parallelism), MAX_SHARDS
    )
    partitioned = balanced.repartition(num_shards, "anchor").drop("anchor")
    return partitioned.sortWithinPartitions("doc_id", "start")


def _segment_text(text: bytes, window: int) -> tuple[np.ndarray, ...]:
    """Split a text into segments and return their anchors, start offsets and window counts."""
    anchor_bytes = max(3 * window // 8, _WORD_BYTES)
    segment_batches = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(text) - window + 1, _WINDOW_BATCH_SIZE):
        chunk = text[offset : offset + _WINDOW_BATCH_SIZE + window - 1]
        words = np.ndarray(len(chunk) - _WORD_BYTES + 1, "<u8", chunk, strides=1).copy()
        hashes = sliding_reduce(
            chain_hash(words, np.uint64(0)), anchor_bytes, chain_hash, _WORD_BYTES
        )
        # Pack the position into the low 32 bits so a window's minimum also locates its anchor.
        packed = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
            len(hashes), dtype=np.uint64
        )
        positions = sliding_reduce(
            packed, window - anchor_bytes + 1, np.minimum
        ).astype(np.uint32)
        bounds = group_bounds(positions)
        starts = bounds[:-1]
        segment_batches.append(
            (
                hashes.view(np.int64)[positions[starts]],
                starts + offset,
                bounds[1:] - starts,
            )
        )
    anchors, starts, window_counts = np.concatenate(segment_batches, axis=1)
    return anchors, starts.astype(np.int32), window_counts.astype(np.int32)


def _find_first_occurrences(
    shard: Iterable[pa.RecordBatch], window: int, space: SpillAllocator
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows in a shard that are first occurrences in the corpus."""
    if not (loaded := _load(shard, window)):
        return
    text, is_window_start, offsets, doc_ids, starts = loaded
    is_first = space.zeros(len(text) + 1, bool)
    sentinel = pending_min = len(text)
    for positions, lcp in descending_suffixes(text, 256, space):
        # The shard is in corpus order, so a group's minimum position is its earliest occurrence.
        occurrences = np.append(
            pending_min, np.where(is_window_start.take(positions), positions, sentinel)
        )
        group_starts = np.flatnonzero(np.append(True, lcp < window))
        earliest = np.minimum.reduceat(occurrences, group_starts)
        is_first[earliest[:-1]], pending_min = True, earliest[-1]
    is_first[pending_min] = True
    for chunk in space.parts(len(text)):
        run_starts, run_ends = (
            bounds + chunk.start for bounds in mask_to_ranges(is_first[chunk])
        )
        segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
        columns = [
            doc_ids[segment_idx],
            starts[segment_idx] + run_starts - offsets[segment_idx],
            run_ends - run_starts,
        ]
        yield pa.record_batch(columns, _FIRST_OCCURRENCES_SCHEMA)


def _load(shard: Iterable[pa.RecordBatch], window: int) -> list[np.ndarray]:
    """Spill a shard to disk and memory-map its bytes, window start mask and segment locations."""
    dtypes = np.uint8, bool, np.int64, np.int64, np.int64
    files = [create_spill_file() for _ in dtypes]
    total_bytes = 0
    try:
        for batch in shard:
            contents = values(batch["content"])
            bounds = np.cumsum([0, *map(len, contents)])
            columns = (
                np.frombuffer(b"".join(contents), np.uint8),
                ranges_to_mask(bounds[:-1], bounds[1:] - window + 1, bounds[-1]),
                bounds[:-1] + total_bytes,
                values(batch["doc_id"]),
                values(batch["start"]),
            )
            for file, dtype, column in zip(files, dtypes, columns, strict=True):
                file.write(column.astype(dtype))
            total_bytes += bounds[-1]
        return list(map(mapped, files, dtypes)) if total_bytes else []
    finally:
        for file in files:
            file.close()


def _remove_duplicate_windows(text: bytes, *segments: np.ndarray, window: int) -> tuple:
    """Remove the windows in candidate segments that are not first occurrences."""
    candidate_starts, candidate_windows, first_starts, first_windows = segments
    if not len(candidate_starts):
        return len(text), [], text
    # First occurrences are a subset of the candidates, so unpaired endpoints delimit duplicates.
    ends = candidate_starts + candidate_windows, first_starts + first_windows
    endpoints = np.sort(np.concatenate((candidate_starts, first_starts, *ends)))
    bounds = group_bounds(endpoints)
    unpaired = endpoints[bounds[:-1][(bounds[1:] - bounds[:-1]) % 2 == 1]].tolist()
    split_points = [0]
    for start, end in zip(unpaired[::2], unpaired[1::2], strict=True):
        if len(split_points) > 1 and start <= split_points[-1]:
            split_points[-1] = end + window - 1
        else:
            split_points += start, end + window - 1
    retained_slices = map(slice, split_points[::2], [*split_points[1::2], None])
    removed_spans = list(zip(split_points[1::2], split_points[2::2], strict=True))
    return len(text), removed_spans, b"".join(text[part] for part in retained_slices)
