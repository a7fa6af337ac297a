"""Pack documents into training sequences in order, using minimum-cost split points.

A sequence may end at a document boundary at no cost, or at a sentence boundary with a penalty.
Dynamic programming chooses the split points that minimize padding plus penalties. The best start
for a sequence is a sliding-window minimum, so a monotonic queue gives amortized constant-time steps.

The corpus is range-partitioned by id into lanes, and each lane is split into runs of bounded length.
Splits are optimal within a run; each run boundary costs at most one partially filled sequence.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from yearbook.functions.batches import chunked_udf, values
from yearbook.llm import corpus
from yearbook.llm.arrays import ranges_to_mask
from yearbook.llm.ordering import quantile_edges
from yearbook.llm.tokens import Encoder

# Lane boundaries are broadcast to every task, so cap their number. Past the cap, lanes grow larger.
MAX_LANES = 1 << 18

_SEQUENCE_BITS = 40
_PLACEMENT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECES_SCHEMA = pa.schema(
    {**dict.fromkeys(_PLACEMENT_COLUMNS, pa.int64()), "ids": pa.binary()}
)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties, in padding tokens, for splitting a document between sentences or mid-sentence.

    A sentence is split only if it exceeds ``long_sentence`` tokens or the sequence length.
    """

    after_sentence: int = 16
    inside_sentence: int = 64
    long_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 1024,
    separator: int = 0,
    penalties: SplitPenalties | None = None,
    lane_bytes: int = 1 << 22,
    run_tokens: int = 1 << 20,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``length`` tokens.

    ``separator`` is appended to each document's tokens. Each output row is one piece of a document:
    its ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    ``sequence_id`` and ``offset`` in that sequence, and its token ``ids`` as little-endian 32-bit
    integers. Sequence ids increase with document ids but are not consecutive. The result does not
    depend on how the input is partitioned.

    Null or empty text produces only the separator, and long text spans multiple sequences. Rows
    with a null id are dropped, and the rest are deduplicated by id, keeping the maximum text.
    """
    if length < 1:
        raise ValueError("a sequence needs room for a token")
    texts = corpus.utf8_texts_by_id(docs)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    broadcast_args = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _lane_edges(texts, lane_bytes))
    )
    encode_udf = chunked_udf(
        lambda: _LaneEncoder(*broadcast_args.value), "struct<lane: int, ids: binary>"
    )
    encoded = texts.select("doc_id", encode_udf("doc_id", "text").alias("encoded"))
    partitioned = encoded.select("encoded.lane", "doc_id", "encoded.ids").repartition(
        "lane"
    )
    sentence_marks = encoder.sentence_marks()
    packer = _SequencePacker(
        length,
        separator,
        penalties or SplitPenalties(),
        run_tokens,
        encoder.dtype,
        sentence_marks,
    )
    sorted_docs = partitioned.sortWithinPartitions("lane", "doc_id")
    return sorted_docs.mapInArrow(packer.pieces, from_arrow_schema(_PIECES_SCHEMA))


def build_padded_sequences(
    pieces: DataFrame, length: int = 1024, padding: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``tokens`` count and ``ids`` padded to ``length``."""
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated_ids = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded_ids = F.rpad(
        concatenated_ids, 4 * length, F.lit(padding.to_bytes(4, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), padded_ids.alias("ids")
    )


def choose_split_points(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Choose the split points that minimize padding plus penalties, including both endpoints.

    ``positions`` must increase in steps of at most ``length``. Ties go to the later split point.
    """
    candidates = deque([(positions[0], positions[0], 0)])
    backpointers = [0] * len(positions)
    for i in range(1, len(positions)):
        position = positions[i]
        while position - candidates[0][1] > length:
            candidates.popleft()
        # Each key is cost plus position, so the padding of the sequence ending here cancels out.
        min_key, _, backpointers[i] = candidates[0]
        key = min_key + length + penalties[i]
        while candidates[-1][0] >= key:
            candidates.pop()
        candidates.append((key, position, i))
    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(backpointers[split_indices[-1]])
    return [positions[i] for i in reversed(split_indices)]


def _lane_edges(texts: DataFrame, lane_bytes: int) -> np.ndarray:
    sizes = texts.select(
        F.col("doc_id").alias("value"), (F.length("text") + 1).alias("weight")
    )
    sizes = corpus.stored(sizes, "document-sizes")
    num_lanes = min(
        ceil((sizes.agg(F.sum("weight")).first()[0] or 0) / lane_bytes), MAX_LANES
    )
    return np.array(quantile_edges(sizes, num_lanes) if num_lanes > 1 else [], np.int64)


class _LaneEncoder:
    def __init__(self, tokenizer_json: str, edges: np.ndarray) -> None:
        # Each task has one core, so extra tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.encoder = Encoder(tokenizer_json)
        self.edges = edges

    def __call__(self, doc_ids: pa.Array, texts: pa.Array) -> list[tuple[int, bytes]]:
        lanes = np.searchsorted(self.edges, values(doc_ids), "right")
        return list(zip(lanes.tolist(), self.encoder.encode(texts), strict=True))


@dataclass(frozen=True)
class _SequencePacker:
    length: int
    separator: int
    penalties: SplitPenalties
    run_tokens: int
    dtype: np.dtype
    sentence_marks: tuple[np.ndarray, ...]

    def pieces(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = 0
        for lane, doc_ids, documents in self._runs(batches):
            first_sequence_id = max(next_sequence_id, lane << _SEQUENCE_BITS)
            pieces = self._pack(np.array(doc_ids), documents, first_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    def _runs(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, list, list]]:
        """Group consecutive documents into runs, flushing at ``run_tokens`` tokens or a new lane."""
        current_lane = None
        doc_ids = []
        documents = []
        num_tokens = 0
        for batch in batches:
            columns = (values(column).tolist() for column in batch.columns)
            for lane, doc_id, token_ids in zip(*columns, strict=True):
                if doc_ids and (lane != current_lane or num_tokens >= self.run_tokens):
                    yield current_lane, doc_ids, documents
                    doc_ids, documents, num_tokens = [], [], 0
                current_lane = lane
                doc_ids.append(doc_id)
                documents.append(token_ids)
                num_tokens += len(token_ids) // self.dtype.itemsize + 1
        if doc_ids:
            yield current_lane, doc_ids, documents

    def _pack(
        self, doc_ids: np.ndarray, documents: list[bytes], first_sequence_id: int
    ) -> pa.RecordBatch:
        doc_lengths = np.array(
            [len(token_ids) // self.dtype.itemsize for token_ids in documents]
        )
        token_ids = np.frombuffer(b"".join(documents), self.dtype).astype("<u4")
        token_ids = np.insert(token_ids, doc_lengths.cumsum(), self.separator)
        doc_bounds = np.append(0, (doc_lengths + 1).cumsum())
        split_points = np.array(
            choose_split_points(*self._boundaries(token_ids, doc_bounds), self.length)
        )
        piece_bounds = np.union1d(split_points, doc_bounds)
        starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
        sequence_indices = np.searchsorted(split_points, starts, "right") - 1
        buffers = [
            None,
            pa.py_buffer((4 * piece_bounds).astype(np.int32)),
            pa.py_buffer(token_ids),
        ]
        columns = [
            doc_ids[doc_indices],
            starts - doc_bounds[doc_indices],
            np.diff(piece_bounds),
            doc_lengths[doc_indices] + 1,
            first_sequence_id + sequence_indices,
            starts - split_points[sequence_indices],
            pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        ]
        return pa.record_batch(columns, _PIECES_SCHEMA)

    def _boundaries(
        self, token_ids: np.ndarray, doc_bounds: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Return the candidate split points and their penalties."""
        token_flags = (
            table.take(token_ids, mode="clip") for table in self.sentence_marks
        )
        ends_line, ends_sentence, starts_word = token_flags
        is_boundary = np.zeros(len(token_ids) + 1, bool)
        is_boundary[1:-1] = ends_line[:-1] | ends_sentence[:-1] & starts_word[1:]
        is_boundary[doc_bounds] = True
        positions = np.flatnonzero(is_boundary)
        is_long = np.diff(positions) > min(self.penalties.long_sentence, self.length)
        in_long_sentence = ranges_to_mask(
            positions[:-1][is_long], positions[1:][is_long], len(is_boundary)
        )
        positions = np.flatnonzero(is_boundary | in_long_sentence)
        costs = np.full(len(positions), self.penalties.inside_sentence)
        costs[is_boundary[positions]] = self.penalties.after_sentence
        costs[np.searchsorted(positions, doc_bounds)] = 0
        return positions.tolist(), costs.tolist()
