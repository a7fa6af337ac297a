from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import assert_rows_equal, collect_rows
from yearbook.llm import queries
from yearbook.llm.packing import (
    choose_split_points,
    pack_documents,
    build_padded_sequences,
)
from yearbook.llm.tokens import Encoder

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　aZé9'.,<_😀",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(queries.tokenizer_file()).read_text())


def assert_round_trip(
    segments, rows, tokenizer: Tokenizer, sequence_length: int
) -> float:
    """Assert that segments in sequence order match documents in ID order; return the padding ratio."""
    expected = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for doc_id, text in texts_by_id(rows).items()
    }
    sorted_segments = sorted(
        (row[:7] for row in collect_rows(segments)), key=lambda row: row[5:]
    )
    assert [row[:2] for row in sorted_segments] == sorted(
        row[:2] for row in sorted_segments
    )
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for (
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
        sequence_id,
        offset,
    ) in sorted_segments:
        token_ids = expected[doc_id]
        assert (start, offset, doc_tokens) == (
            tokens_per_doc[doc_id],
            tokens_per_sequence[sequence_id],
            len(token_ids),
        )
        assert length > 0 and checksum == zlib.crc32(
            token_ids[start : start + length].tobytes()
        )
        tokens_per_doc[doc_id] += length
        tokens_per_sequence[sequence_id] += length
    assert tokens_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    assert max(tokens_per_sequence.values()) <= sequence_length
    return 1 - tokens_per_sequence.total() / (
        sequence_length * len(tokens_per_sequence)
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    actual = encoder.encode(pa.array(texts).cast(pa.binary()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        np.frombuffer(token_ids, encoder.dtype).tolist() for token_ids in actual
    ] == expected


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    assert json.loads(tokenizer_json)["normalizer"]
    text = generate_text(1, 100).title()
    (token_ids,) = Encoder(tokenizer_json).encode(pa.array([text.encode()]))
    expected = (
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
    )
    assert np.frombuffer(token_ids, np.uint16).tolist() == expected


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_split_points_minimise_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def compute_cost(split_points) -> float:
        paddings = [10 - (end - start) for start, end in pairwise(split_points)]
        total = sum(paddings) + sum(
            penalties[positions.index(point)] for point in split_points
        )
        return total if min(paddings) >= 0 else float("inf")

    candidates = (
        inner
        for size in range(len(steps))
        for inner in combinations(positions[1:-1], size)
    )
    actual = choose_split_points(positions, penalties, 10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *inner, positions[-1]]) for inner in candidates
    )


def test_query_preserves_all_tokens_with_low_padding_ratio(
    spark, larger_data, tokenizer
):
    segments = queries.packed_pieces(spark, larger_data)
    assert (
        assert_round_trip(segments, read_sample_rows(larger_data), tokenizer, 1024)
        < 0.04
    )


def test_sharded_packing_splits_only_at_sentence_boundaries(spark, tokenizer):
    rows = [(7 * i - 90, "One two three four. " * (i % 19)) for i in range(150)]
    options = {"length": 64, "lane_bytes": 4000, "run_tokens": 500}
    segments = pack_documents(
        create_documents_df(spark, rows), queries.tokenizer_file(), **options
    )
    assert_round_trip(queries.with_checksums(segments), rows, tokenizer, 64)
    assert {start % 5 for (start,) in collect_rows(segments.select("start"))} == {0}
    single_partition_segments = pack_documents(
        create_documents_df(spark, rows).coalesce(1),
        queries.tokenizer_file(),
        **options,
    )
    assert_rows_equal(single_partition_segments, collect_rows(segments))


def test_sequences_are_padded(spark, tokenizer):
    segments = pack_documents(
        create_documents_df(spark, [(2, "b"), (1, "a")]),
        queries.tokenizer_file(),
        6,
        separator=9,
    )
    token_ids = [tokenizer.token_to_id("a"), 9, tokenizer.token_to_id("b"), 9, 7, 7]
    assert_rows_equal(
        build_padded_sequences(segments, 6, padding=7),
        [(0, 4, np.array(token_ids, "<u4").tobytes())],
    )


def test_handles_edge_case_rows(spark, tokenizer):
    segments = queries.with_checksums(
        pack_documents(create_edge_case_documents(spark), queries.tokenizer_file(), 32)
    )
    assert_round_trip(segments, EDGE_CASE_ROWS, tokenizer, 32)


def test_handles_empty_input(spark):
    assert pack_documents(
        create_documents_df(spark, []), queries.tokenizer_file()
    ).isEmpty()
