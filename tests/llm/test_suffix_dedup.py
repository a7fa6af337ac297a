from __future__ import annotations

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    texts_by_id,
)
from tests.support import assert_rows_equal
from yearbook.llm import queries
from yearbook.llm.suffix_dedup import remove_repeated_bytes


def brute_force(rows, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in texts_by_id(rows).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removal_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        deduped_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        result.append((doc_id, len(data), spans, deduped_bytes))
    return result


def test_query_matches_brute_force(spark, sample_data):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force(
            read_sample_rows(sample_data), 100
        )
    ]
    assert_rows_equal(queries.repeated_bytes(spark, sample_data), expected)


def test_match_lengths_overlaps_and_document_boundaries(spark):
    unique_text = "".join(f"{number:03}" for number in range(80))
    rows = [
        (1, unique_text[:120]),
        (2, unique_text[120:]),
        (3, unique_text[60:180]),
        (4, f"<{unique_text[:99]}>"),
    ]
    rows += [
        (5, f"<{unique_text[5:105]}>"),
        (6, "a" * 100),
        (7, "b" * 101),
        (8, "cd" * 40_000),
    ]
    result_df = remove_repeated_bytes(create_documents_df(spark, rows)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_rows_equal(result_df, [(5, 1, 101), (7, 1, 101), (8, 2, 80_000)])


@pytest.mark.parametrize("window", [8, 40])
def test_skewed_anchors_and_shards_exceeding_memory_limit(spark, window):
    rng = random.Random(window)
    phrases = [
        generate_text(seed, num_words) for seed, num_words in enumerate((3, 6, 8, 20))
    ]
    rows = [
        (
            doc_id,
            " ".join(
                rng.choice([*phrases, generate_text(rng.random(), 3)]) for _ in range(6)
            ),
        )
        for doc_id in rng.sample(range(1000), 120)
    ]
    result_df = remove_repeated_bytes(
        create_documents_df(spark, rows), window, 1000, memory_items=128
    )
    assert_rows_equal(result_df, brute_force(rows, window))


def test_edge_case_rows(spark):
    assert_rows_equal(
        remove_repeated_bytes(create_edge_case_documents(spark)),
        brute_force(EDGE_CASE_ROWS, 100),
    )


def test_empty_input(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).isEmpty()
