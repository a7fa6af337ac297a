from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    read_sample_rows,
    read_table_rows,
)
from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.llm import corpus, queries
from yearbook.llm.decontamination import (
    decontaminate,
    find_contamination,
    normalise_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern: bytes, text: bytes) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    text_bytes = np.frombuffer(text, np.uint8)
    offsets = np.arange(len(text) + 1)
    dp_row = 0 * offsets
    for byte in pattern:
        dp_row = np.append(
            dp_row[0] + 1,
            np.minimum(dp_row[1:] + 1, dp_row[:-1] + (text_bytes != byte)),
        )
        dp_row = np.minimum.accumulate(dp_row - offsets) + offsets
    return int(dp_row.min())


def brute_force(rows, items, rate: float) -> list[tuple]:
    def find_matches(text):
        patterns = {(item_id, normalise_text(item)) for item_id, item in items}
        scored = (
            (min_edit_distance(p, normalise_text(text)), i, len(p))
            for i, p in patterns
            if p
        )
        return [
            {"distance": d, "item_id": i}
            for d, i, n in sorted(scored)
            if d <= int(rate * n)
        ]

    return [(doc_id, find_matches(text)) for doc_id, text in rows]


def apply_random_edits(text: str, max_edits: int, rng: random.Random) -> str:
    """Apply up to ``max_edits`` random insertions, deletions and substitutions to ``text``."""
    for _ in range(max_edits):
        pos = rng.randrange(len(text) + 1)
        text = (
            text[:pos]
            + rng.choice(("", "x", "q"))
            + text[pos + rng.choice((0, 1, 1)) :]
        )
    return text


@pytest.mark.parametrize(
    ("rate", "block_bytes"), [(0.1, 10**6), (0.25, 600), (0.005, 10**6)]
)
def test_matches_brute_force_near_edit_distance_threshold(spark, rate, block_bytes):
    rng = random.Random(rate)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate((2, 9, 20, 30, 45, 80))
    ]
    rows = []
    for doc_id in range(150):
        item = rng.choice(items)[1]
        edited_item = apply_random_edits(
            item, round(rate * len(item) * rng.uniform(0.5, 1.8)), rng
        )
        prefix, suffix = (
            generate_text(rng.random(), rng.choice((0, 30))) for _ in range(2)
        )
        rows.append((doc_id, prefix + edited_item + suffix))
    actual = find_contamination(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        rate,
        block_bytes,
    )
    expected = brute_force(rows, items, rate)
    assert 30 < sum(bool(matches) for _, matches in expected) < 145
    assert_rows_equal(actual, expected)


def test_does_not_match_across_document_boundaries(spark):
    item = generate_text(1, 40)
    docs = (
        create_documents_df(spark, [(1, item[:100]), (2, item[100:])])
        .coalesce(1)
        .sort("doc_id")
    )
    assert_rows_equal(
        find_contamination(docs, create_df(spark, ITEMS_SCHEMA, [(0, item)])),
        [(1, []), (2, [])],
    )


@pytest.mark.parametrize("block_bytes", [10**6, 1])
def test_handles_edge_case_rows_and_benchmark_items(spark, block_bytes):
    unnormalised_item = generate_text(4, 90)[50:250].upper().replace(" ", "\n ")
    item_rows = [
        (1, unnormalised_item),
        (1, unnormalised_item),
        (2, None),
        (3, " "),
        (None, generate_text(7, 70)),
    ]
    items_df = create_df(spark, ITEMS_SCHEMA, item_rows)
    expected = brute_force(EDGE_CASE_ROWS, item_rows, 0.1)
    assert_rows_equal(
        find_contamination(
            create_edge_case_documents(spark), items_df, block_bytes=block_bytes
        ),
        expected,
    )
    clean_df = decontaminate(
        create_edge_case_documents(spark), items_df, block_bytes=block_bytes
    )
    assert clean_df.columns == create_edge_case_documents(spark).columns
    assert_rows_equal(
        clean_df.select("doc_id"),
        [(doc_id,) for doc_id, matches in expected if not matches],
    )


def test_additional_blocks_materialise_only_matches(spark, monkeypatch):
    original_stored, row_counts = corpus.stored, []

    def stored_spy(df, label):
        stored_df = original_stored(df, label)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(corpus, "stored", stored_spy)
    items = [(item_id, generate_text(item_id, 30)) for item_id in range(3)]
    rows = list(enumerate([items[2][1]] * 50 + [generate_text(9, 30)] * 50))
    clean_df = decontaminate(
        create_documents_df(spark, rows),
        create_df(spark, ITEMS_SCHEMA, items),
        block_bytes=1,
    )
    assert_rows_equal(clean_df, rows[50:])
    assert row_counts == [0, 1]


def test_handles_empty_input(spark):
    assert find_contamination(
        create_documents_df(spark, []), create_df(spark, ITEMS_SCHEMA, [(1, "item")])
    ).isEmpty()
    assert_rows_equal(
        find_contamination(
            create_documents_df(spark, [(1, "text")]),
            create_df(spark, ITEMS_SCHEMA, []),
        ),
        [(1, [])],
    )


def test_query_flags_contaminated_documents(spark, sample_data):
    items = read_table_rows(sample_data, "benchmark", "item_id", "text")
    texts = dict(read_sample_rows(sample_data))
    patterns = dict(items)
    result = collect_rows(queries.benchmark_leaks(spark, sample_data))
    assert len(result) == len(texts) and any(row[1] for row in result)
    for doc_id, contaminated, _, item_id, distance in result:
        if contaminated:
            pattern = normalise_text(patterns[item_id])
            assert min_edit_distance(pattern, normalise_text(texts[doc_id])) == distance
            assert distance <= len(pattern) / 10
        else:
            assert not any(item in texts[doc_id] for _, item in items)
