from __future__ import annotations

import random
import re
from itertools import product

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    texts_by_id,
)
from tests.support import assert_rows_equal, assert_tables_equal, run_sql
from yearbook.llm import queries, queries_sql
from yearbook.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages


def brute_force(rows, window: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in texts_by_id(rows).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        passages = [
            " ".join(words[i : i + window]) for i in range(len(words) - window + 1)
        ]
        removal_mask = bytearray(len(words))
        for start, passage in enumerate(passages):
            if passage in seen:
                removal_mask[start : start + window] = b"x" * window
        seen.update(passages)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", removal_mask)
        ]
        deduped_text = " ".join(
            word
            for word, is_removed in zip(words, removal_mask, strict=True)
            if not is_removed
        )
        result.append((doc_id, len(words), spans, deduped_text))
    return result


def numbered_words(prefix: str, count: int) -> str:
    return "".join(f"{prefix}/{number} " for number in range(count))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_all_residues(period):
    assert {
        (a - b) % period for a, b in product(DIFFERENCE_COVERS[period], repeat=2)
    } == set(range(period))


def test_query_matches_sql(spark, sample_data):
    expected = run_sql(sample_data, queries_sql.REPEATED_PASSAGES)
    assert_tables_equal(queries.repeated_passages(spark, sample_data), expected)


def test_removes_50_word_but_not_49_word_duplicates_at_every_alignment(spark):
    rows, expected = [], []
    for case, (first_offset, second_offset, length) in enumerate(
        product(range(31), range(31), (49, 50))
    ):
        passage = numbered_words(f"p{case}", length)
        rows.append((2 * case, numbered_words(f"a{case}", first_offset) + passage))
        rows.append(
            (2 * case + 1, numbered_words(f"b{case}", second_offset) + passage + "end")
        )
        expected += [(2 * case + 1, second_offset, second_offset + 50)] * (length == 50)
    result_df = remove_repeated_passages(create_documents_df(spark, rows))
    assert_rows_equal(result_df.selectExpr("doc_id", "inline(spans)"), expected)


@pytest.mark.parametrize("window", [1, 12])
def test_repetitive_text_matches_brute_force(spark, window):
    rng = random.Random(window)
    doc_ids = rng.sample(range(500), 60)
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randrange(90)) * 2))
        for doc_id in doc_ids
    ]
    assert_rows_equal(
        remove_repeated_passages(create_documents_df(spark, rows), window),
        brute_force(rows, window),
    )


def test_edge_case_rows(spark):
    assert_rows_equal(
        remove_repeated_passages(create_edge_case_documents(spark)),
        brute_force(EDGE_CASE_ROWS, 50),
    )


def test_empty_input(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).isEmpty()
