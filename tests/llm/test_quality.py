from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_arrow_table, assert_rows_equal, create_df, collect_rows
from yearbook.llm import queries
from yearbook.llm.quality import estimate_prior, score_quality

HIGH_QUALITY_ROWS = [
    (doc_id, generate_text(doc_id, 40 + doc_id % 200)) for doc_id in range(100, 800)
]
# Synthetic low-quality text: navigation menus, all caps and repetition.
LOW_QUALITY_ROWS = [
    (1000 + i, (" | ".join(text.split()), text.upper(), text[:40] * 12)[i % 3])
    for i, (_, text) in enumerate(HIGH_QUALITY_ROWS[:300])
]


def create_trusted_ids_df(spark, ids):
    return create_df(spark, "doc_id long", [(doc_id,) for doc_id in ids])


def test_detects_low_quality_text_without_negative_labels(spark):
    docs = create_documents_df(spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS)
    model, scores = score_quality(
        docs, create_trusted_ids_df(spark, range(100, 800, 3)), sample_rows=600
    )
    accepted_ids = {doc_id for doc_id, score in collect_rows(scores) if score >= 0.7}
    assert model.prior == pytest.approx(0.7, abs=0.04)
    assert len(accepted_ids ^ {doc_id for doc_id, _ in HIGH_QUALITY_ROWS}) <= 10
    assert {doc_id for doc_id, _ in collect_rows(model.keep(docs, 0.7))} == accepted_ids


def test_accepts_all_documents_in_clean_corpus(spark):
    _, scores = score_quality(
        create_documents_df(spark, HIGH_QUALITY_ROWS),
        create_trusted_ids_df(spark, range(100, 800, 3)),
    )
    assert scores.filter("score < 0.7").isEmpty()


def test_estimates_prior_from_positive_only_score_bins():
    positive_hist = np.array([0, 1, 3, 6])
    negative_hist = np.array([8, 2, 0, 0])
    assert estimate_prior(
        1000 * positive_hist, 6000 * positive_hist + 4000 * negative_hist
    ) == pytest.approx(0.6)


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        create_documents_df(
            spark, HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS
        )
    )
    model, scores = score_quality(
        docs, create_trusted_ids_df(spark, [None, 4, 4, -7, *range(100, 400)])
    )
    assert_rows_equal(
        scores.select("doc_id"),
        [row[:1] for row in HIGH_QUALITY_ROWS + LOW_QUALITY_ROWS + EDGE_CASE_ROWS],
    )
    scores_by_id = dict(collect_rows(scores))
    assert all(0 <= score <= 1 for score in scores_by_id.values())
    assert (
        scores_by_id[1] == scores_by_id[2]
        and scores_by_id[4] == scores_by_id[5] == scores_by_id[None]
    )
    assert model.keep(docs, 0.7).columns == docs.columns


@pytest.mark.parametrize("rows", [[], [(1, "text"), (2, None)]])
def test_accepts_all_documents_when_trusted_set_is_empty(spark, rows):
    _, scores = score_quality(
        create_documents_df(spark, rows), create_trusted_ids_df(spark, [])
    )
    assert_rows_equal(scores, [(doc_id, 1.0) for doc_id, _ in rows])


def test_query_predicts_held_out_labels_without_leakage(spark, larger_data, tmp_path):
    labels = dict(read_table_rows(larger_data, "labels", "doc_id", "quality"))
    result = collect_rows(queries.quality_scores(spark, larger_data))
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, _, _ in result
    )
    predictions = {
        doc_id: prediction
        for doc_id, is_held_out, _, prediction in result
        if is_held_out and doc_id in labels
    }
    for label in (0, 1):
        is_correct = [
            prediction == label
            for doc_id, prediction in predictions.items()
            if labels[doc_id] == label
        ]
        assert np.mean(is_correct) >= 0.8

    flipped_labels = [
        (doc_id, label ^ (doc_id in predictions)) for doc_id, label in labels.items()
    ]
    pq.write_table(
        create_arrow_table("doc_id long, quality int", flipped_labels),
        tmp_path / "labels.parquet",
    )
    shutil.copy(f"{larger_data}/documents.parquet", tmp_path)
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), result)
