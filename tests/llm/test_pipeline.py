from __future__ import annotations

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
    generate_text,
    texts_by_id,
)
from tests.support import create_arrow_table, assert_rows_equal, collect_rows

STAGES = dict(corpus_pipeline.STAGES)
BENCHMARK_ITEM = generate_text(7, 70)[:200]
CLEAN_ROWS = [
    (doc_id, generate_text(doc_id, 60 + doc_id % 7 * 400)) for doc_id in range(100, 300)
]
# Synthetic bad records, one type for each filter stage.
LOW_QUALITY_ROWS = [
    (1000 + doc_id, "!! ".join(text.upper().split()))
    for doc_id, text in CLEAN_ROWS[:50]
]
DUPLICATE_ROWS = [
    (2000, CLEAN_ROWS[0][1].replace(" ", "  ", 1)),
    (2001, CLEAN_ROWS[4][1] + " more"),
]
CONTAMINATED_ROWS = [
    (
        3000,
        f"{generate_text(1, 100)} {BENCHMARK_ITEM.replace('a', 'e', 3)} {generate_text(2, 100)}",
    )
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            CLEAN_ROWS + LOW_QUALITY_ROWS + DUPLICATE_ROWS + CONTAMINATED_ROWS,
        ),
        "labels": (
            "doc_id long, quality int",
            [(doc_id, 1) for doc_id, _ in CLEAN_ROWS[::2]],
        ),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(create_arrow_table(schema, rows), path / f"{name}.parquet")
    return str(path)


def test_cli_packs_exactly_the_clean_documents(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", data_dir, str(tmp_path / "packed")]
    )
    corpus_pipeline.main()
    segments = spark.read.parquet(str(tmp_path / "packed"))
    assert_rows_equal(
        segments.select("doc_id").distinct(), [row[:1] for row in CLEAN_ROWS]
    )


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("quality_classifier", set()),
        ("exact_dedup", {2, 5}),
        ("simhash_near_dedup", {2, 3, 5}),
        ("benchmark_decontamination", {6}),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, data_dir, stage, dropped
):
    docs = create_edge_case_documents(spark)
    filtered_df = STAGES[stage](spark, docs, data_dir)
    assert filtered_df.dtypes == docs.dtypes
    expected_texts = {
        doc_id: text
        for doc_id, text in texts_by_id(EDGE_CASE_ROWS).items()
        if doc_id not in dropped
    }
    assert_rows_equal(
        filtered_df,
        {
            row
            for row in collect_rows(docs)
            if expected_texts.get(row[0]) == (row[1] or "")
        },
    )


def test_edge_case_rows_are_packed_once(spark, data_dir):
    first_segments = STAGES["packing"](
        spark, create_edge_case_documents(spark), data_dir
    ).filter("start = 0")
    assert_rows_equal(
        first_segments.select("doc_id"),
        [(doc_id,) for doc_id in texts_by_id(EDGE_CASE_ROWS)],
    )


@pytest.mark.parametrize("stage", STAGES)
def test_handles_empty_input(spark, data_dir, stage):
    assert STAGES[stage](spark, create_documents_df(spark, []), data_dir).isEmpty()
