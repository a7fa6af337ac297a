from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    assert_tables_equal,
    collect_rows,
    run_sql,
)
from yearbook.llm import queries, queries_sql
from yearbook.llm.exact_dedup import Deduplicator, find_duplicate_groups
from yearbook.streaming.control import await_all


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(set)
    for doc_id, text in rows:
        if doc_id is not None:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].add(doc_id)
    return [
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    ]


def ingest_batch(deduplicator: Deduplicator, input_dir, batch_name: str, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, rows), input_dir / f"{batch_name}.parquet"
    )
    query = deduplicator.start(str(input_dir))
    await_all(query)
    return query


def test_query_matches_sql(spark, sample_data):
    expected = run_sql(sample_data, queries_sql.DUPLICATE_GROUPS)
    assert_tables_equal(queries.exact_copies(spark, sample_data), expected)


def test_handles_edge_case_rows(spark):
    assert_rows_equal(
        find_duplicate_groups(create_edge_case_documents(spark)),
        brute_force(EDGE_CASE_ROWS),
    )


def test_handles_empty_input(spark):
    assert find_duplicate_groups(create_documents_df(spark, [])).isEmpty()


def test_state_persists_across_restarts_and_replays(spark, folder, tmp_path):
    first_batch = [(10, "a b"), (11, "a \t b"), (12, "a b "), (13, "a b")]
    second_batch = [(3, "a\nb"), (20, "a b\r\n"), (21, "new")]
    deduplicator = Deduplicator(folder / "home")
    input_dir = tmp_path / "inbox"
    ingest_batch(deduplicator, input_dir, "first [a] 100%", first_batch)
    query = ingest_batch(deduplicator, input_dir, "second", second_batch)
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    assert query._jsq.explainInternal(False).count("FileScan") == 1

    # Simulate a crash just before the batch is committed to the checkpoint.
    for commit_file in (tmp_path / "home/checkpoint/commits").glob("*1*"):
        commit_file.unlink()
    await_all(deduplicator.start(str(input_dir)))

    assert_rows_equal(deduplicator.groups(), brute_force(first_batch + second_batch))
    representative_ids = dict(
        collect_rows(deduplicator.ledger().select("doc_id", "witness_id"))
    )
    assert representative_ids == {10: 10, 11: 10, 3: 10, 12: 12, 20: 12, 13: 13, 21: 21}


@pytest.mark.parametrize("max_named_files", [1000, 1])
def test_finds_sparse_duplicates_across_many_files(
    spark, folder, tmp_path, max_named_files
):
    rows = [(doc_id, f"text {doc_id % 38}") for doc_id in range(41)]
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for row in rows[:39]:
        pq.write_table(
            create_arrow_table(DOCUMENTS_SCHEMA, [row]), input_dir / f"{row[0]}.parquet"
        )
    deduplicator = Deduplicator(folder / "home", max_named_files=max_named_files)
    ingest_batch(deduplicator, input_dir, "first", rows[39:40])
    ingest_batch(deduplicator, input_dir, "second", rows[40:])
    assert_rows_equal(deduplicator.groups(), brute_force(rows))


def test_stream_fails_when_representative_document_is_missing(spark, folder, tmp_path):
    deduplicator = Deduplicator(folder / "home")
    input_dir = tmp_path / "inbox"
    ingest_batch(deduplicator, input_dir, "first", [(1, "a"), (2, "b")])
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, [(1, "a")]), input_dir / "first.parquet"
    )
    with pytest.raises(StreamingQueryException, match="gone from .*first.parquet"):
        ingest_batch(deduplicator, input_dir, "second", [(3, "b")])


def test_resolves_hash_collisions_by_comparing_bytes(spark, folder, tmp_path):
    first_batch = [(1, "aa"), (2, "bb"), (3, "aa")]
    second_batch = [(4, "bb"), (5, "cc"), (6, "aa")]
    deduplicator = Deduplicator(folder / "home", digest=F.length)
    ingest_batch(deduplicator, tmp_path / "inbox", "first", first_batch)
    ingest_batch(deduplicator, tmp_path / "inbox", "second", second_batch)
    expected = [row[:-1] for row in brute_force(first_batch + second_batch)]
    assert_rows_equal(deduplicator.groups().drop("digest"), expected)
