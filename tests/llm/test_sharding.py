from __future__ import annotations

import zlib
from collections import Counter
from datetime import date
from itertools import pairwise, product

import pytest

from tests.llm.corpora import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.llm import queries
from yearbook.llm.ordering import quantile_edges
from yearbook.llm.sharding import (
    assign_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)

METADATA_SCHEMA = "doc_id long, lang string, size double, day date"


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], num_shards: int
) -> None:
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


@pytest.mark.parametrize(
    ("axes", "bits"), [("a", 3), ("ab", 4), ("abc", 3), ("abcd", 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes, bits):
    grid = list(product(range(1 << bits), repeat=len(axes)))
    schema = ", ".join(f"{name} int" for name in ("cell", *axes))
    cells_df = create_df(
        spark, schema, [(cell_id, *point) for cell_id, point in enumerate(grid)]
    )
    curve = sorted(
        collect_rows(
            with_hilbert_index(cells_df, list(axes), bits).select("curve_index", "cell")
        )
    )
    assert [index for index, _ in curve] == list(range(len(grid)))
    for (_, cell), (_, next_cell) in pairwise(curve):
        assert (
            sum(abs(a - b) for a, b in zip(grid[cell], grid[next_cell], strict=True))
            == 1
        )


def test_quantile_edges_respect_weights(spark):
    weighted_df = create_df(
        spark, "value string, weight long", [("c", 1), ("a", 1), ("b", 5), ("d", 1)]
    )
    assert quantile_edges(weighted_df, 4) == ["b", "c", "c"]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    docs_df = spark.range(4096).selectExpr(
        "id doc_id", "exp(id % 64) size", "id DIV 64 day"
    )
    path = str(tmp_path / "shards")
    write_shards(
        docs_df, assign_shards(docs_df, ["size", "day"], 16), path, rows_per_file=100
    )
    written_df = spark.read.parquet(path)
    assert_rows_equal(written_df.select(docs_df.columns), collect_rows(docs_df))
    assert len(written_df.inputFiles()) == 16 * 3
    bounds_df = shard_bounds(written_df, ["size", "day"])
    assert bounds_df.filter("exp(20) BETWEEN size.least AND size.greatest").count() == 4
    assert bounds_df.filter("40 BETWEEN day.least AND day.greatest").count() == 4


def test_handles_nulls_ties_and_duplicate_rows(spark):
    rows = [(doc_id, "en", 1.0, None) for doc_id in range(30)]
    rows += [(3, "en", 1.0, None), (None, "de", 2.0, None), (40, None, None, None)]
    rows += [(41, "", float("nan"), date(2020, 1, 1)), (42, "x" * 10_000, -1.0, None)]
    docs_df = with_conflicting_columns(create_df(spark, METADATA_SCHEMA, rows))
    result = sorted(collect_rows(assign_shards(docs_df, ["lang", "size", "day"], 7)))
    assert [row[0] for row in result] == [*range(30), 40, 41, 42]
    assignments = [row[2:] for row in result]
    assert_balanced_and_contiguous(assignments, 7)
    assert assignments[:30] == sorted(assignments[:30]) and assignments[30] == (0, 0)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_documents_than_shards(spark, count):
    docs_df = create_df(
        spark, METADATA_SCHEMA, [(doc_id, None, 1.0, None) for doc_id in range(count)]
    )
    assignments = collect_rows(
        assign_shards(docs_df, ["lang", "size"], 40).select("shard", "slot")
    )
    assert len(assignments) == count
    assert_balanced_and_contiguous(assignments, 40)


def test_query_assigns_every_document_to_a_shard(spark, sample_data):
    result_df = queries.hilbert_shards(spark, sample_data)
    texts = [(doc_id, text.encode()) for doc_id, text in read_sample_rows(sample_data)]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_rows_equal(result_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(collect_rows(result_df.select("shard", "slot")), 40)
