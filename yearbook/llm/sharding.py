"""Shards along a Hilbert curve, so that a filter on any of several columns can skip files.

Each dimension is quantised to cells that hold equally many documents. Documents are ordered by
the curve index of their cell, and that order is cut into runs. A run covers a compact region, so
its minimum and maximum are narrow in every dimension. Everything here is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from yearbook.llm.corpus import deduplicate_by_id, stored
from yearbook.llm.ordering import quantile_edges, with_cumulative_weight
from yearbook.runtime import run_concurrently


def assign_shards(
    docs: DataFrame, dimensions: Sequence[str], shards: int, bits: int = 8
) -> DataFrame:
    """Give each ``doc_id`` its ``curve_index``, its ``shard`` and its ``slot`` there, from 0.

    ``dimensions`` are columns of any orderable atomic type, each quantised to ``bits`` bits. The
    shards' row counts are at most one apart, however skewed the dimensions are.

    A null lies in its dimension's first cell, and ties are ordered by id. Rows without an id are
    left out, and rows that share one count once. With fewer documents than shards, some stay empty.
    """
    if not 0 < len(dimensions) * bits < 64 or shards < 1:
        raise ValueError(
            "the curve index needs 1 to 63 bits, and there must be a shard"
        )
    axes = [f"x{number}" for number in range(len(dimensions))]
    points = deduplicate_by_id(docs).select("doc_id", *dimensions).toDF("doc_id", *axes)
    cells = _quantise(stored(points, "shard-points"), axes, bits)
    curve = with_hilbert_index(cells, axes, bits).withColumn("weight", F.lit(1))
    ranked, total = with_cumulative_weight(curve, ["curve_index", "doc_id"])
    shard = F.expr(f"before * {shards} DIV {max(total, 1)}")
    slot = F.expr(f"before - (shard * {total} + {shards - 1}) DIV {shards}").alias(
        "slot"
    )
    cut = ranked.withColumn("shard", shard)
    return cut.select("doc_id", "curve_index", F.col("shard").cast("int"), slot)


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the documents to a new folder as ``shard=N``, in slot order and with their ``slot``.

    Each file is a run of slots, so a shard of any size is written by many tasks, and Parquet's
    statistics let readers skip files. Columns named ``shard`` or ``slot`` are replaced.
    """
    places = assignment.select("doc_id", "shard", "slot")
    placed = deduplicate_by_id(docs).drop("shard", "slot").join(places, "doc_id")
    files = placed.repartition("shard", F.expr(f"slot DIV {rows_per_file}"))
    writer = files.sortWithinPartitions("shard", "slot").write.partitionBy("shard")
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """The ``least`` and ``greatest`` value of each dimension per ``shard``, to choose shards by."""
    bounds = (
        F.struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in dimensions
    )
    return sharded.groupBy("shard").agg(*bounds)


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace the integer coordinates ``axes`` by their place on the curve, ``curve_index``.

    This is the transform of Skilling, "Programming the Hilbert curve" (2004). Each step is a
    projection of its own, because nested expressions would double in size with every step.
    """
    lead = axes[0]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            differing = f"({lead} ^ {axis}) & {below}"
            turned = {axis: F.expr(f"{axis} ^ IF({is_set}, 0, {differing})")}
            turned[lead] = F.expr(f"{lead} ^ IF({is_set}, {below}, {differing})")
            cells = cells.withColumns(turned)
    interleaved = " | ".join(
        f"shiftleft(BIGINT(getbit({axis}, {bit})), {bit * len(axes) + place})"
        for bit in range(bits)
        for place, axis in enumerate(reversed(axes))
    )
    curve = cells.withColumn("curve_index", F.expr(interleaved)).drop(*axes)
    for shift in (1, 2, 4, 8, 16, 32):
        decoded = F.expr(f"curve_index ^ shiftright(curve_index, {shift})")
        curve = curve.withColumn("curve_index", decoded)
    return curve


def _quantise(points: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Replace each value by the number of its cell."""
    searches = (partial(_bucket_edges, points, axis, 1 << bits) for axis in axes)
    for axis, edges in zip(
        axes, run_concurrently(points.sparkSession, *searches), strict=True
    ):
        table = F.lit(edges).cast(ArrayType(points.schema[axis].dataType))
        points = points.withColumn(axis, _bucket_index(F.col(axis), table, bits))
    return points


def _bucket_index(value: Column, edges: Column, bits: int) -> Column:
    """How many of the sorted edges do not exceed the value, by binary search."""

    def advance(cell: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(edges, cell + step) <= value, cell + step
        ).otherwise(cell)

    return F.aggregate(
        F.lit([1 << bit for bit in reversed(range(bits))]), F.lit(0), advance
    )


def _bucket_edges(points: DataFrame, axis: str, cells: int) -> list:
    filled = points.select(F.col(axis).alias("value")).filter(
        F.col("value").isNotNull()
    )
    return quantile_edges(
        filled.groupBy("value").agg(F.count("*").alias("weight")), cells
    )
