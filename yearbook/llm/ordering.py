"""Compute global running totals and exact quantiles without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.runtime import checkpoint_result


def with_cumulative_weight(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add ``before``, the sum of ``weight`` over preceding rows, and also return the total weight.

    The ``order_by`` columns must form a unique key so that ties cannot skew a range partition.
    Each partition is summed independently, and only one sum per partition is collected.
    """
    partitioned = checkpoint_result(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    sums = dict(partitioned.groupBy("range").agg(F.sum("weight")).collect())
    ordered_sums = (
        sums.get(partition_id, 0) for partition_id in range(max(sums, default=0) + 1)
    )
    offsets = list(accumulate(ordered_sums, initial=0))
    offset = F.from_json(F.lit(str(offsets)), "array<long>")[F.col("range")]
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = offset + F.sum("weight").over(window) - F.col("weight")
    return partitioned.withColumn("before", preceding_weight).drop("range"), offsets[-1]


def with_weighted_buckets(
    df: DataFrame, order_by: Sequence[str], num_buckets: int
) -> DataFrame:
    """Add ``before`` and ``part``, the equal-weight bucket containing the row's weight midpoint."""
    cumulative, total_weight = with_cumulative_weight(df, order_by)
    bucket = F.expr(
        f"CAST(2 * before + weight AS DECIMAL(20)) * {num_buckets} DIV {2 * max(total_weight, 1)}"
    )
    return cumulative.withColumn(
        "part", F.least(bucket, F.lit(num_buckets - 1)).cast("int")
    )


def quantile_edges(df: DataFrame, num_buckets: int) -> list:
    """Return the minimum ``value`` in or after each equal-weight bucket except the first.

    A value's bucket is the number of edges less than or equal to it. Values must be distinct.
    """
    bucketed = with_weighted_buckets(df, ["value"], num_buckets)
    edges = []
    for bucket, min_value in sorted(
        bucketed.groupBy("part").agg(F.min("value")).collect()
    ):
        edges += [min_value] * (bucket - len(edges))
    return edges
