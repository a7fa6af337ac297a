"""Helpers that mitigate data skew by spreading hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.runtime import broadcast_if_small

SALT_BUCKETS = 256
FACTS_PER_TILE = 20_000


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare a per-key aggregate for a join on that key in which the other side may be skewed.

    Spark splits a skewed partition only if both sides are shuffled for the join itself. Without
    the hint, it would not shuffle an aggregate that is already partitioned by the join key.
    """
    return aggregated.hint("rebalance")


def with_group_minimum(
    df: DataFrame, group_cols: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's minimum ``value_col`` as ``output_col``, using salting to avoid skew.

    Rows are salted by a hash of their value. The group minimum is computed from the per-salt minima
    and joined back on group and salt, so even a hot key is spread across many tasks. This reads
    ``df`` twice, so materialize it first if it is expensive to compute.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(value_col), F.lit(SALT_BUCKETS)))
    salt_minima = salted.groupBy(*group_cols, "_salt").agg(
        F.min(value_col).alias(output_col)
    )
    group_minima = salt_minima.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(*group_cols))
    )
    return salted.join(group_minima, [*group_cols, "_salt"]).drop("_salt")


def with_tiles(df: DataFrame, facts: DataFrame, facts_per_tile: int) -> DataFrame:
    """Bucket each indicator's series into tiles small enough for matrix operations in one task.

    ``tiles`` is the bucket count, based on the indicator's row count in ``facts``. ``tile`` is the
    country's hash bucket, so a series is never split. The lookup table holds only the few
    indicators that need more than one tile.
    """
    tile_count = F.ceil(F.count("*") / facts_per_tile).cast("int").alias("tiles")
    large_indicators = (
        facts.groupBy("indicator_key").agg(tile_count).filter(F.col("tiles") > 1)
    )
    joined = df.join(
        broadcast_if_small(large_indicators), "indicator_key", "left"
    ).fillna({"tiles": 1})
    return joined.withColumn(
        "tile", F.pmod(F.xxhash64("country_key"), "tiles").cast("int")
    )
