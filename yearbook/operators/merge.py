"""Inserts, upserts and surrogate ids for tables that are stored as plain files.

Each merge returns the updated table. Target and source must be unique on the keys, so no join here
has a hot key: deduplicate the source with ``get_max_per_key`` or ``get_latest_per_key`` first.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ID_BUCKETS = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_max_per_key(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Return the maximum value per key, which is null only if all of the key's values are null."""
    return df.groupBy(*keys).agg(F.max(value_column).alias(value_column))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], value_column: str, time_column: str
) -> DataFrame:
    """Return the latest time and its value for each key, breaking ties by the largest value."""
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(time_column, value_column)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*")


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target.

    Spark may push an anti join below the aggregate that produced the source, forcing it to be
    recomputed for each use. An outer join stays above the aggregate and reuses its shuffle.
    """
    existing_keys = target.select(*keys, F.lit(True).alias("_known"))
    return (
        source.join(existing_keys, list(keys), "left")
        .filter(F.isnull("_known"))
        .drop("_known")
    )


def insert_if_absent(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows with new keys, leaving existing rows unchanged."""
    return union_all([target, find_new_rows(target, source, keys)])


def update_matched(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matched target rows with the source's values, including nulls. No rows are inserted."""
    return _join_and_overwrite(target, source, keys, "left")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``update_matched``, but also insert new keys, with nulls in target-only columns."""
    return _join_and_overwrite(target, source, keys, "full")


def _join_and_overwrite(
    target: DataFrame, source: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    update_columns = [name for name in source.columns if name not in keys]
    joined = target.join(
        source.select(*keys, F.struct(*update_columns).alias("_new")), list(keys), how
    )
    source_row = F.col("_new")
    updates = {
        name: F.when(source_row.isNull(), F.col(name)).otherwise(source_row[name])
        for name in update_columns
    }
    return joined.withColumns(updates).select(*target.columns)


def assign_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    last_id: int,
    lanes: int = ID_BUCKETS,
) -> DataFrame:
    """Assign a unique id above ``last_id`` to each row that has none, without a global sort.

    Keys are hashed evenly into ``lanes`` buckets, and bucket ``k`` assigns ids in key order with
    offset ``k`` and stride ``lanes``. Ids have gaps but depend only on the set of keys, so a retried
    task generates the same ids regardless of input partitioning.
    """
    return _with_ids(
        _with_bucket(df, keys, lanes), _bucket_window(keys), id_column, last_id, lanes
    )


def upsert_with_ids(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    id_column: str,
    last_id: int,
) -> DataFrame:
    """Upsert rows, preserving existing ids and generating new ones as in ``assign_ids``.

    Both sides are read once and sorted together by bucket and key. The same sort places each source
    row directly after its matching target row and orders the unmatched rows for id assignment.
    """
    combined = union_all([target, source.withColumn("_new", F.lit(True))]).fillna(
        False, "_new"
    )
    key = F.struct(*keys)
    window = _bucket_window([*keys, "_new"])
    has_update = F.lead("_new").over(window) & (F.lead(key).over(window) == key)
    updates = {
        name: F.when(has_update, F.lead(name).over(window)).otherwise(F.col(name))
        for name in source.columns
        if name not in keys
    }
    is_matched_source = F.col("_new") & F.lag(key).over(window).eqNullSafe(key)
    merged = _with_bucket(combined, keys, ID_BUCKETS).withColumns(
        {**updates, "_used": is_matched_source}
    )
    return _with_ids(
        merged.filter("NOT _used"), window, id_column, last_id, ID_BUCKETS
    )[target.columns]


def _with_bucket(df: DataFrame, keys: Sequence[str], lanes: int) -> DataFrame:
    return df.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(lanes)))


def _bucket_window(order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("_lane").orderBy(*order_by)


def _with_ids(
    df: DataFrame, window: WindowSpec, id_column: str, last_id: int, lanes: int
) -> DataFrame:
    existing_id = F.col(id_column) if id_column in df.columns else F.lit(None)
    position = (
        F.count_if(existing_id.isNull()).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        - 1
    )
    new_id = position * lanes + F.col("_lane") + (last_id + 1)
    return df.withColumn(id_column, F.coalesce(existing_id, new_id)).drop("_lane")
