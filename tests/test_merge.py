from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.operators import merge

TARGET_SCHEMA = "key string, value int, note string"
SOURCE_SCHEMA = "key string, value int"


def test_upsert_overwrites_only_source_columns_even_with_null(spark):
    target = create_df(
        spark,
        TARGET_SCHEMA,
        [("kept", 1, "a"), ("lowered", 2, "b"), ("nulled", 3, "c")],
    )
    source = create_df(
        spark, SOURCE_SCHEMA, [("lowered", 0), ("nulled", None), ("new", 4)]
    )
    assert_rows_equal(
        merge.upsert(target, source, ["key"]),
        [
            ("kept", 1, "a"),
            ("lowered", 0, "b"),
            ("nulled", None, "c"),
            ("new", 4, None),
        ],
    )


def test_insert_if_absent_preserves_existing_rows(spark):
    target = create_df(spark, TARGET_SCHEMA, [("old", None, "a")])
    source = create_df(spark, SOURCE_SCHEMA, [("old", 1), ("Old", 2)])
    merged = merge.insert_if_absent(target, source, ["key"])
    assert_rows_equal(merged, [("old", None, "a"), ("Old", 2, None)])


def test_latest_per_key_breaks_ties_by_largest_value(spark):
    rows = [("a", 9, 1), ("a", 2, 2), ("a", 3, 2), ("a", None, 2)]
    df = create_df(spark, f"{SOURCE_SCHEMA}, day int", rows)
    assert_rows_equal(
        merge.get_latest_per_key(df, ["key"], "value", "day"), [("a", 2, 3)]
    )


def test_ids_are_unique_nearly_dense_and_independent_of_partitioning(spark):
    keys = spark.range(20_000).select(F.col("id").alias("key"))
    ids, repartitioned_ids = (
        dict(collect_rows(merge.assign_ids(df, ["key"], "id", last_id=2**40, lanes=16)))
        for df in (keys, keys.orderBy(F.desc("key")).repartition(3))
    )
    assert ids == repartitioned_ids
    assert len(set(ids.values())) == 20_000
    assert 2**40 < min(ids.values()) <= max(ids.values()) < 2**40 + 24_000


keyed_values = st.dictionaries(
    st.text("aA ", max_size=2), st.none() | st.integers(-2, 2)
)


@settings(max_examples=8, deadline=None, database=None)
@given(stored=keyed_values, incoming=keyed_values)
def test_upsert_with_ids_matches_dict_merge(spark, stored, incoming):
    existing_ids = {key: row_id for row_id, key in enumerate(stored, 1)}
    rows = [(key, value, existing_ids[key]) for key, value in stored.items()]
    target = create_df(spark, f"{SOURCE_SCHEMA}, id bigint", rows)
    source = create_df(spark, SOURCE_SCHEMA, incoming.items())
    merged = collect_rows(
        merge.upsert_with_ids(target, source, ["key"], "id", last_id=100)
    )

    assert {key: value for key, value, _ in merged} == stored | incoming
    assert (
        len({row_id for *_, row_id in merged}) == len(merged) == len(stored | incoming)
    )
    assert {key: row_id for key, _, row_id in merged if row_id <= 100} == existing_ids
