"""Tests for mapping merged facts back to their original country keys."""

from tests.support import assert_rows_equal, create_df
from yearbook.operators.countries import with_source_keys

FACTS_SCHEMA = "measurement_id bigint, country_key string"


def test_source_key_is_original_key_for_remapped_and_unchanged_facts(spark):
    original_df = create_df(
        spark, FACTS_SCHEMA, [(1, "OLD"), (2, "OLD"), (3, "NEW"), (4, "ZZ"), (5, "")]
    )
    merged_df = create_df(
        spark, FACTS_SCHEMA, [(1, "NEW"), (3, "NEW"), (4, "ZZ"), (5, "ZZ")]
    )
    countries_df = create_df(spark, "country_key string", [("NEW",), ("ZZ",)])
    expected = [(1, "NEW", "OLD"), (3, "NEW", "NEW"), (4, "ZZ", "ZZ"), (5, "ZZ", "")]
    assert_rows_equal(with_source_keys(merged_df, original_df, countries_df), expected)
