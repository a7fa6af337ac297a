"""Build dimensions and facts from batches of observations and merge them into the star schema."""

from __future__ import annotations

from datetime import datetime, time
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.dates import at_time_of_day, timestamp_ntz_literal, decade, era
from yearbook.operators import merge
from yearbook.operators.cleaning import drop_null_keys
from yearbook.runtime import checkpoint_result
from yearbook.schemas import (
    OBSERVATION_KEY,
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_TIME,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    Star,
)

# Dimension attributes joined to the facts for reporting.
ATTRIBUTES = (
    "country_name",
    "region",
    "income_level",
    "indicator_name",
    "decade",
    "era",
)


def with_star_keys(df: DataFrame) -> DataFrame:
    """Rename and cast the observation key columns to match the star schema."""
    renamed = df.withColumnsRenamed(dict(zip(OBSERVATION_KEY, FACT_KEY, strict=True)))
    return renamed.withColumn("time_key", F.col("time_key").cast("bigint"))


def _with_non_null_star_keys(df: DataFrame, *keys: str) -> DataFrame:
    return drop_null_keys(with_star_keys(df), *keys)


def _get_distinct_names(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct pairs of country code and name.

    Spark uses a sort-based aggregate for the maximum of a string, so deduplicating first is faster.
    The optimizer would remove a plain ``distinct`` as redundant, but keeps a count used in a filter.
    """
    pairs = (
        _with_non_null_star_keys(df, "country_key")
        .groupBy("country_key", "country_name", *group_cols)
        .count()
    )
    return pairs.filter(F.col("count") > 0)


def get_max_country_names(df: DataFrame) -> DataFrame:
    """Return the lexicographically greatest name per country code, or null if it has none."""
    return merge.get_max_per_key(
        _get_distinct_names(df), ["country_key"], "country_name"
    )


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Build one time dimension row per distinct year. Gaps between years are not filled."""
    year = F.col("time_key").cast("int")
    years = _with_non_null_star_keys(df, "time_key").select("time_key").distinct()
    return years.withColumns({"year": year, "decade": decade(year), "era": era(year)})


def build_indicator_dimension(df: DataFrame) -> DataFrame:
    """Build one indicator dimension row per distinct id, using the id as its name."""
    ids = (
        _with_non_null_star_keys(df, "indicator_key").select("indicator_key").distinct()
    )
    return ids.withColumn("indicator_name", F.col("indicator_key"))


def get_max_values(df: DataFrame) -> DataFrame:
    """Return the maximum value per fact key, dropping rows with null keys."""
    return merge.get_max_per_key(
        _with_non_null_star_keys(df, *FACT_KEY), FACT_KEY, "gdp_usd"
    )


def get_latest_values(df: DataFrame) -> DataFrame:
    """Return the latest ``ingest_date`` per non-null fact key and the maximum value on that date."""
    return merge.get_latest_per_key(
        _with_non_null_star_keys(df, *FACT_KEY), FACT_KEY, "gdp_usd", "ingest_date"
    )


def to_incoming_facts(df: DataFrame, load_time: Column) -> DataFrame:
    """Select the fact key and value, and add ``load_time`` as ``loaded_at``."""
    return df.select(*FACT_KEY, "gdp_usd", load_time.alias("loaded_at"))


def build_batch_dimensions(df: DataFrame) -> Star:
    """Build the dimension rows for one batch. A null key excludes a row from that dimension only.

    Grouping sets find the distinct members of all three dimensions in a single pass.
    """
    grouping_sets = [("country_iso3", "country_name"), ("year",), ("indicator_id",)]
    members = checkpoint_result(
        df.groupingSets(grouping_sets, *chain(*grouping_sets)).count().drop("count")
    )
    country_names = _with_non_null_star_keys(members, "country_key")
    return {
        DIM_COUNTRY: merge.get_max_per_key(
            country_names, ["country_key"], "country_name"
        ),
        DIM_TIME: build_time_dimension(members),
        DIM_INDICATOR: build_indicator_dimension(members),
    }


def build_batch_star(df: DataFrame, load_time: datetime) -> Star:
    """Build the incoming dimension and fact rows for one batch."""
    return {
        **build_batch_dimensions(df),
        FACT: to_incoming_facts(get_max_values(df), timestamp_ntz_literal(load_time)),
    }


def build_multi_day_star(df: DataFrame, time_of_day: time) -> Star:
    """Build incoming rows for several daily batches, as if loaded in date order at ``time_of_day``.

    A later load overwrites an earlier one, so only each key's latest ingest date matters, and any
    number of days can be merged in a single pass over the stored facts.
    """
    countries = _get_distinct_names(df, "ingest_date")
    latest_names = merge.get_latest_per_key(
        countries, ["country_key"], "country_name", "ingest_date"
    )
    return {
        **build_batch_dimensions(df),
        DIM_COUNTRY: latest_names.drop("ingest_date"),
        FACT: to_incoming_facts(
            get_latest_values(df), at_time_of_day(F.col("ingest_date"), time_of_day)
        ),
    }


def merge_dimensions(stored: Star, incoming: Star) -> Star:
    """Upsert the country dimension and insert only new rows into the other dimensions."""
    merge_strategies = {
        DIM_COUNTRY: merge.upsert,
        DIM_TIME: merge.insert_if_absent,
        DIM_INDICATOR: merge.insert_if_absent,
    }
    return {
        dim: merge_fn(stored[dim], incoming[dim], [dim.key])
        for dim, merge_fn in merge_strategies.items()
    }


def merge_facts(stored: DataFrame, incoming: DataFrame, last_id: int) -> DataFrame:
    """Upsert facts. An incoming value overwrites the stored one, even if it is lower or null."""
    return merge.upsert_with_ids(stored, incoming, FACT_KEY, FACT.key, last_id)


def filter_known_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Keep the facts whose country, year and indicator keys all exist in their dimensions."""
    matched = facts
    for dimension in FACT.parents:
        matched = matched.join(star[dimension], dimension.key, "left_semi")
    return matched.select(*facts.columns)


def drop_retired_rows(star: Star, requests: DataFrame) -> Star:
    """Return the dimensions with the requested rows removed.

    Each request specifies a ``dimension`` and a string ``dim_key``. Keys are compared as strings,
    so ``01975`` does not match the year 1975. Unmatched requests are ignored.
    """
    remaining = {}
    for name, dimension in DIMENSIONS.items():
        retired_keys = (
            requests.filter(F.col("dimension") == name).select("dim_key").distinct()
        )
        join_condition = F.col(dimension.key).cast("string") == F.col("dim_key")
        remaining[dimension] = star[dimension].join(
            retired_keys, join_condition, "left_anti"
        )
    return remaining


def denormalize_facts(star: Star) -> DataFrame:
    """Join each fact to the attributes of its three dimensions.

    There is no broadcast hint: Spark knows each dimension's stored size, and the indicator
    dimension grows with the data.
    """
    facts = star[FACT]
    for dimension in FACT.parents:
        facts = facts.join(star[dimension], dimension.key)
    return facts.select(*FACT.columns, *ATTRIBUTES)
