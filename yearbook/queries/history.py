"""Queries that track value revisions, country renames and code changes across snapshots."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import cleaning, countries, revisions
from yearbook.plans import derived
from yearbook.queries.sandbox import open_lake
from yearbook.schemas import RAW_OBSERVATIONS
from yearbook.sources.tables import read_table

YEAR_END = date(2024, 12, 31)


def observations_as_of(
    spark: SparkSession, data_dir: str, day: date = YEAR_END
) -> DataFrame:
    """Return the feed's point-in-time values as of ``day``, for reproducing a past analysis."""
    return revisions.get_values_as_of(_read_observations(spark, data_dir), day)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per value that a snapshot added, revised or withdrew, with old and new values.

    The feed only provides full snapshots, while most consumers need incremental changes.
    """
    return revisions.changes(_read_observations(spark, data_dir))


def value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the history table: each version of a value with its validity interval."""
    records = read_table(spark, data_dir, RAW_OBSERVATIONS)
    return derived.rebuild_value_history(open_lake(spark, data_dir), records)


def masked_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys whose warehouse value (the historical maximum) differs from the feed's."""
    return revisions.masked(_read_observations(spark, data_dir))


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise per indicator how many values rose or fell since first seen, and by how much."""
    return revisions.summary(_read_observations(spark, data_dir))


def country_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per country code and name, with its date range and a current-name flag."""
    return countries.build_name_history(_read_observations(spark, data_dir))


def country_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one identity key to all country codes that are transitively linked by shared names.

    Grouping by that key keeps a country's history together when its code changes.
    """
    return countries.resolve_identities(_read_observations(spark, data_dir))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_observations(
        read_table(spark, data_dir, RAW_OBSERVATIONS), "ingest_date"
    )
