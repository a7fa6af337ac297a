"""Read-only quality checks and profiling for the raw layer, archive, staging and star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import (
    cleaning,
    constraints,
    profiling,
    reconciliation,
    snapshots,
    star,
)
from yearbook.schemas import OBSERVATION_KEY, FACT, RAW_OBSERVATIONS, STAGING
from yearbook.sources.tables import read_files, read_star, read_table


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate fact keys in staging, with the range of their values.

    A load silently keeps the maximum, which is only safe when the duplicates have the same value.
    """
    key_cols = ("country_iso3", "year", "indicator_id")
    return constraints.find_duplicate_keys(
        read_table(spark, data_dir, STAGING), key_cols, "gdp_usd"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required staging column, per indicator."""
    staged = read_table(spark, data_dir, STAGING)
    return constraints.count_nulls(
        staged, ("country_name", *OBSERVATION_KEY), by=["indicator_id"]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged foreign keys with no matching dimension row, with a row count for each.

    A full load would insert them all, so run this first to catch mistyped codes.
    """
    staged = star.with_star_keys(read_table(spark, data_dir, STAGING))
    return constraints.find_missing_dimension_keys(
        staged, read_star(spark, data_dir, FACT.parents)
    )


def check_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived names, codes and ids that exceed staging's length limits, by source file."""
    return constraints.find_overlong_values(
        _read_cleaned_archive(spark, data_dir), STAGING, by=["path"]
    )


def check_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violating rows per constraint, to validate a star schema before adopting it."""
    return constraints.count_star_violations(read_star(spark, data_dir))


def validate_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archived daily batch and count the violations that would fail its load."""
    dated_rows = cleaning.drop_null_keys(
        _read_cleaned_archive(spark, data_dir), "ingest_date"
    )
    return constraints.validate_batches(dated_rows, "ingest_date")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows, cleaned rows, summary rows and fact keys, per ingest date and overall."""
    return profiling.count_rows_by_stage(_read_observations(spark, data_dir))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's missed days, lag behind the latest ingest date, and latest year."""
    return profiling.compute_freshness(_read_observations(spark, data_dir))


def load_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a load of the staged batch.

    Returns counts of inserted, changed, unchanged and untouched facts per indicator.
    """
    facts = read_table(spark, data_dir, FACT)
    return reconciliation.preview_load(facts, read_table(spark, data_dir, STAGING))


def reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile facts against the raw layer and return missing, unsourced or mismatched rows."""
    cleaned = cleaning.clean(read_table(spark, data_dir, RAW_OBSERVATIONS))
    return reconciliation.find_differences(read_table(spark, data_dir, FACT), cleaned)


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative counts of distinct observations.

    The difference between row and distinct counts shows how much of each snapshot is duplicated.
    """
    return profiling.estimate_distinct_observations(
        read_table(spark, data_dir, RAW_OBSERVATIONS)
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's value range and approximate 5th, 50th and 95th percentiles."""
    return profiling.estimate_value_quantiles(_read_observations(spark, data_dir))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.parse_observations(
        read_table(spark, data_dir, RAW_OBSERVATIONS), "ingest_date"
    )


def _read_cleaned_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = snapshots.parse_files(read_files(spark, data_dir))
    return cleaning.clean(snapshots.extract_records(parsed), "path", "ingest_date")
