"""Queries that clean and aggregate raw records into the data lake layers."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators import cleaning, profiling, summaries
from yearbook.plans import derived, transform
from yearbook.queries.sandbox import RUN_DATE, open_lake, reporting_rejection
from yearbook.schemas import RAW_OBSERVATIONS
from yearbook.sources import jdbc
from yearbook.sources.staging import JdbcStaging
from yearbook.sources.tables import read_table

log = logging.getLogger(__name__)


def clean_observations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write and return the run's processed partition.

    Each raw record with a value becomes one flattened, typed row. Nothing is trimmed or
    deduplicated, and rows with an unparseable year are kept.
    """
    lake = open_lake(spark, data_dir)
    transform.write_processed(
        lake, run_date, read_table(spark, data_dir, RAW_OBSERVATIONS)
    )
    return lake.processed.read(run_date)


def country_average(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the run's analytics partition and return it sorted by average, descending.

    The partition holds the average value per country name and code.
    """
    lake = open_lake(spark, data_dir)
    cleaned = cleaning.clean(read_table(spark, data_dir, RAW_OBSERVATIONS))
    transform.write_summary(lake, run_date, cleaned)
    return summaries.sort_by_average_desc(lake.analytics.read(run_date))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries ranked by average value, breaking ties deterministically."""
    cleaned = cleaning.clean(read_table(spark, data_dir, RAW_OBSERVATIONS))
    return summaries.get_top_averages(summaries.compute_country_averages(cleaned))


def country_average_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the country summary as of each past run, with one partition per run.

    Use this to restore the analytics layer or to rebuild it after a fix to the cleaning rules.
    """
    records = read_table(spark, data_dir, RAW_OBSERVATIONS)
    return derived.rebuild_analytics(open_lake(spark, data_dir), records)


def country_indicator_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average per indicator and country code, using the latest value for each year.

    By contrast, ``country_average`` mixes indicators and weights each year by how often it was
    republished.
    """
    records = read_table(spark, data_dir, RAW_OBSERVATIONS)
    return summaries.compute_latest_averages(cleaning.clean(records, "ingest_date"))


def processed_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and value ranges per year and ingest date from the year-partitioned layer.

    This layout enables partition pruning for queries on a range of years.
    """
    records = read_table(spark, data_dir, RAW_OBSERVATIONS)
    return profiling.profile_years(
        derived.rebuild_year_layer(open_lake(spark, data_dir), records)
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records excluded from the fact table, each with its first rejection reason.

    The full records are also quarantined so that they can be reported to the publisher.
    """
    records = read_table(spark, data_dir, RAW_OBSERVATIONS)
    return derived.quarantine_rejected(open_lake(spark, data_dir), records).select(
        "ingest_date",
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        "date",
        "value",
        "reason",
    )


def stage_cleaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace any previously staged batch with the cleaned rows and return the staging table.

    Staging uses the JDBC table configured by ``spark.yearbook.jdbc.*``, falling back to Parquet.
    It is left empty if any string exceeds its column's length limit.
    """
    jdbc_options = jdbc.options_from_settings(spark)
    if jdbc_options:
        staging = JdbcStaging(spark, jdbc_options)
    else:
        log.warning(
            "%surl names no database, so staging is Parquet", jdbc.SETTINGS_PREFIX
        )
        staging = open_lake(spark, data_dir, staging=True).staging
    with reporting_rejection():
        staging.replace(cleaning.clean(read_table(spark, data_dir, RAW_OBSERVATIONS)))
    return staging.read()
