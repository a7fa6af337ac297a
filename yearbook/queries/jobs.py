"""End-to-end jobs that publish the star schema from the feed, the raw layer or the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators.countries import CLASSIFICATIONS, with_source_keys
from yearbook.plans.backfill import backfill
from yearbook.plans.daily import run_day
from yearbook.plans.load import merge_countries
from yearbook.plans.transform import transform, transform_archive
from yearbook.queries.sandbox import (
    RUN_DATE,
    open_archive,
    open_lake,
    read_published_facts,
)
from yearbook.schemas import DIM_COUNTRY, FACT
from yearbook.sources.feed import ReplayFeed
from yearbook.sources.tables import read_responses


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline (extract, land, transform) and return the resulting facts.

    Logged responses are replayed in place of the live feed. The steps match the ``daily`` command,
    so this serves as a dry run before anything is committed to a real lake.
    """
    lake = open_lake(spark, data_dir, raw=True, star=True)
    run_day(
        lake, ReplayFeed(read_responses(spark, data_dir)), run_date, retry_seconds=0
    )
    return read_published_facts(lake)


def transform_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Clean, summarise and load the entire raw layer, and return the resulting facts.

    All snapshots are included, so each fact gets the maximum value ever published for it.
    """
    lake = open_lake(spark, data_dir, raw=True, star=True)
    transform(lake, run_date)
    return read_published_facts(lake)


def transform_snapshot_files(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the archive's country summary, with a flag for whether the warehouse load succeeded.

    The processed and analytics layers are written even if the load is rejected, so a single
    overlong code does not block the summary.
    """
    lake = open_lake(spark, data_dir, star=True)
    report = transform_archive(lake, open_archive(spark, data_dir), run_date)
    return lake.analytics.read(run_date).withColumn(
        "star_loaded", F.lit(report.succeeded)
    )


def backfill_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archived snapshots in order, each as of its ingest date, and return the facts.

    Later values overwrite earlier ones. A snapshot that violates a constraint is skipped entirely.
    """
    lake = open_lake(spark, data_dir, star=True)
    backfill(lake, open_archive(spark, data_dir).scan(lake.archive_problems).records)
    return read_published_facts(lake)


def merge_country_codes(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the transform, merge each country's codes into its current one, and return the facts.

    A code change splits a time series and double-counts the country. ``source_key`` holds each
    fact's country code before the merge.
    """
    lake = open_lake(spark, data_dir, raw=True, star=True)
    transform(lake, run_date)
    pre_merge_facts = lake.warehouse.read()[FACT]
    merge_countries(lake.warehouse, lake.raw.read())
    star = lake.warehouse.read()
    facts_with_source_keys = with_source_keys(
        star[FACT], pre_merge_facts, star[DIM_COUNTRY]
    )
    facts = facts_with_source_keys.join(star[DIM_COUNTRY], "country_key")
    return facts.select(*FACT.columns, "country_name", *CLASSIFICATIONS, "source_key")
