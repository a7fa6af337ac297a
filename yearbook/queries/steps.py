"""Intermediate results of the daily run, for tracing a bad value to the step that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import pages, star
from yearbook.plans import derived
from yearbook.queries.sandbox import open_lake
from yearbook.schemas import FACT, RAW_OBSERVATIONS, STAGING
from yearbook.sources.tables import read_responses, read_star, read_table


def inspected_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged API page's pagination metadata and record count, or its error type."""
    return pages.inspect_pages(read_responses(spark, data_dir))


def landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw records as date-partitioned JSON and read them back as the transform would."""
    return open_lake(spark, data_dir, raw=True).raw.read()


def year_range(
    spark: SparkSession, data_dir: str, first_year: int = 1990, last_year: int = 1999
) -> DataFrame:
    """Return cleaned rows for a range of years from the by-year layer, using partition pruning."""
    lake = open_lake(spark, data_dir)
    derived.rebuild_year_layer(lake, read_table(spark, data_dir, RAW_OBSERVATIONS))
    return lake.by_year.read_years(first_year, last_year)


def incoming_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name a load would assign to each staged country code."""
    return star.get_max_country_names(read_table(spark, data_dir, STAGING))


def incoming_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value a load would assign to each staged fact key."""
    return star.get_max_values(read_table(spark, data_dir, STAGING))


def incoming_known_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming values whose country, year and indicator already exist in the dimensions."""
    dimensions = read_star(spark, data_dir, FACT.parents)
    return star.filter_known_keys(incoming_figures(spark, data_dir), dimensions)
