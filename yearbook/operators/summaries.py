"""Averages of cleaned observations per country."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.operators.cleaning import drop_null_keys
from yearbook.operators.merge import get_latest_per_key
from yearbook.runtime import checkpoint_result
from yearbook.schemas import OBSERVATION_KEY

COUNTRY_COLUMNS = ("country_name", "country_iso3")


def compute_country_averages(
    cleaned: DataFrame, group_cols: Sequence[str] = COUNTRY_COLUMNS
) -> DataFrame:
    """Compute the mean value per country name and code across all snapshots.

    ``year_count`` counts rows, and each year is weighted by how often it appears across snapshots.
    See ``compute_latest_averages`` for a mean in which each year counts once.
    """
    return cleaned.groupBy(*group_cols).agg(
        F.avg("gdp_usd").alias("avg_gdp_usd"), F.count("gdp_usd").alias("year_count")
    )


def sort_by_average_desc(averages: DataFrame) -> DataFrame:
    """Sort by average descending, breaking ties by code and then name for a deterministic order."""
    return averages.orderBy(*_ranking_order())


def get_top_averages(averages: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` averages, ranked as ``place``. The window only processes ``n`` rows."""
    top = sort_by_average_desc(averages).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*_ranking_order())).alias("place"), "*"
    )


def _ranking_order():
    return F.desc("avg_gdp_usd"), F.asc("country_iso3"), F.asc("country_name")


def compute_averages_by_run(observations: DataFrame) -> DataFrame:
    """Return the result of ``compute_country_averages`` as of each ``ingest_date``, in one pass.

    Daily sums are accumulated per country and forward-filled to runs in which the country has no
    rows. Dates with only null values still count as runs, so include those rows in the input.
    """
    daily_totals = checkpoint_result(
        observations.groupBy(*COUNTRY_COLUMNS, "ingest_date").agg(
            F.sum("gdp_usd").alias("total"), F.count("gdp_usd").alias("year_count")
        )
    )
    country_window = Window.partitionBy(*COUNTRY_COLUMNS).orderBy("ingest_date")
    running_totals = daily_totals.filter(F.col("year_count") > 0).withColumns(
        {
            "total": F.sum("total").over(country_window),
            "year_count": F.sum("year_count").over(country_window),
            "next_date": F.lead("ingest_date").over(country_window),
        }
    )
    valid_from = F.col("ingest_date")
    valid_to = F.col("next_date")
    all_runs = daily_totals.agg(F.collect_set("ingest_date")).scalar()
    run_dates = F.filter(
        "all_runs",
        lambda run: (run >= valid_from) & (valid_to.isNull() | (run < valid_to)),
    )
    return running_totals.withColumn("all_runs", all_runs).select(
        F.explode(run_dates).alias("run_date"),
        *COUNTRY_COLUMNS,
        (F.col("total") / F.col("year_count")).alias("avg_gdp_usd"),
        "year_count",
    )


def compute_latest_averages(cleaned: DataFrame) -> DataFrame:
    """Compute the mean per indicator and country code, using the latest value for each year."""
    latest = get_latest_per_key(
        drop_null_keys(cleaned, *OBSERVATION_KEY),
        OBSERVATION_KEY,
        "gdp_usd",
        "ingest_date",
    )
    return latest.groupBy("indicator_id", "country_iso3").agg(
        F.avg("gdp_usd").alias("avg_gdp_usd"),
        F.count("*").alias("year_count"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
