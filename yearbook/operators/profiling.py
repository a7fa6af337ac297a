"""Volume, distribution and freshness metrics for the raw layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.dates import day_folder
from yearbook.functions.numbers import is_finite
from yearbook.operators.cleaning import flatten, drop_null_keys
from yearbook.operators.merge import union_all
from yearbook.operators.revisions import filter_complete_observations
from yearbook.operators.summaries import COUNTRY_COLUMNS
from yearbook.schemas import OBSERVATION_KEY

# 2^14 registers give a standard error of 0.8 percent in sketches of a few kilobytes.
SKETCH_BITS = 14

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# The relative rank error of each quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500


def count_rows_by_stage(observations: DataFrame) -> DataFrame:
    """Count the rows at each transform stage per ingest date, plus a total row with a null date.

    Countries and observation keys repeat across dates, so their totals are not sums of daily counts.
    """
    country_counts = (
        observations.groupBy("ingest_date", *COUNTRY_COLUMNS)
        .agg(F.count("*").alias("raw"), F.count("gdp_usd").alias("cleaned"))
        .groupingSets(
            [("ingest_date", *COUNTRY_COLUMNS), COUNTRY_COLUMNS],
            "ingest_date",
            *COUNTRY_COLUMNS,
        )
        .agg(F.sum("raw").alias("raw"), F.sum("cleaned").alias("cleaned"))
    )
    fact_keys = (
        filter_complete_observations(observations)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            F.array_append(
                F.collect_set("ingest_date"), F.lit(None).cast("date")
            ).alias("days")
        )
        .select(F.explode("days").alias("ingest_date"), F.lit(1).alias("cell"))
    )
    # Emit the total row even when the input is empty.
    total_row = observations.sparkSession.range(0, 1, 1, 1).select(
        F.lit(None).alias("ingest_date")
    )
    combined = union_all([country_counts, fact_keys, total_row]).fillna(0)
    return combined.groupBy("ingest_date").agg(
        F.sum("raw").alias("raw_rows"),
        F.sum("cleaned").alias("cleaned_rows"),
        F.sum(F.col("raw") - F.col("cleaned")).alias("dropped_rows"),
        F.count_if(F.col("cleaned") > 0).alias("summary_rows"),
        F.sum("cell").alias("fact_keys"),
    )


def compute_snapshot_sizes(records: DataFrame) -> DataFrame:
    """Return the folder, record count and footnote count per indicator and ingest date."""
    folder = day_folder(F.col("ingest_date")).alias("folder")
    sizes = records.groupBy(
        "ingest_date", F.col("indicator.id").alias("indicator_id")
    ).agg(
        F.count("*").alias("record_count"), F.count("footnote").alias("footnote_count")
    )
    return sizes.select(
        "ingest_date", "indicator_id", folder, "record_count", "footnote_count"
    )


def profile_years(cleaned: DataFrame) -> DataFrame:
    """Return the row count, country count and value range per observation year and ingest date."""
    return cleaned.groupBy("year", "ingest_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("country_iso3").alias("country_count"),
        F.min("gdp_usd").alias("min_value"),
        F.max("gdp_usd").alias("max_value"),
    )


def compute_freshness(observations: DataFrame) -> DataFrame:
    """Compute each indicator's missed daily runs and its lag behind the latest snapshot."""
    year_with_value = F.when(F.col("gdp_usd").isNotNull(), F.col("year"))
    snapshots = (
        drop_null_keys(observations, "indicator_id")
        .groupBy("indicator_id", "ingest_date")
        .agg(F.max(year_with_value).alias("latest_year"))
    )
    indicator_stats = snapshots.groupBy("indicator_id").agg(
        F.count("*").alias("snapshot_count"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
        F.max_by("latest_year", "ingest_date").alias("latest_year"),
    )
    max_ingest_date = observations.agg(F.max("ingest_date")).scalar()
    expected_days = F.datediff("last_date", "first_date") + 1
    return indicator_stats.select(
        "indicator_id",
        "snapshot_count",
        "last_date",
        (expected_days - F.col("snapshot_count")).cast("int").alias("missed_days"),
        F.datediff(max_ingest_date, "last_date").alias("days_behind"),
        "latest_year",
    )


def estimate_distinct_observations(records: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct counts of (indicator, country, date).

    Each task shuffles one HyperLogLog sketch per day. The cumulative window has one row per day.
    """
    key_cols = ("indicator_id", "country_iso3", "date")
    daily_sketches = (
        drop_null_keys(flatten(records, "ingest_date"), *key_cols)
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg(F.xxhash64(*key_cols), SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("ingest_date"))
    return daily_sketches.select(
        "ingest_date",
        "record_count",
        F.hll_sketch_estimate("sketch").alias("day_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("history_estimate"),
    )


def estimate_value_quantiles(observations: DataFrame) -> DataFrame:
    """Return the exact count and range and approximate quantiles of finite values per indicator."""
    quantiles = F.percentile_approx(
        "gdp_usd", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        observations.filter(is_finite(F.col("gdp_usd")))
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("value_count"),
            F.min("gdp_usd").alias("min_value"),
            F.max("gdp_usd").alias("max_value"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
