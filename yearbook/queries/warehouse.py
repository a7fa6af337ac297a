"""Load, delete and enrichment queries for the star schema."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.dates import timestamp_ntz_literal
from yearbook.operators import cleaning, reconciliation, star
from yearbook.operators.merge import union_all
from yearbook.plans import load
from yearbook.queries.sandbox import (
    LOAD_TIME,
    open_lake,
    read_published_facts,
    reporting_rejection,
)
from yearbook.runtime import checkpoint_result
from yearbook.schemas import (
    COUNTRY_PROFILES,
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_TIME,
    FACT,
    RAW_OBSERVATIONS,
    RETIRED_KEYS,
    STAGING,
    Table,
)
from yearbook.sources.lake import Lake
from yearbook.sources.tables import read_table


def load_star(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the staged batch and return the facts with their dimension attributes.

    The load is atomic: a rejected batch changes no tables, so the existing facts are returned.
    """
    lake = open_lake(spark, data_dir, staging=True, star=True)
    _load_staged(lake, load_time)
    return read_published_facts(lake)


def star_first_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load the staged batch into an empty warehouse and return the facts."""
    lake = open_lake(spark, data_dir, staging=True)
    lake.create_warehouse()
    _load_staged(lake, load_time)
    return read_published_facts(lake)


def star_load_restart(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Simulate recovery and return row counts after a load is interrupted, restarted and rerun.

    The first attempt stops after writing its dimensions. The restart shares only storage with it.
    """
    lake = open_lake(spark, data_dir, staging=True, star=True)
    with reporting_rejection():
        load.write_dimensions(
            lake.warehouse.begin(), star.build_batch_dimensions(lake.staging.read())
        )
    stopped_counts = _count_table_rows(lake, "stopped", load_time)

    lake = Lake(spark, lake.root.uri)
    _load_staged(lake, load_time)
    restarted_counts = _count_table_rows(lake, "restarted", load_time)

    lake.staging.overwrite(read_table(spark, data_dir, STAGING))
    _load_staged(lake, load_time)
    return union_all(
        [
            stopped_counts,
            restarted_counts,
            _count_table_rows(lake, "repeated", load_time),
        ]
    )


def load_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the maximum name per staged code into the country dimension and return it.

    Existing classifications are preserved. If any staged code has no name, the dimension is left
    unchanged.
    """
    return _load_dimension(spark, data_dir, DIM_COUNTRY)


def load_dim_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged ids into the indicator dimension and return it, preserving edited names."""
    return _load_dimension(spark, data_dir, DIM_INDICATOR)


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged years into the time dimension and return it, preserving edited eras."""
    return _load_dimension(spark, data_dir, DIM_TIME)


def load_fact(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load only the fact table and return it, skipping keys missing from the dimensions."""
    warehouse = open_lake(spark, data_dir, star=True).warehouse
    max_values = star.get_max_values(read_table(spark, data_dir, STAGING))
    load.load_known_facts(warehouse, max_values, load_time)
    return warehouse.read()[FACT]


def load_fact_latest(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Load each key's latest raw value instead of its maximum and return the fact table.

    Unlike the daily load, this applies downward revisions from the publisher.
    """
    warehouse = open_lake(spark, data_dir, star=True).warehouse
    cleaned = cleaning.clean(
        read_table(spark, data_dir, RAW_OBSERVATIONS), "ingest_date"
    )
    load.load_known_facts(warehouse, star.get_latest_values(cleaned), load_time)
    return warehouse.read()[FACT]


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete retired countries, years and indicators and return the remaining facts."""
    warehouse = open_lake(spark, data_dir, star=True).warehouse
    load.retire_dimension_rows(warehouse, read_table(spark, data_dir, RETIRED_KEYS))
    return warehouse.read()[FACT]


def reload_after_delete(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Delete retired keys, load the staged batch and return the facts with new ids flagged.

    A reinserted key gets a new surrogate id, so external references never point to another fact.
    """
    lake = open_lake(spark, data_dir, staging=True, star=True)
    load.retire_dimension_rows(
        lake.warehouse, read_table(spark, data_dir, RETIRED_KEYS)
    )
    last_id = lake.warehouse.last_id()
    _load_staged(lake, load_time)
    return read_published_facts(lake).withColumn("new_id", F.col(FACT.key) > last_id)


def star_change_feed(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the fact table's change data feed for a delete followed by a load.

    The feed covers inserts, updates, timestamp-only updates and deletes. A replica can apply these
    changes incrementally instead of requiring a full export.
    """
    lake = open_lake(spark, data_dir, staging=True, star=True)
    facts_before = lake.warehouse.read()[FACT]
    load.retire_dimension_rows(
        lake.warehouse, read_table(spark, data_dir, RETIRED_KEYS)
    )
    _load_staged(lake, load_time)
    return reconciliation.diff_facts(facts_before, lake.warehouse.read()[FACT])


def enrich_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension enriched with the latest valid region and income level.

    The indicator feed includes neither attribute, so regular loads leave both null.
    """
    warehouse = open_lake(spark, data_dir, star=True).warehouse
    load.classify_countries(warehouse, read_table(spark, data_dir, COUNTRY_PROFILES))
    return warehouse.read()[DIM_COUNTRY]


def _load_staged(lake: Lake, load_time: datetime) -> None:
    with reporting_rejection():
        load.load_staged(lake.warehouse, lake.staging, load_time)


def _load_dimension(spark: SparkSession, data_dir: str, dimension: Table) -> DataFrame:
    warehouse = open_lake(spark, data_dir, star=True).warehouse
    with reporting_rejection():
        load.load_dimension(warehouse, read_table(spark, data_dir, STAGING), dimension)
    return warehouse.read()[dimension]


def _count_table_rows(lake: Lake, phase: str, load_time: datetime) -> DataFrame:
    """Materialize the currently visible row counts before a later phase overwrites staging."""
    loaded_count = F.count_if(F.col("loaded_at") == timestamp_ntz_literal(load_time))
    table_counts = (
        df.agg(
            F.lit(phase).alias("phase"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            (loaded_count if table is FACT else F.lit(None).cast("bigint")).alias(
                "stamped_rows"
            ),
        )
        for table, df in {STAGING: lake.staging.read(), **lake.warehouse.read()}.items()
    )
    return checkpoint_result(union_all(table_counts))
