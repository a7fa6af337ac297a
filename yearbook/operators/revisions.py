"""Change detection and value history across snapshots.

A snapshot is the full extract of one indicator on one day, so an observation key missing from it
has been withdrawn. Pass all observations with their ``ingest_date``, including those with a null
value or key: these rows still establish that the snapshot exists.

Except in ``summary``, rows are pre-aggregated per key before any shuffle. Windows only span the
ingest dates of one key. Indicator-level data is added through a join, where Spark can split
skewed partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearbook.functions.numbers import is_finite
from yearbook.operators.cleaning import drop_null_values, drop_null_keys
from yearbook.operators.merge import get_max_per_key, get_latest_per_key
from yearbook.runtime import repartition_by_row_count
from yearbook.schemas import OBSERVATION_KEY

SNAPSHOT_KEY = ("indicator_id", "ingest_date")
ROWS_PER_TASK = 1_000_000


def filter_complete_observations(observations: DataFrame) -> DataFrame:
    """Keep the observations whose value and key columns are all non-null."""
    return drop_null_keys(drop_null_values(observations), *OBSERVATION_KEY)


def get_snapshot_values(observations: DataFrame) -> DataFrame:
    """Deduplicate complete observations per key and snapshot, keeping the maximum value."""
    return get_max_per_key(
        filter_complete_observations(observations),
        (*OBSERVATION_KEY, "ingest_date"),
        "gdp_usd",
    )


def get_latest_snapshots(observations: DataFrame) -> DataFrame:
    """Return the latest ``ingest_date`` for each indicator."""
    return get_max_per_key(observations, ["indicator_id"], "ingest_date")


def build_snapshot_calendar(observations: DataFrame) -> DataFrame:
    """Return one row per snapshot with the same indicator's ``previous_date`` and ``next_date``."""
    indicator_window = Window.partitionBy("indicator_id").orderBy("ingest_date")
    snapshots = observations.select(*SNAPSHOT_KEY).distinct()
    return snapshots.withColumns(
        {
            "previous_date": F.lag("ingest_date").over(indicator_window),
            "next_date": F.lead("ingest_date").over(indicator_window),
        }
    )


def get_values_as_of(observations: DataFrame, as_of_date: date) -> DataFrame:
    """Return the values from each indicator's latest snapshot on or before ``as_of_date``."""
    history = observations.filter(F.col("ingest_date") <= as_of_date)
    latest = get_latest_per_key(
        filter_complete_observations(history), OBSERVATION_KEY, "gdp_usd", "ingest_date"
    )
    current = latest.join(get_latest_snapshots(history), list(SNAPSHOT_KEY))
    return current.select(*OBSERVATION_KEY, "gdp_usd", "ingest_date")


def changes(observations: DataFrame) -> DataFrame:
    """Return the values ``added``, ``revised`` or ``withdrawn`` in each snapshot.

    An indicator's first snapshot has no baseline to compare against and produces no rows.
    """
    return drop_null_keys(_build_change_events(observations), "previous_date")


def build_value_history(observations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 value history of each key. Current rows have a null ``valid_to``."""
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("ingest_date")
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    periods = _build_change_events(observations).select(
        *OBSERVATION_KEY,
        F.count("new_value").over(cumulative_window).cast("int").alias("version"),
        F.col("new_value").alias("gdp_usd"),
        F.col("ingest_date").alias("valid_from"),
        F.lead("ingest_date").over(key_window).alias("valid_to"),
    )
    return drop_null_values(periods)


def _build_change_events(observations: DataFrame) -> DataFrame:
    """Build change events for every key, treating an indicator's first snapshot as additions.

    Each row is compared with the same key in the adjacent snapshots. It emits an addition or
    revision if it differs from the previous snapshot, and a withdrawal if the next snapshot has no
    value. This avoids generating placeholder rows for snapshots that a key is missing from.
    """
    key_window = Window.partitionBy(*OBSERVATION_KEY).orderBy("ingest_date")

    def get_adjacent_value(offset_fn: Callable[[str], Column], date_col: str) -> Column:
        is_adjacent = offset_fn("ingest_date").over(key_window) == F.col(date_col)
        return F.when(is_adjacent, offset_fn("gdp_usd").over(key_window))

    def build_event(
        date_col: str,
        previous_date_col: str,
        change_type: Column,
        old: Column,
        new: Column,
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("ingest_date"),
            F.col(previous_date_col).alias("previous_date"),
            change_type.alias("change_type"),
            old.alias("old_value"),
            new.alias("new_value"),
        )

    adjacent_values = {
        "before": get_adjacent_value(F.lag, "previous_date"),
        "after": get_adjacent_value(F.lead, "next_date"),
    }
    previous_value = F.col("before")
    value = F.col("gdp_usd")
    next_value = F.col("after")
    upsert_type = F.when(previous_value.isNull(), "added").when(
        previous_value != value, "revised"
    )
    candidate_events = F.array(
        build_event("ingest_date", "previous_date", upsert_type, previous_value, value),
        build_event(
            "next_date",
            "ingest_date",
            F.when(next_value.isNull(), "withdrawn"),
            value,
            next_value,
        ),
    )
    events = (
        get_snapshot_values(observations)
        .join(build_snapshot_calendar(observations), list(SNAPSHOT_KEY))
        .withColumns(adjacent_values)
        .select(*OBSERVATION_KEY, F.inline(candidate_events))
    )
    return drop_null_keys(events, "ingest_date", "change_type")


def masked(observations: DataFrame) -> DataFrame:
    """Find keys whose maximum value, which the daily load keeps, was later lowered or withdrawn."""
    max_record = F.max(F.struct("gdp_usd", "ingest_date"))
    latest_record = F.max(F.struct("ingest_date", "gdp_usd"))
    key_stats = (
        filter_complete_observations(observations)
        .groupBy(*OBSERVATION_KEY)
        .agg(
            max_record["gdp_usd"].alias("kept_value"),
            max_record["ingest_date"].alias("last_seen"),
            latest_record["gdp_usd"].alias("last_value"),
            latest_record["ingest_date"].alias("ingest_date"),
        )
    )
    latest_snapshots = get_latest_snapshots(observations).withColumn(
        "is_current", F.lit(True)
    )
    current_value = F.when(F.col("is_current"), F.col("last_value"))
    cause = F.when(current_value.isNull(), "withdrawn").when(
        current_value < F.col("kept_value"), "lowered"
    )
    classified = key_stats.join(latest_snapshots, list(SNAPSHOT_KEY), "left").select(
        *OBSERVATION_KEY,
        "kept_value",
        "last_seen",
        current_value.alias("current_value"),
        cause.alias("cause"),
    )
    return drop_null_keys(classified, "cause")


def summary(observations: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Summarize revisions per indicator by comparing each key's first and last finite values.

    Map-side aggregation by key and snapshot could hold an entire input split in memory. Rows are
    therefore repartitioned by key first, about ``rows_per_task`` per task, and both aggregations
    run within those partitions.
    """
    repartitioned = repartition_by_row_count(
        filter_complete_observations(observations),
        observations.count(),
        rows_per_task,
        *OBSERVATION_KEY,
    )
    finite_values = get_snapshot_values(repartitioned).filter(
        is_finite(F.col("gdp_usd"))
    )
    key_stats = finite_values.groupBy(*OBSERVATION_KEY).agg(
        F.count("*").alias("snapshots"),
        F.min_by("gdp_usd", "ingest_date").alias("earliest"),
        F.max_by("gdp_usd", "ingest_date").alias("latest"),
    )
    earliest = F.col("earliest")
    latest = F.col("latest")
    relative_revision = F.when(
        latest != earliest, F.abs(F.try_divide(latest - earliest, earliest))
    )
    return (
        key_stats.filter(F.col("snapshots") > 1)
        .groupBy("indicator_id")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_if(latest > earliest).alias("revised_up"),
            F.count_if(latest < earliest).alias("revised_down"),
            F.avg(relative_revision).alias("mean_revision"),
            F.max(relative_revision).alias("max_revision"),
        )
    )
