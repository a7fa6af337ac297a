"""Jobs that rebuild the lake's derived tables from raw records. Each overwrites its own output."""

from __future__ import annotations

from pyspark.sql import DataFrame

from yearbook.operators import cleaning, revisions, summaries
from yearbook.sources.folder import Folder
from yearbook.sources.lake import Lake


def quarantine_rejected(lake: Lake, records: DataFrame) -> DataFrame:
    """Quarantine and return invalid records, with all their fields and the rejection reason."""
    return _overwrite_and_read(
        lake.quarantine / "rejected_records", cleaning.get_rejected_records(records)
    )


def rebuild_value_history(lake: Lake, records: DataFrame) -> DataFrame:
    """Write and return the SCD Type 2 value history, with one row per validity period."""
    periods = revisions.build_value_history(
        cleaning.parse_observations(records, "ingest_date")
    )
    return _overwrite_and_read(lake.value_history, periods)


def rebuild_analytics(lake: Lake, records: DataFrame) -> DataFrame:
    """Write the country averages as of each past run, and return all runs."""
    observations = cleaning.parse_observations(records, "ingest_date")
    lake.analytics.replace_runs(summaries.compute_averages_by_run(observations))
    return lake.analytics.read_runs()


def rebuild_year_layer(lake: Lake, records: DataFrame) -> DataFrame:
    """Write and return the cleaned history, partitioned by observation year."""
    lake.by_year.replace(cleaning.clean(records, "ingest_date"))
    return lake.by_year.read()


def _overwrite_and_read(folder: Folder, df: DataFrame) -> DataFrame:
    df.write.mode("overwrite").parquet(folder.uri)
    return folder.read_parquet(df.schema)
