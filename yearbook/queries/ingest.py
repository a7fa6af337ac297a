"""Queries that ingest API page responses and archived files as raw records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators import cleaning, pages, profiling, snapshots
from yearbook.plans.extract import extract, land, land_archive
from yearbook.queries.sandbox import RUN_DATE, open_archive, open_lake
from yearbook.runtime import checkpoint_result
from yearbook.schemas import OVERLAP_FILES
from yearbook.sources.feed import ReplayFeed
from yearbook.sources.layers import RawLayer
from yearbook.sources.tables import read_files, read_responses


def extract_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the extract and return one row per saved record, with its page, position and full JSON.

    Only the latest attempt that fetched all pages is used for each indicator and run date.
    """
    lake = open_lake(spark, data_dir)
    report = extract(lake, ReplayFeed(read_responses(spark, data_dir)), run_date)
    return pages.with_record_fields(lake.extracts.read(report.days))


def extract_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and completeness status for each indicator and run date.

    The feed's advertised total is the only way to detect missing records when all pages arrived.
    """
    return pages.audit_extractions(
        checkpoint_result(pages.inspect_pages(read_responses(spark, data_dir)))
    )


def land_raw_snapshots(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land the extracted snapshots and return record counts per date and indicator.

    Re-extracting a date overwrites its snapshot, so a rerun cannot create duplicates.
    """
    return profiling.compute_snapshot_sizes(
        _build_raw_layer(spark, data_dir, run_date).read()
    )


def read_undeclared_fields(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one row per landed value outside the declared schema, with its field path.

    The raw layer preserves all fields from the feed, so a new one is usable before it is declared.
    """
    return _build_raw_layer(spark, data_dir, run_date).read_undeclared()


def read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per archived record, with its source path and ingest date.

    The archive is read from the filesystem. Corrupt files are skipped and listed in a report.
    """
    scan = open_archive(spark, data_dir).scan(
        open_lake(spark, data_dir).archive_problems
    )
    return cleaning.flatten(scan.records, "path", "ingest_date")


def import_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archive into a raw layer and return record counts per date and indicator."""
    lake = open_lake(spark, data_dir)
    land_archive(lake, open_archive(spark, data_dir))
    return profiling.compute_snapshot_sizes(lake.raw.read())


def import_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge ``overlap_files`` into the raw layer and return record counts per date and indicator.

    If both have an extract for an indicator and date, the landed one is kept to avoid duplicates.
    """
    lake = open_lake(spark, data_dir, raw=True)
    land_archive(lake, open_archive(spark, data_dir, OVERLAP_FILES))
    return profiling.compute_snapshot_sizes(lake.raw.read())


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived file's status (ok, empty, unreadable or ignored), date and size.

    Readers skip files that they cannot parse, and this audit shows which ones were skipped.
    """
    return snapshots.audit_files(read_files(spark, data_dir))


def snapshot_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage counts and the date range for each field and JSON type in the archive.

    Records are read without a declared schema, which would hide new fields and type changes.
    """
    return snapshots.profile_field_usage(read_files(spark, data_dir))


def _build_raw_layer(spark: SparkSession, data_dir: str, run_date: date) -> RawLayer:
    lake = open_lake(spark, data_dir, raw=True)
    extract(lake, ReplayFeed(read_responses(spark, data_dir)), run_date)
    land(lake, run_date)
    return lake.raw
