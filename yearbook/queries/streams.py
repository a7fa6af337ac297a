"""Streaming jobs that run until all available input in the data directory is processed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from yearbook.queries.sandbox import LOAD_TIME, open_lake, read_published_facts
from yearbook.runtime import create_scratch_folder
from yearbook.schemas import API_PAGES, RAW_OBSERVATIONS
from yearbook.sources.tables import get_raw_size_bytes, stream_table
from yearbook.streaming.control import await_all
from yearbook.streaming.responses import CompleteAttempts, FetchHealth
from yearbook.streaming.snapshots import (
    CleanedSnapshots,
    CountryAverages,
    LatestValues,
    StarLoader,
)


def stream_clean_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each cleaned row exactly once, with its ingest date, and return the output."""
    job = CleanedSnapshots(create_scratch_folder(spark, "stream"))
    await_all(job.start(stream_table(spark, data_dir, RAW_OBSERVATIONS)))
    return job.read()


def stream_country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute country averages incrementally from running sums, without rescanning snapshots."""
    job = CountryAverages(create_scratch_folder(spark, "stream"))
    await_all(job.start(stream_table(spark, data_dir, RAW_OBSERVATIONS)))
    return job.read()


def stream_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value by ingest date for each observation key.

    A late-arriving older snapshot cannot overwrite a newer value.
    """
    job = LatestValues(create_scratch_folder(spark, "stream"))
    await_all(job.start(stream_table(spark, data_dir, RAW_OBSERVATIONS)))
    return job.read()


def stream_star_load(
    spark: SparkSession, data_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert streamed records into the star schema using the daily load rules and return the facts.

    A large backlog of files is processed in bounded micro-batches, each published separately.
    """
    lake = open_lake(spark, data_dir, star=True)
    job = StarLoader(lake.streams / "star", lake.warehouse, clock=lambda: load_time)
    batch_bytes = job.batch_bytes(get_raw_size_bytes(spark, data_dir))
    await_all(*job.start(stream_table(spark, data_dir, RAW_OBSERVATIONS, batch_bytes)))
    return read_published_facts(lake)


def stream_extract_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed extraction attempts, each emitted when its last page arrives."""
    job = CompleteAttempts(create_scratch_folder(spark, "stream"))
    await_all(job.start(stream_table(spark, data_dir, API_PAGES)))
    return job.read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count API requests, timeouts and HTTP errors per 15-minute window."""
    job = FetchHealth(create_scratch_folder(spark, "stream"))
    await_all(job.start(stream_table(spark, data_dir, API_PAGES)))
    return job.read()
