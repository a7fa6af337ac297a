"""An isolated data lake, seeded from a data directory, that jobs can safely modify."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from yearbook.operators.constraints import ConstraintViolationError
from yearbook.operators.star import denormalize_facts
from yearbook.plans.load import LOAD_CLOCK
from yearbook.runtime import run_concurrently, create_scratch_folder
from yearbook.schemas import RAW_OBSERVATIONS, SNAPSHOT_FILES, STAGING, Table
from yearbook.sources.archive import Archive, RestoredArchive
from yearbook.sources.lake import Lake
from yearbook.sources.tables import read_table, get_star_paths

log = logging.getLogger(__name__)

# Default run date and load timestamp for the queries.
RUN_DATE = date(2025, 1, 8)
LOAD_TIME = datetime.combine(RUN_DATE, LOAD_CLOCK)


def open_lake(
    spark: SparkSession,
    data_dir: str,
    *,
    raw: bool = False,
    staging: bool = False,
    star: bool = False,
) -> Lake:
    """Create a scratch lake and seed the selected layers from ``data_dir``.

    The star schema tables are referenced in place rather than copied.
    """
    lake = Lake(spark, create_scratch_folder(spark, "lake").uri)
    seed_tasks = []
    if raw:
        seed_tasks.append(
            lambda: lake.raw.land_rows(read_table(spark, data_dir, RAW_OBSERVATIONS))
        )
    if staging:
        seed_tasks.append(
            lambda: lake.staging.overwrite(read_table(spark, data_dir, STAGING))
        )
    if star:
        seed_tasks.append(lambda: lake.warehouse.adopt(get_star_paths(spark, data_dir)))
    run_concurrently(spark, *seed_tasks)
    return lake


def open_archive(
    spark: SparkSession, data_dir: str, table: Table = SNAPSHOT_FILES
) -> Archive:
    """Unpack the archived files stored in ``table`` into dated scratch directories."""
    files = read_table(spark, data_dir, table)
    return RestoredArchive.unpack(files, create_scratch_folder(spark, "files"))


def read_published_facts(lake: Lake) -> DataFrame:
    """Return the lake's published facts, denormalized with their dimension attributes."""
    return denormalize_facts(lake.warehouse.read())


@contextmanager
def reporting_rejection() -> Iterator[None]:
    """Log and suppress a constraint violation so a query can return the post-rejection state."""
    try:
        yield
    except ConstraintViolationError as exc:
        log.error("the batch was rejected: %s", exc)
