"""Read tables by name from a data folder.

A table is stored as ``NAME.parquet``, either a single file or a folder. If that path is missing and
the data folder is a lake root, reads fall back to the lake's raw layer, response log, staging table
or star schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from yearbook.runtime import repartition_for_parallelism
from yearbook.schemas import (
    API_PAGES,
    PAGE_KEY,
    RAW_OBSERVATIONS,
    SNAPSHOT_FILES,
    STAGING,
    STAR_TABLES,
    Star,
    Table,
)
from yearbook.sources.folder import Folder
from yearbook.sources.lake import Lake

# Cap the micro-batch size so that a failure while processing a backlog loses only one batch.
BATCH_BYTES = 256 * 1024**3


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    if table in STAR_TABLES:
        return read_star(spark, data_dir, [table])[table]
    lake = Lake(spark, data_dir)
    lake_sources = {
        RAW_OBSERVATIONS: lake.raw,
        API_PAGES: lake.responses,
        STAGING: lake.staging,
    }
    if table in lake_sources and not _get_parquet_folder(lake, table).exists():
        return lake_sources[table].read()
    return _get_parquet_folder(lake, table).read_parquet(table.schema)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the logged API responses, repartitioned to parse their bodies in parallel."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, API_PAGES), *PAGE_KEY
    )


def read_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived files, repartitioned to parse their content in parallel."""
    return repartition_for_parallelism(
        read_table(spark, data_dir, SNAPSHOT_FILES), "path"
    )


def read_star(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STAR_TABLES
) -> Star:
    """Read the given star schema tables (all by default) from the same version."""
    paths = get_star_paths(spark, data_dir)
    return {table: table.read(spark, *paths[table]) for table in tables}


def get_star_paths(spark: SparkSession, data_dir: str) -> dict[Table, list[str]]:
    """Return the storage paths of each star schema table."""
    lake = Lake(spark, data_dir)
    if lake.warehouse.exists():
        return lake.warehouse.paths()
    return {table: [_get_parquet_folder(lake, table).uri] for table in STAR_TABLES}


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    batch_bytes: int | None = BATCH_BYTES,
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream.

    Each micro-batch reads up to ``batch_bytes``, but at least one file. None disables the limit.
    """
    lake = Lake(spark, data_dir)
    reader = spark.readStream
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    lake_sources = {RAW_OBSERVATIONS: lake.raw, API_PAGES: lake.responses}
    if table in lake_sources and not _get_parquet_folder(lake, table).exists():
        return lake_sources[table].read(reader)
    # The file source requires a folder or a glob. Using a glob also supports single-file tables.
    return reader.schema(table.schema).parquet(
        (lake.root / f"{{{table.name}.parquet}}").uri
    )


def get_raw_size_bytes(spark: SparkSession, data_dir: str) -> int:
    """Return the storage size of the raw records in bytes."""
    lake = Lake(spark, data_dir)
    return (
        _get_parquet_folder(lake, RAW_OBSERVATIONS).size_bytes()
        or lake.raw.root.size_bytes()
    )


def _get_parquet_folder(lake: Lake, table: Table) -> Folder:
    return lake.root / f"{table.name}.parquet"
