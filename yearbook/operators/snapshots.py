"""Parse and audit archived snapshots, each a JSON array in ``year=/month=/day=/data.json``.

The input has one row per file, with its ``path`` and ``content``. Parsing is all-or-nothing per
file, because a partially parsed, truncated snapshot would look like a smaller, complete one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.dates import folder_day
from yearbook.functions.documents import (
    parse_core_fields,
    field_counts,
    object_count,
    explode_json_arrays,
)
from yearbook.operators.cleaning import drop_null_keys

SNAPSHOT_NAME = "data.json"

_SNAPSHOT_PATH_PATTERN = r"/year=[^/]*/month=[^/]*/day=[^/]*/data\.json\z"


def is_snapshot(path: Column) -> Column:
    """Check whether a path matches the date-partitioned layout, without validating the date."""
    return path.rlike(_SNAPSHOT_PATH_PATTERN)


def parse_files(files: DataFrame) -> DataFrame:
    """Return one status row per file, as in ``audit_files``, plus one row per raw JSON ``record``."""
    return _with_status(
        explode_json_arrays(_parse_file_paths(files), "content"), "record"
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status``, ingest date, record count and size.

    A file is ``ignored`` if its path is not a snapshot path, ``unreadable`` unless it contains one
    complete JSON array of objects, and otherwise ``empty`` or ``ok``.
    """
    with_sizes = _parse_file_paths(
        files, F.octet_length("content").cast("bigint").alias("size_bytes")
    )
    with_counts = with_sizes.withColumn("record_count", object_count(F.col("content")))
    return _with_status(with_counts, "size_bytes")


def _parse_file_paths(files: DataFrame, *extra_cols: Column) -> DataFrame:
    """Flag snapshot files as ``wanted``. Other files get a null ingest date and null content."""
    is_snapshot_file = is_snapshot(F.col("path"))
    ingest_date = F.when(is_snapshot_file, folder_day(F.col("path"))).alias(
        "ingest_date"
    )
    content = F.when(is_snapshot_file, F.col("content")).alias("content")
    return files.select(
        "path", is_snapshot_file.alias("wanted"), ingest_date, content, *extra_cols
    )


def _with_status(df: DataFrame, extra_col: str) -> DataFrame:
    record_count = F.col("record_count")
    status = (
        F.when(~F.col("wanted"), "ignored")
        .when(record_count.isNull(), "unreadable")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return df.select(
        "path", status.alias("status"), "ingest_date", record_count, extra_col
    )


def extract_records(parsed: DataFrame) -> DataFrame:
    """Return the records from ``extract_raw_records`` with their core fields parsed into columns."""
    decoded = extract_raw_records(parsed).withColumn(
        "record", parse_core_fields(F.col("record"))
    )
    flattened = decoded.select("path", "ingest_date", "record.*")
    return flattened.withColumn("value", F.col("value").cast("string"))


def extract_raw_records(parsed: DataFrame) -> DataFrame:
    """Return each ``record`` from ``parse_files`` with its file's ``path`` and ``ingest_date``."""
    return drop_null_keys(parsed, "record").select("path", "ingest_date", "record")


def profile_field_usage(files: DataFrame) -> DataFrame:
    """Return usage counts and date ranges per field and JSON type, for readable, dated files.

    A field is a top-level record key, or ``parent.child`` for a key nested one level deep.
    """
    dated_files = drop_null_keys(_parse_file_paths(files), "ingest_date")
    per_file_counts = dated_files.select(
        "ingest_date", F.inline(field_counts(F.col("content")))
    )
    return per_file_counts.groupBy("field_path", "json_type").agg(
        F.sum("record_count").alias("record_count"),
        F.count("*").alias("file_count"),
        F.min("ingest_date").alias("first_date"),
        F.max("ingest_date").alias("last_date"),
    )
