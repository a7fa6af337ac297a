"""Helpers for resolving document identity and for materialising and applying per-document results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.runtime import (
    broadcast_if_small,
    default_settings,
    materialize,
    temporary_folder,
)
from yearbook.sources.folder import Folder

# Upstream shuffle files are no longer needed once a result is materialised.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet((Folder(spark, data_dir) / f"{name}.parquet").uri)


def text() -> Column:
    """Return the ``text`` column as a string, replacing null with an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def utf8_text() -> Column:
    return text().cast("binary").alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that work across documents.

    Rows with a null id cannot be referenced and are dropped. Among rows with the same id, the one
    whose text sorts last is kept. Only rows with duplicate ids are shuffled in full.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    row = F.struct("*")
    precedence = F.struct(
        text() if "text" in docs.columns else F.lit(""), F.to_json(row)
    )
    rows = valid_docs.select("doc_id", row.alias("row"), precedence.alias("precedence"))
    duplicates = rows.join(duplicate_ids, "doc_id", "left_semi")
    deduplicated = duplicates.groupBy("doc_id").agg(
        F.max_by("row", "precedence").alias("row")
    )
    return (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def utf8_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and UTF-8 ``text`` after ``deduplicate_by_id``."""
    deduplicated = deduplicate_by_id(docs.select(F.col("doc_id").cast("long"), text()))
    return deduplicated.select("doc_id", utf8_text())


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``excluded``, with their columns unchanged."""
    ids = broadcast_if_small(excluded.select(F.col("doc_id").alias("dropped_id")))
    return docs.join(ids, docs["doc_id"] == ids["dropped_id"], "left_anti")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame to shared storage, clean up its shuffle files and return the copy."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows, label)


@contextmanager
def briefly_stored(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialise a DataFrame for reuse within a ``with`` block, and delete the copy on exit."""
    with temporary_folder(rows.sparkSession, label) as temp_dir:
        rows.write.parquet((temp_dir / "rows").uri)
        yield (temp_dir / "rows").read_parquet(rows.schema)
