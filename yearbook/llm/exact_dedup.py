"""Exact deduplication as a stateful stream over incoming Parquet files.

For every digest, the RocksDB state store keeps a reference to the first document seen with it (the
``witness`` column): its id, file path and row index. There is no watermark, so state never expires
and duplicates are detected however late they arrive. To guard against hash collisions, both texts
are fetched by their locators and compared in full whenever digests match. Source files must
therefore stay in place; a missing text fails the stream.

Texts are compared after collapsing each run of ASCII whitespace to one space. Null text is treated
as empty. Rows with a null id are dropped, and rows with the same id and text are counted once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.llm import corpus
from yearbook.operators.skew import prepare_for_skew_join
from yearbook.runtime import (
    broadcast_if_small,
    default_settings,
    create_scratch_folder,
    temporary_folder,
)
from yearbook.sources.folder import Folder
from yearbook.streaming import control

_DOCUMENTS_SCHEMA = "doc_id long, text string"
_LEDGER_SCHEMA = "doc_id long, digest string, witness_id long, collision string"

# Matches whitespace runs other than a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

# All state stores on an executor share this memory limit; the remaining state stays on disk.
_BOUNDED_STATE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise each store preallocates megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class Deduplicator:
    """Streaming deduplicator that persists its state and ledger in ``home`` across restarts.

    ``digest`` may be any function of the text; a weak hash is slower but still correct. Each batch
    rereads only files with digest matches, or the whole source if they exceed ``max_named_files``.
    """

    home: Folder
    digest: Callable[[Column], Column] = sha256
    batch_bytes: int = 256 * 1024**3
    max_named_files: int = 1000

    def start(self, source: str, every: str | None = None) -> StreamingQuery:
        """Stream a folder or glob at trigger interval ``every``, or until existing files are processed."""
        spark = self.home.spark
        reader = spark.readStream.schema(_DOCUMENTS_SCHEMA).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        texts = _with_file_locator(reader.parquet(source)).filter(
            F.col("doc_id").isNotNull()
        )
        digest = self.digest(F.col("text")).cast("string").alias("digest")
        entry = F.struct(digest, "doc_id", "locator").alias("entry")
        # Using one struct lets both branches below reuse this exchange, so texts are hashed once.
        incoming = texts.select(entry).repartition("entry").select("entry.*")
        # This is the batch timestamp, so a later document never replaces the first one seen.
        timestamped = incoming.withColumn("arrived", F.current_timestamp())
        earliest = F.min(F.struct("arrived", "doc_id", "locator")).alias("witness")
        state = timestamped.groupBy("digest").agg(earliest)
        first_seen = state.select(
            "digest", "witness.doc_id", "witness.locator", F.lit(True)
        )
        updates = incoming.withColumn("is_witness", F.lit(False)).union(first_seen)
        writer = updates.writeStream.outputMode("update")
        writer = writer.foreachBatch(partial(self._record, source))
        with default_settings(spark, _BOUNDED_STATE_CONF):
            return control.start(writer, self.home, every)

    def ledger(self) -> DataFrame:
        """Return each processed document with its immutable ``digest`` and ``witness_id``.

        ``collision`` holds the text if it differs from the first seen with that digest, else null.
        """
        folder = self.home / "ledger"
        if not folder.exists():
            return self.home.spark.createDataFrame([], _LEDGER_SCHEMA)
        # Deduplicate because a batch replayed after a failure appends the same rows again.
        return folder.read_parquet(_LEDGER_SCHEMA).distinct()

    def groups(self) -> DataFrame:
        """Return each processed document with ``keep_id``, ``group_size``, ``kept`` and ``digest``.

        Each duplicate group keeps the document with the smallest id, regardless of arrival order.
        """
        members = self.ledger().withColumn("content", F.struct("digest", "collision"))
        groups = members.groupBy("content").agg(
            F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
        grouped = members.join(prepare_for_skew_join(groups), "content")
        return grouped.select("doc_id", "keep_id", "group_size", is_kept, "digest")

    def _record(self, source: str, batch: DataFrame, _: int) -> None:
        """Check a micro-batch for hash collisions and append its documents to the ledger."""
        with temporary_folder(self.home.spark, "dedup-batch") as temp_dir:
            updates = _materialise(batch, temp_dir / "sightings")
            first_seen = updates.filter("is_witness").select(
                "digest",
                F.col("doc_id").alias("witness_id"),
                F.col("locator").alias("witness"),
            )
            incoming = updates.filter("NOT is_witness").join(first_seen, "digest")
            incoming = _materialise(incoming, temp_dir / "arrivals")
            candidates = incoming.filter(F.col("locator") != F.col("witness"))
            locators = candidates.select(
                F.explode(F.array("locator", "witness")).alias("locator")
            )
            texts = _materialise(
                self._fetched(source, locators.distinct()), temp_dir / "texts"
            )
            originals = incoming.filter(F.col("locator") == F.col("witness"))
            entries = _with_hash_collisions(candidates, texts).unionByName(
                originals, allowMissingColumns=True
            )
            entries = entries.select("doc_id", "digest", "witness_id", "collision")
            entries.write.mode("append").parquet((self.home / "ledger").uri)

    def _fetched(self, source: str, locators: DataFrame) -> DataFrame:
        """Fetch the ``text`` for each ``locator`` from the source files."""
        files = (
            locators.select("locator.file_path")
            .distinct()
            .take(self.max_named_files + 1)
        )
        if not files:
            return locators.withColumn("text", F.lit(""))
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for (uri,) in files
        ]
        paths = (
            escaped_paths if len(escaped_paths) <= self.max_named_files else [source]
        )
        texts = _with_file_locator(
            self.home.spark.read.schema(_DOCUMENTS_SCHEMA).parquet(*paths)
        )
        return texts.join(broadcast_if_small(locators), "locator", "left_semi").drop(
            "doc_id"
        )


def find_duplicate_groups_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Return ``Deduplicator.groups`` for the files currently in a folder or matching a glob."""
    deduplicator = Deduplicator(create_scratch_folder(spark, "dedup"))
    control.await_all(deduplicator.start(source))
    return deduplicator.groups()


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``Deduplicator.groups`` for a DataFrame, staging it as Parquet for the stream to read."""
    spark = docs.sparkSession
    with temporary_folder(spark, "dedup-input") as temp_dir:
        staging_uri = (temp_dir / "documents").uri
        docs.select(F.col("doc_id").cast("long"), corpus.text()).write.parquet(
            staging_uri
        )
        return find_duplicate_groups_in_files(spark, staging_uri)


def _with_file_locator(df: DataFrame) -> DataFrame:
    locator = F.struct("_metadata.file_path", "_metadata.row_index").alias("locator")
    normalised_text = F.regexp_replace(corpus.text(), _IRREGULAR_WHITESPACE, " ").alias(
        "text"
    )
    return df.select("doc_id", locator, normalised_text)


def _with_hash_collisions(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``collision``: the candidate's text, if it differs from the first seen with that digest."""
    originals = texts.toDF("witness", "original")
    pairs = candidates.join(texts, "locator", "left").join(originals, "witness", "left")
    text, original = F.col("text"), F.col("original")
    missing_locator = F.when(text.isNull(), F.col("locator")).when(
        original.isNull(), F.col("witness")
    )
    error = F.raise_error(
        F.concat(F.lit("a text is gone from "), missing_locator["file_path"])
    )
    collision = F.when(missing_locator.isNotNull(), error).when(text != original, text)
    return pairs.withColumn("collision", collision)


def _materialise(df: DataFrame, folder: Folder) -> DataFrame:
    """Write and reload in the folder's session, which unlike a stream's can split skewed partitions."""
    df.write.parquet(folder.uri)
    return folder.read_parquet(df.schema)
