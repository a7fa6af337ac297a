"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from yearbook.runtime import default_settings
from yearbook.sources.folder import Folder

# State grows with the number of cells, so it is kept on disk rather than on the executors' heaps.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class SnapshotReplacedError(Exception):
    """A snapshot was overwritten after being read by a stream, which cannot retract rows."""


def start(writer: DataStreamWriter, home: Folder, every: str | None) -> StreamingQuery:
    """Start or resume a streaming query, checkpointing its progress and state under ``home``.

    With a trigger interval such as ``"10 minutes"``, the query runs until stopped. Otherwise it
    processes the available files and terminates.
    """
    check_snapshots_not_replaced(home)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with default_settings(home.spark, STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=(home / "checkpoint").uri
        )


def check_snapshots_not_replaced(home: Folder) -> None:
    """Raise ``SnapshotReplacedError`` if a raw partition exists but its processed files do not.

    Processed files are listed in the checkpoint's source log. Only one file per day is checked.
    """
    source_log = home / "checkpoint/sources/0"
    if not source_log.names():
        return
    entries = home.spark.read.schema("path string, batchId long").json(source_log.uri)
    partition_path = F.regexp_extract(
        "path", r"\A(.*/year=\d+/month=\d+/day=\d+)/[^/]+\z", 1
    ).alias("day")
    earliest_files = (
        entries.groupBy(partition_path)
        .agg(F.min_by("path", "batchId"))
        .filter(F.col("day") != "")
    )
    for row in earliest_files.collect():
        folder, file = (Folder(home.spark, unquote(uri)) for uri in row)
        if folder.exists() and not file.exists():
            raise SnapshotReplacedError(
                f"{folder} was landed again after the stream in {home} had read it; "
                "start the stream in a new folder to rebuild its table"
            )


def get_unique_batch_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the current batch that is unique across queries and stable on replay."""
    return f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}/{batch_id}"


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
