"""A Parquet upsert sink for streams that emit the latest state of changed keys."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.operators.merge import union_all
from yearbook.schemas import Table
from yearbook.sources.folder import Folder
from yearbook.sources.versions import VersionLog
from yearbook.streaming.control import check_snapshots_not_replaced, start


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per primary key, using null-safe key matching.

    To avoid a full rewrite for every batch, however small, each batch is written to its own folder
    and readers select the latest row per key. Folders are compacted into one only when their count
    would exceed ``max_folders``.
    """

    root: Folder
    table: Table
    max_folders: int = 16

    def upsert(self, df: DataFrame) -> None:
        """Atomically insert or update rows. Replaying the last upsert is idempotent."""
        versions = VersionLog(self.root)
        latest_version = versions.latest()
        folders = self._folders(latest_version)
        df = self.table.conform(df)
        if len(folders) >= self.max_folders:
            folders, df = [], self._newest([*map(self._read_folder, folders), df])
        folder = versions.new_folder_name(latest_version + 1)
        df.write.parquet((self.root / folder).uri)
        versions.publish(latest_version + 1, {"folders": [*folders, folder]})

    def read(self) -> DataFrame:
        batches = [
            self._read_folder(name)
            for name in self._folders(VersionLog(self.root).latest())
        ]
        return self._newest(batches) if batches else self.table.empty(self.root.spark)

    def _folders(self, version_number: int) -> list[str]:
        return (
            VersionLog(self.root).read(version_number)["folders"]
            if version_number
            else []
        )

    def _read_folder(self, name: str) -> DataFrame:
        return (self.root / name).read_parquet(self.table.schema)

    def _newest(self, batches_oldest_first: Sequence[DataFrame]) -> DataFrame:
        if len(batches_oldest_first) == 1:
            return batches_oldest_first[0]
        key_cols = self.table.unique[0]
        df = union_all(
            batch.withColumn("_part", F.lit(i))
            for i, batch in enumerate(batches_oldest_first)
        )
        value_cols = (name for name in self.table.columns if name not in key_cols)
        latest_values = (F.max_by(name, "_part").alias(name) for name in value_cols)
        return self.table.conform(df.groupBy(*key_cols).agg(*latest_values))


@dataclass(frozen=True)
class RunningAggregate(ABC):
    """A streaming aggregation whose changed groups are upserted into a table after each batch."""

    home: Folder
    table: ClassVar[Table]

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input stream by the table's key."""

    def start(self, df: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = self.aggregate(df).writeStream.outputMode("update")
        return start(writer.foreachBatch(self._store), self.home, every)

    def read(self) -> DataFrame:
        return self._stored.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            check_snapshots_not_replaced(self.home)
        self._stored.upsert(updates_df)

    @property
    def _stored(self) -> KeyedTable:
        return KeyedTable(self.home / "table", self.table)
