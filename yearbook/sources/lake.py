"""Data lake layout: all datasets that the jobs store under a single root."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.functions.dates import as_day, timestamp_ntz_literal
from yearbook.operators.merge import union_all
from yearbook.runtime import checkpoint_result
from yearbook.schemas import ANALYTICS, FACT, PROCESSED
from yearbook.sources.folder import Folder
from yearbook.sources.layers import (
    JSON_COMPRESSION,
    ExtractLayer,
    RawLayer,
    ResponseLog,
    RunLayer,
    YearLayer,
)
from yearbook.sources.mirror import RawMirror
from yearbook.sources.staging import ParquetStaging, Staging
from yearbook.sources.versions import VersionLog
from yearbook.sources.warehouse import Warehouse


class Lake:
    """The data layers, staging and star schema under ``root``, which is any URI Spark can write."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        staging: Staging | None = None,
        raw_compression: str = JSON_COMPRESSION,
    ):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.responses = ResponseLog(self.root / "responses")
        self.extracts = ExtractLayer(self.root / "extracts")
        self.raw = RawLayer(self.root / "raw", raw_compression)
        self.mirror = RawMirror(self.root / "raw_mirror", self.raw)
        self.processed = RunLayer(self.root / "processed", PROCESSED)
        self.analytics = RunLayer(self.root / "analytics", ANALYTICS)
        self.by_year = YearLayer(self.root / "processed_by_year")
        self.value_history = self.root / "value_history"
        self.quarantine = self.root / "quarantine"
        self.archive_problems = self.root / "archive_problems"
        self.streams = self.root / "streams"
        self.staging = staging or ParquetStaging(self.root)
        self.warehouse = Warehouse(self.root / "star")

    def extract_audit(self, run_date: date | str) -> Folder:
        """Return the audit folder where a run records which extractions were complete."""
        return self.root / "extract_audit" / f"run={as_day(run_date)}"

    def create_warehouse(self) -> None:
        """Create any missing staging and star schema tables, preserving existing rows."""
        self.staging.create()
        self.warehouse.create()

    def store_sizes(self, load_time: datetime) -> DataFrame:
        """Return the current ``row_count`` of each layer and star schema table by ``store_name``.

        For the fact table, ``stamped_rows`` counts the rows upserted by the load at ``load_time``.
        """
        layers = {
            "raw": (self.raw.root, self.raw.read),
            "processed": (self.processed.root, self.processed.read_runs),
            "analytics": (self.analytics.root, self.analytics.read_runs),
        }
        empty_df = self.spark.range(0)
        stores = {
            name: read() if root.exists() else empty_df
            for name, (root, read) in layers.items()
        }
        stores |= {table.name: df for table, df in self.warehouse.read().items()}
        upserted_counts = {
            FACT.name: F.count_if(
                F.col("loaded_at") == timestamp_ntz_literal(load_time)
            )
        }
        count_dfs = (
            df.agg(
                F.lit(name).alias("store_name"),
                F.count("*").alias("row_count"),
                upserted_counts.get(name, F.lit(None))
                .cast("bigint")
                .alias("stamped_rows"),
            )
            for name, df in stores.items()
        )
        return checkpoint_result(union_all(count_dfs))

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """List superseded and orphaned folders of the star schema, mirror and streaming tables.

        Nothing is deleted here, since a retention policy must decide how far readers may lag.
        """
        stream_dirs = [self.streams / name for name in self.streams.names()]
        roots = [
            self.mirror.root,
            *(
                stream_dir / name
                for stream_dir in stream_dirs
                for name in stream_dir.names()
            ),
        ]
        unused_paths = [
            path for root in roots for path in VersionLog(root).unused(keep_versions)
        ]
        return self.warehouse.unused_folders(keep_versions) + unused_paths
