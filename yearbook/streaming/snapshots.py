"""Streaming queries over raw records. Each stores its checkpoint and table in a ``home`` folder.

Snapshots can arrive days late and late rows must not be dropped, so there are no watermarks.
Results use sums, minima and maxima, which do not depend on arrival order or batch boundaries.

Processed rows cannot be retracted, so replacing a snapshot fails any stream that has read it with
``SnapshotReplacedError``: before the next batch is written, or on restart for append-only streams.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.operators import cleaning, constraints, star, summaries
from yearbook.operators.merge import get_max_per_key
from yearbook.plans.load import load
from yearbook.schemas import (
    ANALYTICS,
    OBSERVATION_KEY,
    DATED_OBSERVATIONS,
    DIM_COUNTRY,
    DIM_INDICATOR,
    STAGING,
    Table,
)
from yearbook.sources.folder import Folder
from yearbook.sources.staging import ParquetStaging
from yearbook.sources.tables import BATCH_BYTES
from yearbook.sources.warehouse import Warehouse
from yearbook.streaming.control import (
    get_unique_batch_name,
    check_snapshots_not_replaced,
    start,
)
from yearbook.streaming.keyed_table import KeyedTable, RunningAggregate

# Warehouse metadata key that records the last committed micro-batch.
LAST_BATCH_MARKER = "last_streamed_batch"

LATEST_VALUES = Table(
    "latest_values",
    {
        "indicator_id": "string",
        "country_iso3": "string",
        "year": "int",
        "gdp_usd": "double",
        "first_seen": "date",
        "last_seen": "date",
    },
    unique=(OBSERVATION_KEY,),
)

STREAMED_NAMES = Table(
    "streamed_names",
    {"country_key": "string", "country_name": "string"},
    unique=(("country_key",),),
)


@dataclass(frozen=True)
class CleanedSnapshots:
    """Appends cleaned rows exactly once to a Parquet table partitioned by ``ingest_date``."""

    home: Folder

    def start(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        return _append_by_day(cleaning.clean(records, "ingest_date"), self.home, every)

    def read(self) -> DataFrame:
        return DATED_OBSERVATIONS.conform(
            _read_file_sink(self.home, DATED_OBSERVATIONS.schema)
        )


class CountryAverages(RunningAggregate):
    """Maintains running country averages. The state is one sum and count per country."""

    table = ANALYTICS

    def aggregate(self, records: DataFrame) -> DataFrame:
        return summaries.compute_country_averages(cleaning.clean(records))


class LatestValues(RunningAggregate):
    """Tracks each observation's latest value by ``ingest_date``, or null if it was withdrawn."""

    table = LATEST_VALUES

    def aggregate(self, records: DataFrame) -> DataFrame:
        observations_df = cleaning.drop_null_keys(
            cleaning.parse_observations(records, "ingest_date"), *OBSERVATION_KEY
        )
        latest = F.max(F.struct("ingest_date", "gdp_usd"))
        return observations_df.groupBy(*OBSERVATION_KEY).agg(
            latest["gdp_usd"].alias("gdp_usd"),
            F.min("ingest_date").alias("first_seen"),
            latest["ingest_date"].alias("last_seen"),
        )


@dataclass(frozen=True)
class StarLoader:
    """Incrementally loads the star schema to match a single load of all records streamed so far.

    The streaming state holds the maximum value per observation key, and a small auxiliary table
    holds the maximum name per country. Each micro-batch loads the maxima for the affected keys.
    Replays of a committed batch are skipped. ``clock`` returns each batch's load timestamp.

    A batch rewrites only the fact buckets that contain its indicators. By default, the bucket
    count (``fact_buckets``) is derived from the size of the fact table.
    """

    home: Folder
    warehouse: Warehouse
    clock: Callable[[], datetime]
    fact_buckets: int | None = None

    def batch_bytes(self, backlog_bytes: int) -> int:
        """Return the batch size in bytes for a backlog, limiting reprocessing after a failure.

        A batch may rewrite the entire fact table, so it is at least as big, up to ``BATCH_BYTES``.
        """
        return min(
            max(self.warehouse.fact_bytes(), backlog_bytes // 16, 1), BATCH_BYTES
        )

    def start(
        self, records: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the load query and a quarantine query for rows that could violate constraints."""
        self.warehouse.create()
        is_overlong = constraints.is_overlong(STAGING)
        is_invalid = is_overlong | F.isnull("country_name")
        reason = F.when(is_overlong, "overlong_text").otherwise("missing_name")
        observations_df = cleaning.parse_observations(records, "ingest_date")
        quarantined_df = cleaning.drop_null_values(
            observations_df.filter(is_invalid)
        ).withColumn("reason", reason)
        valid_df = cleaning.drop_null_values(observations_df.filter(~is_invalid))

        # One row per observation key (null name) and per code/name pair (null year and indicator).
        max_values_df = (
            constraints.trim_to_length_limits(valid_df, STAGING)
            .groupingSets(
                [OBSERVATION_KEY, summaries.COUNTRY_COLUMNS],
                *OBSERVATION_KEY,
                "country_name",
            )
            .agg(F.max("gdp_usd").alias("gdp_usd"))
        )
        writer = max_values_df.writeStream.outputMode("update").foreachBatch(self._load)
        quarantine_dir = self.home / "quarantine"
        return [
            start(writer, self.home, every),
            _append_by_day(quarantined_df, quarantine_dir, every),
        ]

    def read_quarantine(self) -> DataFrame:
        """Return the quarantined rows, each with its rejection ``reason``."""
        schema = f"{DATED_OBSERVATIONS.schema}, reason string"
        return _read_file_sink(self.home / "quarantine", schema)

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id:
            check_snapshots_not_replaced(self.home)
        # Spark commits state while computing a batch, so replays must be materialized too.
        staging = ParquetStaging(self.home)
        staging.overwrite(batch_df)
        batch_name = get_unique_batch_name(self.home.spark, batch_id)
        if self.warehouse.version().marks.get(LAST_BATCH_MARKER) == batch_name:
            return
        batch_tables = star.build_batch_star(staging.read(), self.clock())
        names_table = KeyedTable(self.home / STREAMED_NAMES.name, STREAMED_NAMES)
        candidate_names_df = names_table.read().unionByName(batch_tables[DIM_COUNTRY])
        names_table.upsert(
            get_max_per_key(candidate_names_df, ["country_key"], "country_name")
        )
        transaction = self.warehouse.begin_for(
            batch_tables[DIM_INDICATOR], self.fact_buckets
        )
        load(
            transaction,
            {**batch_tables, DIM_COUNTRY: names_table.read()},
            {LAST_BATCH_MARKER: batch_name},
        )


def _append_by_day(df: DataFrame, home: Folder, every: str | None) -> StreamingQuery:
    writer = df.writeStream.format("parquet").partitionBy("ingest_date")
    return start(writer.option("path", (home / "table").uri), home, every)


def _read_file_sink(home: Folder, schema: str) -> DataFrame:
    """Read the file sink using Spark's metadata log, which excludes files from failed tasks."""
    return (home / "table").read_parquet(schema)
