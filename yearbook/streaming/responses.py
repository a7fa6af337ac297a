"""Streaming jobs over API page responses. Each stores its checkpoint and table under ``home``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from yearbook.operators import pages
from yearbook.operators.skew import prepare_for_skew_join
from yearbook.runtime import (
    observe_metrics,
    checkpoint_result,
    repartition_for_parallelism,
)
from yearbook.schemas import ATTEMPT_KEY, PAGE_KEY, Table
from yearbook.sources.folder import Folder
from yearbook.sources.layers import create_partition_overwrite_writer
from yearbook.streaming.control import start
from yearbook.streaming.keyed_table import RunningAggregate

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        "requests": "bigint",
        "timeouts": "bigint",
        "http_errors": "bigint",
    },
    unique=(("window_start",),),
)

COMPLETE_ATTEMPTS = Table(
    "complete_attempts",
    {
        "indicator_id": "string",
        "run_date": "date",
        "attempt": "int",
        "page_count": "bigint",
        "record_count": "bigint",
        "completed_at": "timestamp_ntz",
    },
    unique=(ATTEMPT_KEY,),
)


class FetchHealth(RunningAggregate):
    """Counts requests, timeouts and HTTP errors per 15-minute tumbling window.

    Duplicates can arrive arbitrarily late, so the deduplication state retains every request key.
    Response bodies are not read, so even a heavily duplicated key shuffles little data to its task.
    """

    table = FETCH_HEALTH

    def aggregate(self, df: DataFrame) -> DataFrame:
        status = F.col("http_status")
        requests = df.select(*PAGE_KEY, "fetched_at", status).dropDuplicates(
            list(PAGE_KEY)
        )
        window_counts = requests.groupBy(F.window("fetched_at", "15 minutes")).agg(
            F.count("*").alias("requests"),
            F.count_if(status.isNull()).alias("timeouts"),
            F.count_if(status >= pages.FIRST_ERROR_STATUS).alias("http_errors"),
        )
        return window_counts.withColumn("window_start", F.col("window.start"))


@dataclass(frozen=True)
class CompleteAttempts:
    """Appends each extraction attempt to a table in the batch where its last missing page arrives.

    Received pages are tracked in a ledger table with one narrow row per page. The ledger is joined
    rather than collected per attempt, so an attempt can have any number of pages. Each batch writes
    only to partitions with its own batch ID, which makes replays idempotent.
    """

    home: Folder

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        return start(responses.writeStream.foreachBatch(self._store), self.home, every)

    def read(self) -> DataFrame:
        table_folder = self.home / "table"
        if not table_folder.exists():
            return COMPLETE_ATTEMPTS.empty(table_folder.spark)
        return table_folder.read_parquet(COMPLETE_ATTEMPTS.schema).drop("batch")

    def _store(self, responses: DataFrame, batch_id: int) -> None:
        ledger = self._enter_in_ledger(
            pages.inspect_pages(repartition_for_parallelism(responses, *PAGE_KEY)),
            batch_id,
        )
        affected_attempts = (
            ledger.filter(F.col("batch") == batch_id).select(*ATTEMPT_KEY).distinct()
        )
        # Duplicate pages differ only in batch ID, so per-column minimums give the first occurrence.
        deduplicated_pages = (
            ledger.join(
                prepare_for_skew_join(affected_attempts), list(ATTEMPT_KEY), "left_semi"
            )
            .groupBy(*PAGE_KEY)
            .agg(
                *(
                    F.min(name).alias(name)
                    for name in ledger.columns
                    if name not in PAGE_KEY
                )
            )
        )
        complete_attempts = pages.get_complete_attempts(
            checkpoint_result(deduplicated_pages), F.max("batch").alias("batch")
        )
        newly_completed_df = COMPLETE_ATTEMPTS.conform(
            complete_attempts.filter(F.col("batch") == batch_id)
        )
        newly_completed_df.write.mode("overwrite").parquet(
            (self.home / "table" / f"batch={batch_id}").uri
        )

    def _enter_in_ledger(self, batch_pages: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's pages and read back their run date partitions without listing others."""
        folder = self.home / "ledger"
        entries = batch_pages.withColumn("batch", F.lit(batch_id).cast("bigint"))
        observed_df, observation = observe_metrics(
            entries, days=F.collect_set(F.col("run_date").cast("string"))
        )
        create_partition_overwrite_writer(observed_df, "run_date", "batch").parquet(
            folder.uri
        )
        partition_paths = [
            (folder / f"run_date={day}").uri for day in observation.get["days"]
        ]
        reader = self.home.spark.read.schema(entries.schema).option(
            "basePath", folder.uri
        )
        return reader.parquet(*partition_paths)
