"""Cluster runtime helpers: shared scratch space, checkpointing and size-checked broadcasts.

Intermediate results are written to ``spark.checkpoint.dir``, which all executors share, so they
survive executor loss.
"""

from __future__ import annotations

import math
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yearbook.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 32 * 1024 * 1024

_SETTINGS_LOCK = threading.RLock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    Only a local session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="yearbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_child(
        _generate_unique_name(label)
    )


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[Folder]:
    """Create an empty folder in shared storage that is deleted when the ``with`` block exits."""
    return Folder(spark, get_checkpoint_dir(spark)).working_child(
        _generate_unique_name(label)
    )


def _generate_unique_name(label: str) -> str:
    return f"yearbook-{label}-{uuid.uuid4().hex}"


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Compute a reduced result once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str, *partition_by: str) -> DataFrame:
    """Write a large result to Parquet and read it back, so downstream scans can be pruned."""
    folder = create_scratch_folder(rows.sparkSession, label) / "rows"
    rows.write.partitionBy(*partition_by).parquet(folder.uri)
    return folder.read_parquet(rows.schema)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach named aggregate metrics to ``rows``, to be collected during the next action."""
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_cols), observation


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if its measured size is within the limit.

    Spark cannot tell at planning time that an aggregate of a large table is small, and would
    shuffle the other side first. Inputs above the limit fall back to a regular shuffle join.
    """
    observed_df, metrics = observe_metrics(
        rows, bytes=F.sum(F.octet_length(F.to_json(F.struct("*"))))
    )
    checkpointed_df = checkpoint_result(observed_df)
    return (
        F.broadcast(checkpointed_df)
        if (metrics.get["bytes"] or 0) <= max_bytes
        else checkpointed_df
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    JSON compresses so well that a single split can take minutes to parse. Scans with enough
    splits, which includes any large scan, are not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )


def repartition_by_row_count(
    rows: DataFrame, row_count: int, rows_per_task: int, *keys: str
) -> DataFrame:
    """Repartition up to ``row_count`` rows by key, targeting ``rows_per_task`` per partition.

    Spark sizes tasks by compressed bytes, which is a poor estimate of aggregation memory usage.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(parallelism, math.ceil(row_count / rows_per_task)), *keys
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need NumPy and Arrow installed, but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
