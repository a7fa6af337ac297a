"""Export the star schema to a SQL database for tools that cannot read Parquet."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import SparkSession

from yearbook.operators import constraints
from yearbook.schemas import FACT, STAR_TABLES, Star
from yearbook.sources import jdbc
from yearbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportReport:
    """The exported warehouse version and the row count of each table."""

    version: int
    row_counts: dict[str, int]


def export_star(warehouse: Warehouse, options: Mapping[str, str]) -> ExportReport:
    """Atomically replace the rows of all four database tables with one warehouse version.

    Missing tables are created with the star schema's keys and length limits. Executors write to
    staging tables that are created for this run and dropped afterwards, and a single transaction
    copies their rows to the target tables. If the job fails or is interrupted, the previous export
    stays intact and the job is safe to rerun.
    """
    database = jdbc.Database(warehouse.spark, options)
    version = warehouse.version()
    suffix = uuid.uuid4().hex[:12]
    row_counts = {}
    inserts = []
    log.info("exporting version %d to %s", version.number, database)
    with ExitStack() as cleanup:
        for table, df in warehouse.read(version).items():
            if table.max_lengths:
                # An imported table may contain overlong strings, which the database could
                # silently truncate.
                constraints.enforce(constraints.count_length_violations(df, table))
            database.create(table)
            staging_table = f"{table.name}_{suffix}"
            jdbc.write(
                table.empty(warehouse.spark),
                {**options, "dbtable": staging_table},
                "error",
            )
            cleanup.callback(database.execute, f"DROP TABLE {staging_table}")
            row_counts[table.name] = jdbc.replace(
                df, {**options, "dbtable": staging_table}
            )
            inserts.append(database.insert_statement(table, staging_table))
        database.execute(
            *(f"DELETE FROM {table.name}" for table in reversed(STAR_TABLES)), *inserts
        )
    report = ExportReport(version.number, row_counts)
    log.info("%s", report)
    return report


def read_export(spark: SparkSession, options: Mapping[str, str]) -> Star:
    """Read the four exported tables over JDBC. Facts are read in parallel, partitioned by year."""
    return {
        table: jdbc.read(
            spark, table, {**options, "dbtable": table.name}, partition_column
        )
        for table, partition_column in (
            dict.fromkeys(FACT.parents) | {FACT: "time_key"}
        ).items()
    }
