"""JDBC bulk reads, writes and transactions, with connection options from session settings."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from yearbook.schemas import Table

log = logging.getLogger(__name__)

MAX_WRITE_ATTEMPTS = 3

# Session settings with this prefix, such as ``url`` and ``user``, are used as Spark JDBC options.
SETTINGS_PREFIX = "spark.yearbook.jdbc."

# Tables are truncated rather than dropped, which preserves their definition, grants and indexes.
# ``numpartitions`` limits the number of concurrent connections.
DEFAULT_OPTIONS = {
    "batchsize": "5000",
    "fetchsize": "5000",
    "numpartitions": "8",
    "truncate": "true",
}


def options_from_settings(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options configured on the session, if any."""
    return {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }


def with_defaults(options: Mapping[str, str]) -> dict[str, str]:
    return {
        **DEFAULT_OPTIONS,
        **{name.lower(): value for name, value in options.items()},
    }


def write(rows: DataFrame, options: Mapping[str, str], mode: str) -> None:
    rows.write.format("jdbc").options(**with_defaults(options)).mode(mode).save()


def read(
    spark: SparkSession,
    table: Table,
    options: Mapping[str, str],
    year: str | None = None,
) -> DataFrame:
    """Read a table, partitioned by the ``year`` column if given. The bounds do not filter rows."""
    partition_options = (
        {"partitioncolumn": year, "lowerbound": "1960", "upperbound": "2040"}
        if year
        else {}
    )
    read_options = {
        "prefertimestampntz": "true",
        **partition_options,
        **with_defaults(options),
    }
    return table.conform(spark.read.format("jdbc").options(**read_options).load())


def count(spark: SparkSession, options: Mapping[str, str]) -> int:
    """Return a table's row count, pushing the query down to the database."""
    options = with_defaults(options)
    query = f"SELECT COUNT(*) AS row_count FROM {options.pop('dbtable')}"
    return int(
        spark.read.format("jdbc").options(**options, query=query).load().first()[0]
    )


def replace(rows: DataFrame, options: Mapping[str, str]) -> int:
    """Overwrite a table with ``rows`` and return the row count.

    Tasks commit independently, so losing an executor just after a commit makes the retried task
    insert duplicates. The row count is therefore verified and the write is retried on a mismatch.
    """
    expected_count = rows.count()
    for _ in range(MAX_WRITE_ATTEMPTS):
        write(rows, options, "overwrite")
        actual_count = count(rows.sparkSession, options)
        if actual_count == expected_count:
            return actual_count
        log.warning(
            "%s holds %d rows instead of %d",
            options["dbtable"],
            actual_count,
            expected_count,
        )
    raise RuntimeError(
        f"{options['dbtable']} does not hold the rows that were written to it"
    )


class Database:
    """Executes SQL statements using Spark's JDBC connection factory and dialect."""

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        self.spark = spark
        self.options = with_defaults(options)
        self._dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.options["url"]
        )
        self._jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    def __str__(self) -> str:
        """Return the JDBC URL without the parts that may contain credentials."""
        return re.split("[?;]", self.options["url"])[0].rpartition("@")[2]

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect("none")) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def create(self, table: Table) -> None:
        """Create a table with its key, NOT NULL and length constraints if it does not exist."""
        with closing(self._connect(table.name)) as connection:
            if self._jdbc.JdbcUtils.tableExists(
                connection, self._options_for(table.name)
            ):
                return
        primary_key, *unique_keys = (self._quoted(*keys) for keys in table.unique)
        clauses = []
        for name in table.columns:
            not_null_clause = " NOT NULL" if name in table.required else ""
            clauses.append(
                f"{self._quoted(name)} {self._type(table, name)}{not_null_clause}"
            )
        clauses += [
            f"PRIMARY KEY ({primary_key})",
            *(f"UNIQUE ({keys})" for keys in unique_keys),
        ]
        for parent in table.parents:
            key = self._quoted(parent.key)
            clauses.append(
                f"FOREIGN KEY ({key}) REFERENCES {parent.name}({key}) ON DELETE CASCADE"
            )
        self.execute(f"CREATE TABLE {table.name} ({', '.join(clauses)})")

    def insert_statement(self, table: Table, source_table: str) -> str:
        """Build an INSERT ... SELECT from a Spark-created table, casting to the target types."""
        cast_exprs = (
            f"CAST({self._quoted(n)} AS {self._type(table, n)})" for n in table.columns
        )
        target = f"{table.name} ({self._quoted(*table.columns)})"
        return (
            f"INSERT INTO {target} SELECT {', '.join(cast_exprs)} FROM {source_table}"
        )

    def _quoted(self, *names: str) -> str:
        return ", ".join(map(self._dialect.quoteIdentifier, names))

    def _type(self, table: Table, name: str) -> str:
        for candidate_table in (table, *table.parents):
            if name in candidate_table.max_lengths:
                return f"VARCHAR({candidate_table.max_lengths[name]})"
        dtype = self.spark._jvm.org.apache.spark.sql.types.DataType.fromDDL(
            table.columns[name]
        )
        return self._jdbc.JdbcUtils.getJdbcType(
            dtype, self._dialect
        ).databaseTypeDefinition()

    def _options_for(self, table: str):
        options = self.spark._jvm.PythonUtils.toScalaMap(
            {**self.options, "dbtable": table}
        )
        return self._jdbc.JdbcOptionsInWrite(options)

    def _connect(self, table: str):
        return self._dialect.createConnectionFactory(self._options_for(table)).apply(-1)
