"""The staging table, which holds one batch of cleaned rows for loading into the star schema."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yearbook.operators import constraints
from yearbook.schemas import STAGING
from yearbook.sources import jdbc
from yearbook.sources.folder import Folder

log = logging.getLogger(__name__)


class Staging(ABC):
    """A table of cleaned rows that allows duplicates and enforces only string length limits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the staged rows."""

    @abstractmethod
    def create(self) -> None:
        """Create the table if it does not exist."""

    @abstractmethod
    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table without checking lengths. Use ``replace`` for unvalidated rows."""

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self.overwrite(STAGING.empty(self.spark))

    def replace(self, df: DataFrame, counts: tuple[int, int] | None = None) -> int:
        """Validate ``df``, overwrite the table with it and return the row count.

        Excess trailing spaces are trimmed. Any other length violation raises
        ``ConstraintViolationError`` and leaves the table empty, so that a later load cannot pick up
        a stale batch. Pass precomputed ``counts`` (total rows, overlong rows) to avoid a scan.
        """
        overlong_count_expr = F.count_if(constraints.is_overlong(STAGING))
        row_count, overlong_count = (
            counts or df.agg(F.count("*"), overlong_count_expr).first()
        )
        if overlong_count:
            self.clear()
            constraints.enforce(constraints.count_row_violations(df, STAGING))
        self.overwrite(constraints.trim_to_length_limits(df, STAGING))
        log.info("staged %d rows", row_count)
        return row_count


class ParquetStaging(Staging):
    """A Parquet staging table in its own subfolder of ``parent``."""

    def __init__(self, parent: Folder):
        super().__init__(parent.spark)
        self.folder = parent / STAGING.name

    def read(self) -> DataFrame:
        return self.folder.read_parquet(STAGING.schema)

    def create(self) -> None:
        STAGING.empty(self.spark).write.mode("ignore").parquet(self.folder.uri)

    def overwrite(self, df: DataFrame) -> None:
        STAGING.conform(df).write.mode("overwrite").parquet(self.folder.uri)


class JdbcStaging(Staging):
    """A staging table in a SQL database, written in batches of 5,000 rows.

    ``options`` are Spark JDBC options. Only ``url`` is required; ``dbtable`` overrides the table.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        super().__init__(spark)
        self.options = jdbc.with_defaults({"dbtable": STAGING.name, **options})

    def read(self) -> DataFrame:
        return jdbc.read(self.spark, STAGING, self.options, "year")

    def create(self) -> None:
        jdbc.write(STAGING.empty(self.spark), self.options, "ignore")

    def overwrite(self, df: DataFrame) -> None:
        jdbc.replace(STAGING.conform(df), self.options)
