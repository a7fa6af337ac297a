"""Date-partitioned lake layers: extracts and raw snapshots as JSON, and results as Parquet.

JSON is stored as compressed JSON Lines with a maximum number of records per file, so that a single
day can be written and read in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from yearbook.functions import documents
from yearbook.functions.dates import (
    DATE_PARTITION_WIDTHS,
    as_day,
    date_partition_values,
)
from yearbook.runtime import default_settings, observe_metrics
from yearbook.schemas import API_PAGES, DATED_OBSERVATIONS, RECORD, Table
from yearbook.sources.folder import Folder

# Pass ``spark.readStream`` to read a layer as a stream.
Reader = DataFrameReader | DataStreamReader

# Every record repeats its keys and titles, so uncompressed JSON is many times the size of its data.
JSON_COMPRESSION = "gzip"
# Gzip is not splittable, so a large daily partition needs multiple files.
LINES_PER_FILE = 250_000

# Concurrent writers keep a file open per partition, which avoids a sort by date and its spill.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def create_partition_overwrite_writer(
    rows: DataFrame, *columns: str
) -> DataFrameWriter:
    """Return a writer that, on commit, overwrites only the partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*columns)


def _with_blank_lines(lines: DataFrame, days: Sequence[date]) -> DataFrame:
    """Add a blank (day, text) row per day, so that days without records are also overwritten."""
    day_col = F.explode(F.array(*map(F.lit, days)).cast("array<date>"))
    return lines.union(lines.sparkSession.range(0, 1, 1, 1).select(day_col, F.lit("")))


def _write_lines(writer: DataFrameWriter, root: Folder, compression: str) -> None:
    with default_settings(root.spark, _CONCURRENT_WRITER_SETTINGS):
        writer.option("maxRecordsPerFile", LINES_PER_FILE).text(root.uri, compression)


@dataclass(frozen=True)
class ResponseLog:
    """Append-only Parquet log of API responses, partitioned by run date and attempt."""

    root: Folder

    def next_attempt(self, run_date: date) -> int:
        """Return the next attempt number for the run date."""
        existing_attempts = (self.root / f"run_date={run_date}").partitions("attempt")
        return max(map(int, existing_attempts), default=0) + 1

    def append(self, responses: DataFrame, run_date: date, attempt: int) -> None:
        folder = self.root / f"run_date={run_date}" / f"attempt={attempt}"
        responses.write.mode("append").parquet(folder.uri)

    def read(self, reader: Reader | None = None) -> DataFrame:
        reader = reader or self.root.spark.read
        return API_PAGES.conform(reader.schema(API_PAGES.schema).parquet(self.root.uri))

    def read_run(self, run_date: date) -> DataFrame:
        """Read the responses for one run date without listing other partitions."""
        reader = self.root.spark.read.schema(API_PAGES.schema).option(
            "basePath", self.root.uri
        )
        return API_PAGES.conform(
            reader.parquet((self.root / f"run_date={run_date}").uri)
        )


@dataclass(frozen=True)
class ExtractLayer:
    """Extracted records awaiting landing, with their feed positions, partitioned by run date."""

    root: Folder
    compression: str = JSON_COMPRESSION

    def save(self, records: DataFrame, days: Sequence[date]) -> None:
        """Overwrite the given run dates with ``records``, whose ``record`` column is JSON text."""
        position = F.to_json(F.struct("indicator_id", "page", "record_number"))
        line = F.concat(
            F.lit('{"place":'), position, F.lit(',"record":'), "record", F.lit("}")
        )
        lines = _with_blank_lines(records.select("run_date", line.alias("line")), days)
        _write_lines(
            create_partition_overwrite_writer(lines, "run_date"),
            self.root,
            self.compression,
        )

    def read(self, days: Sequence[date]) -> DataFrame:
        """Read the given run dates. Raises ``FileNotFoundError`` if any partition is missing."""
        for day in days:
            if not (self.root / f"run_date={day}").exists():
                raise FileNotFoundError(f"no extract of {day} in {self.root}")
        schema = """place struct<indicator_id: string, page: int, record_number: int>,
                    record string, run_date date"""
        lines = self.root.spark.read.schema(schema).json(self.root.uri, mode="FAILFAST")
        return lines.filter(F.col("run_date").isin(list(days))).select(
            "place.indicator_id",
            "run_date",
            "place.page",
            "place.record_number",
            "record",
        )


@dataclass(frozen=True)
class RawLayer:
    """Full raw snapshots, partitioned as ``year=YYYY/month=MM/day=DD``.

    ``compression`` is a Spark text codec or ``none``. Partitions may use different codecs.
    """

    root: Folder
    compression: str = JSON_COMPRESSION

    _SCHEMA = f"{RECORD.schema}, _corrupt_record string, year int, month int, day int"

    def land(self, records: DataFrame, days: Sequence[date] = ()) -> None:
        """Overwrite the partitions in ``records``, plus the given ``days`` even if they are empty.

        ``records`` must have an ``ingest_date`` column and a ``record`` column of single-line JSON.
        """
        lines = _with_blank_lines(records.select("ingest_date", "record"), days)
        output_df = lines.withColumns(date_partition_values(F.col("ingest_date"))).drop(
            "ingest_date"
        )
        _write_lines(
            create_partition_overwrite_writer(output_df, *DATE_PARTITION_WIDTHS),
            self.root,
            self.compression,
        )

    def add(self, records: DataFrame) -> None:
        """Append ``records`` (same schema as for ``land``) without modifying existing files."""
        output_df = records.withColumns(
            date_partition_values(F.col("ingest_date"))
        ).select("record", *DATE_PARTITION_WIDTHS)
        writer = output_df.write.mode("append").partitionBy(*DATE_PARTITION_WIDTHS)
        _write_lines(writer, self.root, self.compression)

    def land_rows(self, rows: DataFrame) -> None:
        """Land typed rows, serializing all columns except ``ingest_date`` as the JSON record."""
        fields = F.struct(*(name for name in rows.columns if name != "ingest_date"))
        self.land(
            rows.withColumn("record", F.to_json(fields, {"ignoreNullFields": "false"}))
        )

    def landings(self) -> dict[date, str]:
        """Map each day to a fingerprint that changes on every overwrite or append.

        Spark includes the write ID in every file name, so one name identifies the whole write.
        """
        folders = {
            date(int(year), int(month), int(day)): folder
            for year, year_folder in self.root.partitions("year").items()
            for month, month_folder in year_folder.partitions("month").items()
            for day, folder in month_folder.partitions("day").items()
        }
        return {
            day: f"{day}/{folder.listing_label('part-*')}"
            for day, folder in folders.items()
        }

    def read(self, reader: Reader | None = None) -> DataFrame:
        """Read all snapshots. Filtering on ``ingest_date`` enables partition pruning.

        A field with an unexpected type is read as null. Malformed JSON fails the job rather than
        being treated as a record with a null value.
        """
        reader = (reader or self.root.spark.read).options(
            **documents.UNLIMITED_JSON_OPTIONS
        )
        lines = reader.schema(self._SCHEMA).json(self.root.uri)
        day = F.make_date(*DATE_PARTITION_WIDTHS)
        corrupt_record = F.col("_corrupt_record")
        reparsed = F.from_json(
            corrupt_record, "text string", {"columnNameOfCorruptRecord": "text"}
        )
        is_malformed = (
            F.isnull("value")
            & corrupt_record.isNotNull()
            & reparsed["text"].isNotNull()
        )
        message = F.concat(
            F.lit("damaged record in the raw snapshot of "), day.cast("string")
        )
        validated_df = lines.filter(F.assert_true(~is_malformed, message).isNull())
        return validated_df.select(day.alias("ingest_date"), *RECORD.columns)

    def read_undeclared(self) -> DataFrame:
        """Return one row per string, number or boolean value outside the declared schema.

        Each row has the record's ingest date, indicator, country and date, the ``field_path``, and
        a ``text_value``, ``number_value`` or ``boolean_value``.
        """
        declared_fields = {
            field.name: (
                field.dataType.names if isinstance(field.dataType, StructType) else []
            )
            for field in StructType.fromDDL(RECORD.schema)
        }
        reader = self.root.spark.read.schema(
            "record string, year int, month int, day int"
        )
        record = F.col("record")
        lines = reader.text(self.root.uri).filter(
            documents.may_have_undeclared_keys(record, declared_fields)
        )
        parsed_df = lines.select(
            F.make_date(*DATE_PARTITION_WIDTHS).alias("ingest_date"),
            documents.parse_core_fields(record).alias("core"),
            documents.undeclared_values(record, declared_fields).alias("values"),
        )
        return parsed_df.select(
            "ingest_date",
            F.col("core.indicator.id").alias("indicator_id"),
            F.col("core.country.id").alias("country_iso3"),
            "core.date",
            F.inline("values"),
        )


@dataclass(frozen=True)
class RunLayer:
    """A Parquet result table with one ``run_date=YYYY-MM-DD`` partition per run.

    A ``year=`` partition is avoided because it would shadow the observations' own year column.
    """

    root: Folder
    table: Table

    def folder(self, run_date: date | str) -> Folder:
        return self.root / f"run_date={as_day(run_date)}"

    def replace(self, run_date: date, rows: DataFrame) -> int:
        """Overwrite one run's partition and return the number of rows written."""
        rows, observation = observe_metrics(self.table.conform(rows), rows=F.count("*"))
        rows.write.mode("overwrite").parquet(self.folder(run_date).uri)
        return observation.get["rows"]

    def replace_runs(self, rows: DataFrame) -> None:
        """Overwrite each ``run_date`` partition present in ``rows``."""
        rebalanced_df = rows.select("run_date", *self.table.columns).hint(
            "rebalance", "run_date"
        )
        create_partition_overwrite_writer(rebalanced_df, "run_date").parquet(
            self.root.uri
        )

    def read(self, run_date: date) -> DataFrame:
        return self.folder(run_date).read_parquet(self.table.schema)

    def read_runs(self) -> DataFrame:
        """Read all runs, including the ``run_date`` partition column."""
        df = self.root.read_parquet(f"{self.table.schema}, run_date date")
        return df.select("run_date", *self.table.columns)


@dataclass(frozen=True)
class YearLayer:
    """The cleaned history as Parquet, partitioned by observation year."""

    root: Folder

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the layer. Rebalancing splits large partitions and coalesces small ones."""
        rebalanced_df = DATED_OBSERVATIONS.conform(rows).hint("rebalance", "year")
        writer = rebalanced_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy("year").parquet(self.root.uri)

    def read(self) -> DataFrame:
        return DATED_OBSERVATIONS.conform(
            self.root.read_parquet(DATED_OBSERVATIONS.schema)
        )

    def read_years(self, start_year: int, end_year: int) -> DataFrame:
        """Read an inclusive range of years, pruning all other partitions."""
        return self.read().filter(F.col("year").between(start_year, end_year))
