"""Table schemas and constraints for the feed, the data lake and the star schema."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and integrity constraints.

    ``unique`` lists the unique keys, starting with the primary key. Each table in ``parents`` is
    referenced by a foreign key column with the same name as that parent's primary key.
    """

    name: str
    columns: Mapping[str, str]
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    parents: tuple[Table, ...] = ()

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.unique[0][0]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.select(
            *(F.col(name).cast(dtype) for name, dtype in self.columns.items())
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_cols = {name: F.lit(None) for name in self.columns}
        return self.conform(spark.range(1).withColumns(null_cols)).limit(0)

    def read(self, spark: SparkSession, *paths: str) -> DataFrame:
        """Read zero or more Parquet paths, using the declared schema to skip schema inference."""
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else self.empty(spark)
        )


# Natural key of an observation, using the feed's and the star schema's column names.
OBSERVATION_KEY = ("indicator_id", "country_iso3", "year")
FACT_KEY = ("indicator_key", "country_key", "time_key")
SERIES_KEY = ("indicator_key", "country_key")

# Keys for an extraction (all pages of one indicator in one run), its attempts and their pages.
EXTRACTION_KEY = ("indicator_id", "run_date")
ATTEMPT_KEY = (*EXTRACTION_KEY, "attempt")
PAGE_KEY = (*ATTEMPT_KEY, "page")

RECORD = Table(
    "record",
    {
        "indicator": "struct<id: string, value: string>",
        "country": "struct<id: string, value: string>",
        "country_ref": "string",
        "date": "string",
        "value": "string",
        "unit": "string",
        "obs_status": "string",
        "footnote": "string",
    },
)

RAW_OBSERVATIONS = Table("raw_observations", {"ingest_date": "date", **RECORD.columns})

API_PAGES = Table(
    "api_pages",
    {
        "indicator_id": "string",
        "run_date": "date",
        "attempt": "int",
        "page": "int",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
)

SNAPSHOT_FILES = Table(
    "snapshot_files",
    {"path": "string", "modified_at": "timestamp_ntz", "content": "string"},
)

# Later archive files whose dates overlap with snapshots that were already being ingested.
OVERLAP_FILES = replace(SNAPSHOT_FILES, name="overlap_files")

COUNTRY_PROFILES = Table(
    "country_profiles",
    {
        "country_key": "string",
        "published_on": "date",
        "region": "string",
        "income_level": "string",
    },
)

RETIRED_KEYS = Table("retired_keys", {"dimension": "string", "dim_key": "string"})

STAGING = Table(
    "stg_gdp",
    {
        "country_name": "string",
        "country_iso3": "string",
        "indicator_id": "string",
        "year": "int",
        "gdp_usd": "double",
    },
    max_lengths={"country_name": 100, "country_iso3": 3, "indicator_id": 20},
)

PROCESSED = Table("processed", STAGING.columns)

DATED_OBSERVATIONS = Table(
    "dated_observations", {"ingest_date": "date", **PROCESSED.columns}
)

ANALYTICS = Table(
    "analytics",
    {
        "country_name": "string",
        "country_iso3": "string",
        "avg_gdp_usd": "double",
        "year_count": "bigint",
    },
    unique=(("country_name", "country_iso3"),),
)

DIM_COUNTRY = Table(
    "dim_country",
    {
        "country_key": "string",
        "country_name": "string",
        "region": "string",
        "income_level": "string",
    },
    unique=(("country_key",),),
    required=("country_key", "country_name"),
    max_lengths={
        "country_key": 3,
        "country_name": 100,
        "region": 100,
        "income_level": 50,
    },
)

DIM_TIME = Table(
    "dim_time",
    {"time_key": "bigint", "year": "int", "decade": "int", "era": "string"},
    unique=(("time_key",),),
    required=("time_key", "year", "decade"),
    max_lengths={"era": 20},
)

DIM_INDICATOR = Table(
    "dim_indicator",
    {"indicator_key": "string", "indicator_name": "string"},
    unique=(("indicator_key",),),
    required=("indicator_key",),
    max_lengths={"indicator_key": 20, "indicator_name": 100},
)

DIMENSIONS = {"country": DIM_COUNTRY, "time": DIM_TIME, "indicator": DIM_INDICATOR}

FACT = Table(
    "fact_gdp",
    {
        "measurement_id": "bigint",
        "country_key": "string",
        "time_key": "bigint",
        "indicator_key": "string",
        "gdp_usd": "double",
        "loaded_at": "timestamp_ntz",
    },
    unique=(("measurement_id",), FACT_KEY),
    required=("measurement_id", *FACT_KEY),
    parents=tuple(DIMENSIONS.values()),
)

STAR_TABLES = (*FACT.parents, FACT)

# Maps each star schema table to its DataFrame.
Star = Mapping[Table, DataFrame]
