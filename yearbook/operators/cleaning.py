"""Flatten and parse nested feed records into typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.numbers import parse_figure, parse_year


def flatten(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten each record to one row, with ``passthrough_cols`` first and the date as a string.

    Codes and names are left unchanged. ``value`` is null if it cannot be parsed as a number.
    """
    return records.select(
        *passthrough_cols,
        F.col("country.value").alias("country_name"),
        F.col("country.id").alias("country_iso3"),
        F.col("indicator.id").alias("indicator_id"),
        "date",
        parse_figure(F.col("value")).alias("value"),
    )


def parse_observations(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return all records with an integer ``year`` and a double ``gdp_usd``, null if unparseable."""
    typed = flatten(records, *passthrough_cols).withColumn(
        "date", parse_year(F.col("date"))
    )
    return typed.withColumnsRenamed({"date": "year", "value": "gdp_usd"})


def drop_null_values(df: DataFrame) -> DataFrame:
    """Drop observations with a null value. Zeros, negatives, duplicates and null keys are kept."""
    return df.filter(F.col("gdp_usd").isNotNull())


def clean(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse records into observations and drop those without a numeric value."""
    return drop_null_values(parse_observations(records, *passthrough_cols))


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any key is null. Unlike ``dropna``, this is pushed down to the file scan."""
    for key in keys:
        df = df.filter(F.col(key).isNotNull())
    return df


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the full records that cannot be loaded as facts, with the first matching ``reason``."""
    reason = (
        F.when(F.col("value").isNull(), "missing_value")
        .when(parse_figure(F.col("value")).isNull(), "bad_value")
        .when(F.col("country.id").isNull(), "missing_country")
        .when(F.col("indicator.id").isNull(), "missing_indicator")
        .when(parse_year(F.col("date")).isNull(), "bad_year")
    )
    return drop_null_keys(records.withColumn("reason", reason), "reason")
