"""Helpers for observation year labels and the raw layer's date partition paths."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exclusive end year of each era. The current era is open-ended.
ERA_END_YEARS = {"Pre-1990": 1990, "1990s": 2000, "2000s": 2010, "2010s": 2020}
CURRENT_ERA = "2020s"
ERAS = (*ERA_END_YEARS, CURRENT_ERA)

# Snapshot date partition columns and their zero-padded widths.
DATE_PARTITION_WIDTHS = {"year": 4, "month": 2, "day": 2}

_PARTITION_PATH_PATTERN = (
    r"(?s)\A.*/year=(?!0000)(\d{4})/month=(\d{2})/day=(\d{2})/[^/]*\z"
)


def decade(year: Column) -> Column:
    """Truncate the year toward zero to a multiple of ten."""
    return year - year % 10


def era(year: Column) -> Column:
    """Return the era label for a year."""
    bounded_eras = (
        F.when(year < end_year, label) for label, end_year in ERA_END_YEARS.items()
    )
    return F.coalesce(*bounded_eras, F.when(year.isNotNull(), CURRENT_ERA))


def date_partition_values(day: Column) -> dict[str, Column]:
    """Return the zero-padded ``year``, ``month`` and ``day`` partition values for a date."""
    return {
        field: F.lpad(F.date_part(F.lit(field), day).cast("string"), width, "0")
        for field, width in DATE_PARTITION_WIDTHS.items()
    }


def day_folder(day: Column) -> Column:
    """A day's relative folder, such as ``year=2025/month=01/day=08``."""
    segments = (
        F.concat(F.lit(f"{field}="), value)
        for field, value in date_partition_values(day).items()
    )
    return F.concat_ws("/", *segments)


def folder_day(path: Column) -> Column:
    """Parse the date from a file's year/month/day partition path, or return null if invalid."""
    iso_date = F.regexp_replace(path, _PARTITION_PATH_PATTERN, "$1-$2-$3")
    return F.when(path.rlike(_PARTITION_PATH_PATTERN), iso_date.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal that is independent of the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def at_time_of_day(day: Column, time_of_day: time) -> Column:
    """Combine a date column and ``time_of_day`` into a ``timestamp_ntz``."""
    return F.concat(day.cast("string"), F.lit(f" {time_of_day.isoformat()}")).cast(
        "timestamp_ntz"
    )


def as_day(day: date | str) -> date:
    """Normalise a date, ``YYYY-MM-DD`` or ``YYYY/MM/DD`` to a date. Raise ``ValueError`` if invalid."""
    if isinstance(day, str):
        return date.fromisoformat(day.replace("/", "-"))
    return date(day.year, day.month, day.day)
