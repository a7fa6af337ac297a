"""Validate the feed's paginated responses and parse the records of complete extractions.

A response body is the JSON pair ``[metadata, records]``, where ``records`` may be null. Page 1
gives the page count. The feed may change between attempts, so pages from different attempts are
never mixed: an attempt is accepted only if all of its pages are valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.documents import parse_core_fields, page_records, page_summary
from yearbook.functions.numbers import parse_figure
from yearbook.schemas import ATTEMPT_KEY, EXTRACTION_KEY, PAGE_KEY

FIRST_ERROR_STATUS = 400

AUDIT_SCHEMA = """indicator_id string, run_date date, attempts bigint, accepted_attempt int,
    advertised_pages bigint, advertised_total bigint, fetched_records bigint, status string"""


def inspect_pages(responses: DataFrame) -> DataFrame:
    """Summarize each response so that attempts can be validated without the response bodies.

    Returns one row per page, deduplicating repeated log entries. A valid page has a
    ``record_count``. An invalid one has a ``fault`` instead: ``timeout``, ``http_error``,
    ``not_json``, or ``wrong_shape`` if its body is not an object followed by null or a list of
    objects. ``advertised_pages`` and ``advertised_total`` are null unless the metadata has them as
    integers.
    """
    status = F.col("http_status")
    fault = (
        F.when(status.isNull(), "timeout")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(F.isnull("summary"), "not_json")
        .when(F.isnull("summary.records"), "wrong_shape")
    )
    return (
        responses.withColumn("summary", page_summary(F.col("body")))
        .select(
            *PAGE_KEY,
            "fetched_at",
            fault.alias("fault"),
            F.when(fault.isNull(), F.col("summary.records")).alias("record_count"),
            F.col("summary.pages").alias("advertised_pages"),
            F.col("summary.total").alias("advertised_total"),
        )
        .dropDuplicates(list(PAGE_KEY))
    )


def get_started_attempts(pages: DataFrame) -> DataFrame:
    """Return the attempts with a valid first page, each with its expected ``page_count``."""
    advertised_columns = ["advertised_pages", "advertised_total"]
    first_pages = pages.filter(F.col("page") == 1).dropna(
        subset=["record_count", *advertised_columns]
    )
    page_count = F.greatest("advertised_pages", F.lit(1))
    return first_pages.select(
        *ATTEMPT_KEY, *advertised_columns, page_count.alias("page_count")
    )


def get_complete_attempts(pages: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per attempt whose advertised pages are all valid. Extra pages are ignored.

    ``extra_aggs`` are additional aggregates over the valid pages in the advertised range.
    """
    started_attempts = get_started_attempts(pages)
    is_valid_page = F.col("record_count").isNotNull() & F.col("page").between(
        1, F.col("page_count")
    )
    attempt_stats = (
        pages.drop("advertised_pages", "advertised_total")
        .join(started_attempts, list(ATTEMPT_KEY))
        .filter(is_valid_page)
        .groupBy(*started_attempts.columns)
        .agg(
            F.count("*").alias("good_pages"),
            F.sum("record_count").alias("record_count"),
            F.max("fetched_at").alias("completed_at"),
            *extra_aggs,
        )
    )
    return attempt_stats.filter(F.col("good_pages") == F.col("page_count")).drop(
        "good_pages"
    )


def audit_extractions(pages: DataFrame) -> DataFrame:
    """Return one row per extraction with its highest-numbered complete attempt.

    ``status`` is ``ok``, ``short`` or ``excess``, depending on how that attempt's record count
    compares with the advertised total, or ``failed`` if no attempt is complete.
    """
    attempt_counts = pages.groupBy(*EXTRACTION_KEY).agg(
        F.count_distinct("attempt").alias("attempts")
    )
    accepted = (
        get_complete_attempts(pages)
        .groupBy(*EXTRACTION_KEY)
        .agg(
            F.max("attempt").alias("accepted_attempt"),
            F.max_by("advertised_pages", "attempt").alias("advertised_pages"),
            F.max_by("advertised_total", "attempt").alias("advertised_total"),
            F.max_by("record_count", "attempt").alias("fetched_records"),
        )
    )
    fetched = F.col("fetched_records")
    advertised = F.col("advertised_total")
    status = (
        F.when(fetched == advertised, "ok")
        .when(fetched < advertised, "short")
        .when(fetched > advertised, "excess")
        .otherwise("failed")
    )
    return attempt_counts.join(accepted, list(EXTRACTION_KEY), "left").withColumn(
        "status", status
    )


def get_accepted_records(responses: DataFrame, audit: DataFrame) -> DataFrame:
    """Return every record of the accepted attempts as the feed's raw JSON on a single line.

    Error responses are filtered out in the scan. The remaining bodies are shuffled once, by page,
    which avoids skew even for very large extractions. Each accepted body is split into records once.
    """
    last_page = F.greatest("advertised_pages", F.lit(1)).cast("int")
    accepted_pages = audit.filter(F.col("accepted_attempt").isNotNull()).select(
        *EXTRACTION_KEY,
        F.col("accepted_attempt").alias("attempt"),
        F.explode(F.sequence(F.lit(1), last_page)).alias("page"),
    )
    bodies = responses.filter(F.col("http_status") < FIRST_ERROR_STATUS).select(
        *PAGE_KEY, "body"
    )
    records = page_records(F.col("body"))
    return (
        bodies.join(accepted_pages, list(PAGE_KEY), "left_semi")
        .dropDuplicates(list(PAGE_KEY))
        .select(
            *EXTRACTION_KEY, "page", F.posexplode(records).alias("position", "record")
        )
        .select(
            *EXTRACTION_KEY,
            "page",
            (F.col("position") + 1).alias("record_number"),
            "record",
        )
    )


def with_record_fields(records: DataFrame) -> DataFrame:
    """Parse each record's country, date and value into columns, keeping the raw JSON."""
    parsed = records.withColumn("_fields", parse_core_fields(F.col("record")))
    return parsed.select(
        *(name for name in records.columns if name != "record"),
        F.col("_fields.country.id").alias("country_iso3"),
        F.col("_fields.country.value").alias("country_name"),
        "_fields.date",
        parse_figure(F.col("_fields.value").cast("string")).alias("value"),
        "record",
    )
