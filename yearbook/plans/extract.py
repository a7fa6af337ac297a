"""Ingest feed records into the raw layer. The extract and land stages can run separately."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.functions.dates import as_day
from yearbook.functions.documents import parse_core_fields
from yearbook.operators import pages, snapshots
from yearbook.operators.cleaning import drop_null_keys
from yearbook.runtime import broadcast_if_small, observe_metrics, checkpoint_result
from yearbook.sources.archive import Archive, report_problems
from yearbook.sources.feed import PageSource
from yearbook.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExtractReport:
    """Extract metrics. ``days`` lists the run dates with at least one complete extraction."""

    days: list[date]
    extractions: int
    failed_extractions: int
    advertised_records: int
    fetched_records: int

    @property
    def succeeded(self) -> bool:
        """False if extractions were attempted and all failed, e.g. during a feed outage."""
        return bool(self.days) or not self.extractions


def extract(lake: Lake, source: PageSource, run_date: date | str) -> ExtractReport:
    """Save the records of each extraction's latest complete attempt, overwriting earlier output.

    An indicator with no complete attempt does not block the others. It is counted in the report
    and listed in the run's audit table.
    """
    responses = source.responses(as_day(run_date))
    is_failed = F.col("status") == "failed"
    audit_df, observation = observe_metrics(
        pages.audit_extractions(checkpoint_result(pages.inspect_pages(responses))),
        days=F.collect_set(F.when(~is_failed, F.col("run_date").cast("string"))),
        extractions=F.count("*"),
        failed=F.count_if(is_failed),
        advertised=F.try_sum("advertised_total"),
        fetched=F.sum("fetched_records"),
    )
    audit_df.write.mode("overwrite").parquet(lake.extract_audit(run_date).uri)
    metrics = observation.get
    report = ExtractReport(
        days=sorted(map(as_day, metrics["days"])),
        extractions=metrics["extractions"],
        failed_extractions=metrics["failed"],
        advertised_records=metrics["advertised"] or 0,
        fetched_records=metrics["fetched"] or 0,
    )
    lake.extracts.save(
        pages.get_accepted_records(responses, read_audit(lake, run_date)), report.days
    )

    log.info("%s", report)
    if report.failed_extractions:
        audit_dir = lake.extract_audit(run_date)
        log.warning(
            "%d extractions never completed, see %s",
            report.failed_extractions,
            audit_dir,
        )
    return report


def read_audit(lake: Lake, run_date: date | str) -> DataFrame:
    """Read a run's audit table (one row per extraction). Raises ``FileNotFoundError`` if absent."""
    audit_dir = lake.extract_audit(run_date)
    if not audit_dir.exists():
        raise FileNotFoundError(f"the run of {run_date} has no extract in {lake.root}")
    return audit_dir.read_parquet(pages.AUDIT_SCHEMA)


def land(lake: Lake, run_date: date | str) -> list[date]:
    """Overwrite the raw snapshot of each date that the run extracted, and return those dates."""
    accepted_df = read_audit(lake, run_date).filter(F.col("status") != "failed")
    dates = sorted(accepted_df.agg(F.collect_set("run_date")).first()[0])
    if dates:
        lake.raw.land(
            lake.extracts.read(dates).withColumnRenamed("run_date", "ingest_date"),
            dates,
        )
    log.info("landed the snapshots of %s", ", ".join(map(str, dates)) or "no day")
    return dates


def land_archive(lake: Lake, archive: Archive) -> None:
    """Import the records of readable archive files into the raw layer, preserving all fields.

    The import is idempotent and never drops or duplicates landed records. An indicator's records
    for one date form a full extract, so a date that is already landed gains only its missing
    indicators. Fully or partly skipped files are listed in ``lake.archive_problems`` as
    ``unreadable``, ``undated`` or ``already_landed``.
    """
    dated_files = drop_null_keys(
        archive.scan(lake.archive_problems).parsed, "ingest_date"
    )
    records = snapshots.extract_raw_records(dated_files)
    archive_dates = records.agg(F.collect_set("ingest_date")).first()[0]
    overlapping_dates = sorted(lake.raw.landings().keys() & archive_dates)
    in_overlap = F.col("ingest_date").isin(overlapping_dates)
    if overlapping_dates:
        _add_missing_extracts(
            lake, records.filter(in_overlap), lake.raw.read().filter(in_overlap)
        )
    lake.raw.land(records.filter(~in_overlap))


def _add_missing_extracts(
    lake: Lake, archived_df: DataFrame, landed_df: DataFrame
) -> None:
    """Append archived extracts missing from the raw layer, and report those already landed.

    The join key is a struct, which makes the join null-safe: null ids count as one indicator.
    """

    def build_join_key(indicator: Column) -> Column:
        return F.struct("ingest_date", indicator["id"].alias("indicator_id")).alias(
            "extract"
        )

    landed_keys = broadcast_if_small(
        landed_df.select(build_join_key(F.col("indicator"))).distinct()
    )
    records = archived_df.select(
        "*", build_join_key(parse_core_fields(F.col("record"))["indicator"])
    )
    files = (
        records.join(landed_keys, "extract", "left_semi")
        .select("path", "ingest_date")
        .distinct()
    )
    problems = files.withColumn("problem", F.lit("already_landed"))
    if count := report_problems(problems, lake.archive_problems):
        log.warning(
            "%d files hold extracts that are landed, see %s",
            count,
            lake.archive_problems,
        )
    lake.raw.add(records.join(landed_keys, "extract", "left_anti"))
