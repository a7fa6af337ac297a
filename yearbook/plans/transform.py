"""Transform all raw snapshots into the processed layer, the country summary and the star schema."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.functions.dates import as_day
from yearbook.operators import cleaning, summaries
from yearbook.operators.constraints import ConstraintViolationError, is_overlong
from yearbook.plans.load import LOAD_CLOCK, LoadReport, load_staged
from yearbook.runtime import run_concurrently, observe_metrics
from yearbook.schemas import STAGING
from yearbook.sources.archive import Archive
from yearbook.sources.lake import Lake

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5
TOP_COUNTRIES = 10


@dataclass(frozen=True)
class CleaningReport:
    raw_rows: int
    cleaned_rows: int
    dropped_rows: int
    overlong_rows: int
    sample: list[dict]


@dataclass(frozen=True)
class SummaryReport:
    summary_rows: int
    top_countries: list[dict]


@dataclass(frozen=True)
class WarehouseReport:
    """Either the published ``load``, or the ``rejection`` reason if nothing was published."""

    staged_rows: int
    load: LoadReport | None = None
    rejection: str | None = None


@dataclass(frozen=True)
class TransformReport:
    cleaning: CleaningReport
    summary: SummaryReport
    warehouse: WarehouseReport

    @property
    def succeeded(self) -> bool:
        return self.warehouse.rejection is None


def transform(
    lake: Lake,
    run_date: date | str,
    load_time: datetime | None = None,
    records: DataFrame | None = None,
) -> TransformReport:
    """Clean, summarise and load the entire raw layer, or ``records`` if provided.

    The JSON is parsed only once: the summary and the load run concurrently on the processed
    Parquet. A rejected load is reported and leaves the processed and analytics layers in place.
    Every step overwrites its own output, so the job is safe to rerun after any interruption.
    """
    run_date = as_day(run_date)
    load_time = load_time or datetime.combine(run_date, LOAD_CLOCK)
    cleaning_report = write_processed(
        lake, run_date, lake.raw.read() if records is None else records
    )
    processed_df = lake.processed.read(run_date)
    counts = cleaning_report.cleaned_rows, cleaning_report.overlong_rows
    summary_report, warehouse_report = run_concurrently(
        lake.spark,
        lambda: write_summary(lake, run_date, processed_df),
        lambda: stage_and_load(lake, processed_df, load_time, counts),
    )
    return TransformReport(cleaning_report, summary_report, warehouse_report)


def transform_archive(
    lake: Lake,
    archive: Archive,
    run_date: date | str,
    load_time: datetime | None = None,
) -> TransformReport:
    """Run the transform on archived snapshot files instead of the raw layer."""
    return transform(
        lake, run_date, load_time, archive.scan(lake.archive_problems).records
    )


def write_processed(lake: Lake, run_date: date, records: DataFrame) -> CleaningReport:
    """Overwrite a run's processed output, collecting row counts in the same pass."""
    overlong_count = F.count_if(F.isnotnull("gdp_usd") & is_overlong(STAGING))
    parsed_df, metrics = observe_metrics(
        cleaning.parse_observations(records), rows=F.count("*"), overlong=overlong_count
    )
    cleaned_count = lake.processed.replace(
        run_date, cleaning.drop_null_values(parsed_df)
    )
    raw_count = metrics.get["rows"]
    sample = [row.asDict() for row in lake.processed.read(run_date).take(SAMPLE_ROWS)]
    report = CleaningReport(
        raw_count,
        cleaned_count,
        raw_count - cleaned_count,
        metrics.get["overlong"],
        sample,
    )
    log.info("%s", report)
    return report


def write_summary(lake: Lake, run_date: date, cleaned_df: DataFrame) -> SummaryReport:
    """Overwrite a run's analytics output with the country averages in descending order."""
    averages = summaries.sort_by_average_desc(
        summaries.compute_country_averages(cleaned_df)
    )
    row_count = lake.analytics.replace(run_date, averages)
    top_rows = summaries.sort_by_average_desc(lake.analytics.read(run_date)).take(
        TOP_COUNTRIES
    )
    report = SummaryReport(row_count, [row.asDict() for row in top_rows])
    log.info("%s", report)
    return report


def stage_and_load(
    lake: Lake,
    cleaned_df: DataFrame,
    load_time: datetime,
    counts: tuple[int, int] | None = None,
) -> WarehouseReport:
    """Overwrite staging with the cleaned rows and load them, creating the star schema if needed."""
    lake.warehouse.create()
    staged_count = 0
    try:
        staged_count = lake.staging.replace(cleaned_df, counts)
        return WarehouseReport(
            staged_count, load=load_staged(lake.warehouse, lake.staging, load_time)
        )
    except ConstraintViolationError as exc:
        log.error("the batch was rejected and the star is unchanged: %s", exc)
        return WarehouseReport(staged_count, rejection=str(exc))
