"""Backfill the star schema from historical snapshots as if each day had been loaded on schedule."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yearbook.operators import cleaning, constraints, star
from yearbook.plans.load import LOAD_CLOCK, load
from yearbook.runtime import materialize
from yearbook.schemas import STAGING
from yearbook.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillReport:
    """The days that a backfill run loaded, rejected (with the reason), or skipped as too late."""

    loaded_days: list[date]
    rejected_days: list[tuple[date, str]]
    skipped_days: list[date]


def backfill(
    lake: Lake, records: DataFrame, name: str = "backfill", days_per_version: int = 1
) -> BackfillReport:
    """Stage and load records day by day, oldest first, skipping days that fail validation.

    Each version records the loaded days under ``name``, atomically with the data, so an interrupted
    backfill resumes when rerun with the same name. A late-arriving day is loaded and all later days
    are then replayed in order. If ``records`` no longer contains all of those days, the late day
    would overwrite newer values, so it is skipped and reported instead.

    With ``days_per_version`` above 1, groups of days are merged without staging. The final version
    is the same and the facts are rewritten less often, but there are no per-day versions.
    """
    lake.create_warehouse()
    loaded_days = set(
        map(date.fromisoformat, lake.warehouse.version().marks.get(name, "").split())
    )
    cleaned = cleaning.drop_null_keys(
        cleaning.clean(records, "ingest_date"), "ingest_date"
    )
    cleaned = constraints.trim_to_length_limits(cleaned, STAGING)
    ingest_date = F.col("ingest_date")
    new_days, rejected_days = _validate_days(
        cleaned.filter(~ingest_date.isin(loaded_days))
    )
    later_days = {day for day in loaded_days if day > min(new_days, default=date.max)}
    replayable_days, _ = _validate_days(cleaned.filter(ingest_date.isin(later_days)))

    replay_cutoff = max(later_days - replayable_days, default=date.min)
    skipped_days = {day for day in new_days if day < replay_cutoff}
    for late_day in sorted(skipped_days):
        log.warning(
            "the batch of %s is skipped: %s cannot be replayed after it",
            late_day,
            replay_cutoff,
        )
    first_day = min(new_days - skipped_days, default=date.max)
    pending_days = sorted(day for day in new_days | replayable_days if day >= first_day)
    if pending_days:
        pending_rows = materialize(
            cleaned.filter(ingest_date.isin(pending_days)), "backfill", "ingest_date"
        )
        earlier_days = sorted(day for day in loaded_days if day < first_day)
        for start in range(0, len(pending_days), days_per_version):
            end = start + days_per_version
            progress_marker = {
                name: " ".join(map(str, earlier_days + pending_days[:end]))
            }
            _load_days(lake, pending_rows, pending_days[start:end], progress_marker)
    return BackfillReport(pending_days, rejected_days, sorted(skipped_days))


def _validate_days(cleaned: DataFrame) -> tuple[set[date], list[tuple[date, str]]]:
    """Validate all daily batches in one pass, since validity does not depend on warehouse state."""
    accepted, rejected = set(), []
    for result in sorted(
        constraints.validate_batches(cleaned, "ingest_date").collect()
    ):
        if result.accepted:
            accepted.add(result.ingest_date)
        else:
            reason = f"{result.overlong_rows} over-long rows, {result.nameless_codes} codes without a name"
            rejected.append((result.ingest_date, reason))
            log.warning("the batch of %s is rejected: %s", result.ingest_date, reason)
    return accepted, rejected


def _load_days(
    lake: Lake, df: DataFrame, days: list[date], progress_marker: dict[str, str]
) -> None:
    batch = df.filter(F.col("ingest_date").isin(days))
    if len(days) > 1:
        load(
            lake.warehouse.begin(),
            star.build_multi_day_star(batch, LOAD_CLOCK),
            progress_marker,
        )
        return
    lake.staging.overwrite(batch)
    load_time = datetime.combine(days[0], LOAD_CLOCK)
    load(
        lake.warehouse.begin(),
        star.build_batch_star(lake.staging.read(), load_time),
        progress_marker,
    )
    lake.staging.clear()
