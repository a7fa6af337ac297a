"""Run the daily pipeline in one Spark application: extract, land, transform."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from typing import TypeVar

from yearbook.functions.dates import as_day
from yearbook.plans.extract import ExtractReport, extract, land
from yearbook.plans.transform import TransformReport, transform
from yearbook.sources.feed import PageSource
from yearbook.sources.lake import Lake

log = logging.getLogger(__name__)

MAX_RETRIES = 2
RETRY_DELAY_SECONDS = 300

Result = TypeVar("Result")


class StageFailedError(Exception):
    """Raised when a stage fails after exhausting its retries. No downstream stage has run."""

    def __init__(self, stage: str):
        super().__init__(f"the {stage} stage failed")
        self.stage = stage


@dataclass(frozen=True)
class DailyReport:
    extract: ExtractReport
    landed_days: list[date]
    transform: TransformReport

    @property
    def succeeded(self) -> bool:
        return self.extract.succeeded and self.transform.succeeded


def run_day(
    lake: Lake,
    source: PageSource,
    run_date: date | str,
    load_time: datetime | None = None,
    max_retries: int = MAX_RETRIES,
    retry_seconds: float = RETRY_DELAY_SECONDS,
    incremental: bool = False,
) -> DailyReport:
    """Run all three stages for one date, resolved up front in case the run crosses midnight.

    Stages exchange data only through storage and each overwrites its own output, so an interrupted
    run can safely be restarted. A rejected batch is reported without a retry. If a live feed is
    down, the extract fails and leaves the lake layers and the star schema unchanged.

    An ``incremental`` run parses only newly landed JSON and reads older days from the lake's
    Parquet mirror. It produces the same results and is faster from the second run onward.
    """
    run_date = as_day(run_date)

    def run_with_retries(stage: str, stage_fn: Callable[[], Result]) -> Result:
        for _ in range(max_retries):
            try:
                return stage_fn()
            except Exception:
                log.exception("the %s stage failed and will be tried again", stage)
                time.sleep(retry_seconds)
        try:
            return stage_fn()
        except Exception as exc:
            raise StageFailedError(stage) from exc

    def transform_history() -> TransformReport:
        records = lake.mirror.read() if incremental else lake.raw.read()
        return transform(lake, run_date, load_time, records)

    return DailyReport(
        extract=run_with_retries("extract", lambda: extract(lake, source, run_date)),
        landed_days=run_with_retries("land", lambda: land(lake, run_date)),
        transform=run_with_retries("transform", transform_history),
    )
