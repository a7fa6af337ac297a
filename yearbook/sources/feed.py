"""Pluggable sources of page responses: a live paginated feed or a replayed response log."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial
from http.client import HTTPException
from typing import Protocol
from urllib import error, parse, request

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.operators import pages
from yearbook.runtime import checkpoint_result, register_module_by_value
from yearbook.schemas import API_PAGES
from yearbook.sources.layers import ResponseLog

log = logging.getLogger(__name__)
register_module_by_value(__name__)

# Maps (indicator, page number) to (HTTP status, body), or (None, None) if there is no response.
PageFetcher = Callable[[str, int], tuple[int | None, str | None]]

_RESPONSE_SCHEMA = pa.schema(
    {
        "indicator_id": pa.string(),
        "page": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)


class FeedOutageError(Exception):
    """Raised when no indicator could be fetched completely."""


class PageSource(Protocol):
    def responses(self, run_date: date) -> DataFrame:
        """Return the responses to extract in this run, keyed by indicator, attempt and page."""


@dataclass(frozen=True)
class ReplayFeed:
    """Replays a log of responses, which may include reruns of earlier dates."""

    logged: DataFrame

    def responses(self, run_date: date) -> DataFrame:
        return self.logged


@dataclass(frozen=True)
class HttpPages:
    """Fetches one page of one indicator, for all countries, as JSON."""

    base_url: str
    per_page: int = 1000
    timeout_seconds: float = 60

    def url(self, indicator: str, page: int) -> str:
        # The path and query parameter names are defined by the feed's API.
        path = f"country/all/indicator/{parse.quote(indicator, safe='')}"
        query = parse.urlencode(
            {"format": "json", "per_page": self.per_page, "page": page}
        )
        return f"{self.base_url.rstrip('/')}/{path}?{query}"

    def __call__(self, indicator: str, page: int) -> tuple[int | None, str | None]:
        try:
            with request.urlopen(
                self.url(indicator, page), timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode("utf-8-sig", "replace")
        except error.HTTPError as exc:
            return exc.code, str(exc.reason)
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class LiveFeed:
    """Fetches indicators on the executors, retrying the whole indicator if any page fails.

    Every response is appended to ``response_log`` before validation, so downstream stages and their
    task retries never call the feed again. ``connections`` limits concurrent requests, and retries
    back off linearly by ``pause_seconds``. ``indicators`` is a sequence of IDs or a DataFrame with
    an ``indicator_id`` column. Raises ``FeedOutageError`` if all indicators fail.
    """

    fetch: PageFetcher
    indicators: Sequence[str] | DataFrame
    response_log: ResponseLog
    attempts: int = 3
    connections: int = 8
    pause_seconds: float = 0

    def responses(self, run_date: date) -> DataFrame:
        pending_df = checkpoint_result(
            self._requested().select("indicator_id").distinct()
        )
        requested_count = pending_count = pending_df.count()
        first_attempt = self.response_log.next_attempt(run_date)
        for attempt in range(first_attempt, first_attempt + self.attempts):
            time.sleep(self.pause_seconds * (attempt - first_attempt))
            complete_df = self._attempt(pending_df, run_date, attempt)
            pending_df = checkpoint_result(
                pending_df.join(complete_df, "indicator_id", "left_anti")
            )
            pending_count = pending_df.count()
            log.info("attempt %d left %d indicators incomplete", attempt, pending_count)
            if not pending_count:
                break
        if requested_count and pending_count == requested_count:
            raise FeedOutageError(
                f"none of the {requested_count} indicators could be fetched"
            )
        return self.response_log.read_run(run_date)

    def _requested(self) -> DataFrame:
        if isinstance(self.indicators, DataFrame):
            return self.indicators
        ids = pa.table({"indicator_id": pa.array(self.indicators, pa.string())})
        return self.response_log.root.spark.createDataFrame(ids)

    def _attempt(
        self, indicators_df: DataFrame, run_date: date, attempt: int
    ) -> DataFrame:
        """Fetch each first page, then the rest up to its page count. Return complete attempts."""

        def fetch_and_inspect(requests_df: DataFrame, page_filter: Column) -> DataFrame:
            self.response_log.append(self._answers(requests_df), run_date, attempt)
            responses_df = self.response_log.read_run(run_date).filter(
                F.col("attempt") == attempt
            )
            return checkpoint_result(
                pages.inspect_pages(responses_df.filter(page_filter))
            )

        page = F.col("page")
        first_pages_df = fetch_and_inspect(
            indicators_df.withColumn("page", F.lit(1)), page == 1
        )
        remaining_pages_df = (
            pages.get_started_attempts(first_pages_df)
            .filter(F.col("page_count") > 1)
            .withColumn(
                "page", F.explode(F.sequence(F.lit(2), F.col("page_count").cast("int")))
            )
        )
        return pages.get_complete_attempts(
            first_pages_df.union(fetch_and_inspect(remaining_pages_df, page > 1))
        )

    def _answers(self, requests_df: DataFrame) -> DataFrame:
        keys = ("indicator_id", "page")
        schema = ", ".join(
            f"{name} {API_PAGES.columns[name]}" for name in _RESPONSE_SCHEMA.names
        )
        repartitioned_df = requests_df.select(*keys).repartition(
            self.connections, *keys
        )
        return repartitioned_df.mapInArrow(partial(_fetch_pages, self.fetch), schema)


def _fetch_pages(
    fetch: PageFetcher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each response immediately, so a task holds only one body in memory at a time."""
    for batch in batches:
        for row in batch.to_pylist():
            row["http_status"], row["body"] = fetch(row["indicator_id"], row["page"])
            row["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
            yield pa.RecordBatch.from_pylist([row], _RESPONSE_SCHEMA)
