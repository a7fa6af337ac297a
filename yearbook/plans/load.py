"""Jobs that modify the star schema. Each publishes one new version or raises without publishing."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame

from yearbook.functions.dates import timestamp_ntz_literal
from yearbook.operators import cleaning, countries, star
from yearbook.runtime import broadcast_if_small, run_concurrently
from yearbook.schemas import DIM_COUNTRY, FACT, Star, Table
from yearbook.sources.staging import Staging
from yearbook.sources.warehouse import StarTransaction, Warehouse

log = logging.getLogger(__name__)

# Default time of day for the facts' load timestamp when the caller does not provide one.
LOAD_CLOCK = time(6)


@dataclass(frozen=True)
class LoadReport:
    """The published version and the number of rows written to each table."""

    version: int
    row_counts: dict[str, int]


def load_staged(
    warehouse: Warehouse, staging: Staging, load_time: datetime
) -> LoadReport:
    """Load the staged batch into all four tables, then clear staging.

    Raises ``ConstraintViolationError`` if the result would violate a constraint. Any failure leaves
    the warehouse and staging unchanged. Reloading a batch is idempotent except for ``loaded_at``.
    """
    report = load(warehouse.begin(), star.build_batch_star(staging.read(), load_time))
    staging.clear()
    return report


def load(
    txn: StarTransaction, incoming: Star, metadata: dict[str, str] | None = None
) -> LoadReport:
    """Merge incoming rows into the star schema. Dimensions are written first to fail fast."""
    dimensions_task = partial(write_dimensions, txn, incoming)
    run_concurrently(txn.warehouse.spark, dimensions_task, lambda: txn.last_id)
    write_facts(txn, incoming[FACT])
    return _publish(txn, metadata)


def write_dimensions(txn: StarTransaction, incoming: Star) -> None:
    txn.write(star.merge_dimensions(txn.stored, incoming))


def write_facts(txn: StarTransaction, incoming: DataFrame) -> None:
    txn.write({FACT: star.merge_facts(txn.stored[FACT], incoming, txn.last_id)})


def load_dimension(
    warehouse: Warehouse, batch: DataFrame, dimension: Table
) -> LoadReport:
    """Merge a batch of cleaned rows into one dimension, leaving the other tables unchanged."""
    txn = warehouse.begin()
    merged = star.merge_dimensions(txn.stored, star.build_batch_dimensions(batch))
    txn.write({dimension: merged[dimension]})
    return _publish(txn)


def load_known_facts(
    warehouse: Warehouse, values_df: DataFrame, load_time: datetime
) -> LoadReport:
    """Upsert one value per fact key, skipping rows whose keys are missing from a dimension."""
    txn = warehouse.begin()
    matched_df = star.filter_known_keys(values_df, txn.stored)
    write_facts(
        txn, star.to_incoming_facts(matched_df, timestamp_ntz_literal(load_time))
    )
    return _publish(txn)


def retire_dimension_rows(warehouse: Warehouse, requests: DataFrame) -> LoadReport:
    """Delete the requested dimension rows and their facts. Deleted ids are never reused."""
    txn = warehouse.begin()
    txn.write(star.drop_retired_rows(txn.stored, requests))
    txn.write({FACT: star.filter_known_keys(txn.stored[FACT], txn.current())})
    return _publish(txn)


def classify_countries(warehouse: Warehouse, profiles: DataFrame) -> LoadReport:
    """Set regions and income levels from the classification feed. Regular loads preserve them."""
    txn = warehouse.begin()
    txn.write(
        {
            DIM_COUNTRY: countries.apply_classifications(
                txn.stored[DIM_COUNTRY], profiles
            )
        }
    )
    return _publish(txn)


def merge_countries(warehouse: Warehouse, records: DataFrame) -> LoadReport:
    """Remap each country's facts to its current code in the raw records, and drop its old codes."""
    txn = warehouse.begin()
    observations = cleaning.parse_observations(records, "ingest_date")
    code_ranks = broadcast_if_small(
        countries.rank_codes(observations, txn.stored[DIM_COUNTRY])
    )
    txn.write(
        {
            DIM_COUNTRY: countries.merge_country_rows(
                txn.stored[DIM_COUNTRY], code_ranks
            ),
            FACT: countries.merge_country_facts(txn.stored[FACT], code_ranks),
        }
    )
    return _publish(txn)


def _publish(
    txn: StarTransaction, metadata: dict[str, str] | None = None
) -> LoadReport:
    row_counts = {table.name: count for table, count in txn.row_counts.items()}
    report = LoadReport(txn.publish(metadata).number, dict(sorted(row_counts.items())))
    log.info("%s", report)
    return report
