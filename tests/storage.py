"""Helpers for measuring JSON compression, with enough synthetic data for meaningful ratios."""

from __future__ import annotations

import gzip
import json
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_table
from yearbook.runtime import CHECKPOINT_SETTING
from yearbook.schemas import API_PAGES, OVERLAP_FILES, RAW_OBSERVATIONS

LANDED = date(2025, 1, 7)
FETCHED = date(2025, 1, 8)
COUNTRY_YEARS = [
    (f"C{number}", str(year)) for number in range(20) for year in range(1970, 2020)
]
RAW_ROWS = [
    awkward.raw_observation_row(LANDED, "GDP", code, code, year, "1.5")
    for code, year in COUNTRY_YEARS
]


def write_tables(data_dir: Path) -> str:
    """Write each country-year to the raw table for GDP, and to the feed and archive for POP."""
    records = [
        awkward.api_record(code, code, "POP", year, audited=True)
        for code, year in COUNTRY_YEARS
    ]
    timestamp = datetime(2025, 1, 8, 12)
    rows_by_table = {
        RAW_OBSERVATIONS: RAW_ROWS,
        API_PAGES: [
            ("POP", FETCHED, 1, 1, timestamp, 200, awkward.response_body(records))
        ],
        OVERLAP_FILES: [
            (
                "raw/POP/year=2025/month=01/day=07/data.json",
                timestamp,
                json.dumps(records),
            )
        ],
    }
    for table in awkward.build_edge_case_tables():
        write_table(data_dir, table, rows_by_table.get(table, []))
    return str(data_dir)


def create_scratch_session(spark: SparkSession, scratch_dir: Path) -> SparkSession:
    """Create a session whose queries store their temporary lake under ``scratch_dir``."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(scratch_dir))
    return session


def compression_ratio(scratch_dir: Path, layer: str) -> float:
    """Return a layer's size on disk divided by its uncompressed JSON size."""
    files = {
        path: path.read_bytes()
        for path in scratch_dir.glob(f"yearbook-*/{layer}/**/part-*")
    }
    uncompressed = (
        gzip.decompress(data) if path.suffix == ".gz" else data
        for path, data in files.items()
    )
    return sum(map(len, files.values())) / sum(map(len, uncompressed))
