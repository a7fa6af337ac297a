"""Tests that every job writing to the JSON layers compresses its output."""

import gzip
from pathlib import Path

import pytest

from tests.storage import (
    COUNTRY_YEARS,
    FETCHED,
    LANDED,
    RAW_ROWS,
    create_scratch_session,
    compression_ratio,
    write_tables,
)
from tests.support import assert_rows_equal, create_df
from yearbook.queries import ingest, jobs, steps
from yearbook.schemas import RAW_OBSERVATIONS
from yearbook.sources import layers


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture
def session(spark, tmp_path):
    return create_scratch_session(spark, tmp_path)


def test_daily_run_compresses_extracts_and_snapshots(session, data, tmp_path):
    assert jobs.daily_run(session, data).count() == 2 * len(COUNTRY_YEARS)
    assert (
        compression_ratio(tmp_path, "extracts") < 0.2
        and compression_ratio(tmp_path, "raw") < 0.2
    )


def test_interleaved_partitions_respect_max_lines_per_file(spark, lake, monkeypatch):
    monkeypatch.setattr(layers, "LINES_PER_FILE", 300)
    rows = [(day, *row[1:]) for row in RAW_ROWS for day in (LANDED, FETCHED)]
    lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, rows).coalesce(1))
    files = Path(lake.raw.root.uri).rglob("part-*")
    line_counts = [gzip.decompress(path.read_bytes()).count(b"\n") for path in files]
    assert sorted(line_counts) == [100] * 2 + [300] * 6
    assert_rows_equal(lake.raw.read(), rows)


def test_reads_mixed_compressed_and_uncompressed_partitions(spark, lake):
    later_rows = [(FETCHED, *row[1:]) for row in RAW_ROWS]
    layers.RawLayer(lake.raw.root, "none").land_rows(
        create_df(spark, RAW_OBSERVATIONS, RAW_ROWS)
    )
    lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, later_rows))
    assert {path.suffix for path in Path(lake.raw.root.uri).rglob("part-*")} == {
        ".txt",
        ".gz",
    }
    assert_rows_equal(lake.raw.read(), RAW_ROWS + later_rows)


def test_merge_country_codes_reads_compressed_snapshots(session, data, tmp_path):
    merged_df = jobs.merge_country_codes(session, data).select(
        "country_key", "source_key"
    )
    assert_rows_equal(merged_df, [(code, code) for code, _ in COUNTRY_YEARS])
    assert compression_ratio(tmp_path, "raw") < 0.2


def test_transform_reads_compressed_snapshots(session, data, tmp_path):
    facts_df = jobs.transform_job(session, data).select(
        "country_key", "time_key", "gdp_usd"
    )
    assert_rows_equal(
        facts_df, [(code, int(year), 1.5) for code, year in COUNTRY_YEARS]
    )
    assert compression_ratio(tmp_path, "raw") < 0.2


def test_land_raw_snapshots_compresses_fetched_data(session, data, tmp_path):
    counts_df = ingest.land_raw_snapshots(session, data).select(
        "ingest_date", "record_count"
    )
    assert_rows_equal(
        counts_df, [(LANDED, len(COUNTRY_YEARS)), (FETCHED, len(COUNTRY_YEARS))]
    )
    assert (
        compression_ratio(tmp_path, "extracts") < 0.2
        and compression_ratio(tmp_path, "raw") < 0.2
    )


def test_undeclared_fields_are_read_from_compressed_snapshots(session, data, tmp_path):
    fields_df = ingest.read_undeclared_fields(session, data).select(
        "field_path", "boolean_value"
    )
    assert_rows_equal(fields_df, [("audited", True)] * len(COUNTRY_YEARS))
    assert compression_ratio(tmp_path, "raw") < 0.2


def test_all_fields_round_trip_through_compressed_snapshots(session, data, tmp_path):
    assert_rows_equal(steps.landed_records(session, data), RAW_ROWS)
    assert compression_ratio(tmp_path, "raw") < 0.2


def test_import_appends_compressed_files_to_existing_partition(session, data, tmp_path):
    counts_df = ingest.import_overlap(session, data).select(
        "indicator_id", "record_count"
    )
    assert_rows_equal(
        counts_df, [("GDP", len(COUNTRY_YEARS)), ("POP", len(COUNTRY_YEARS))]
    )
    assert compression_ratio(tmp_path, "raw") < 0.2
