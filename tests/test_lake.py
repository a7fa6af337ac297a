import json
import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.awkward import api_record
from tests.golden import DAY_1, DAY_2
from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.operators import cleaning
from yearbook.plans import derived
from yearbook.schemas import ANALYTICS, RAW_OBSERVATIONS
from yearbook.sources.archive import Archive, RestoredArchive
from yearbook.sources.layers import RawLayer


@pytest.fixture
def records(spark):
    return create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS + golden.DAY_2_ROWS)


def corrupt_data_files(folder):
    """Overwrite the data files under a folder with invalid content so that reading them fails."""
    for path in Path(folder.uri).rglob("part-*"):
        path.write_text("spoilt")


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_land_overwrites_only_matching_partition(spark, folder, records, compression):
    raw = RawLayer(folder / "raw", compression)
    raw.land_rows(records)
    raw.land_rows(create_df(spark, RAW_OBSERVATIONS, golden.DAY_2_ROWS[:1]))
    assert_rows_equal(raw.read(), golden.DAY_1_ROWS + golden.DAY_2_ROWS[:1])
    assert (raw.root / "year=2024/month=03").names() == ["day=01", "day=02"]


def test_empty_snapshot_overwrites_partition(spark, lake, records):
    lake.raw.land_rows(records)
    lake.raw.land(create_df(spark, "ingest_date date, record string", []), [DAY_2])
    assert_rows_equal(lake.raw.read(), golden.DAY_1_ROWS)


def test_ingest_date_filter_prunes_partitions(lake, records):
    lake.raw.land_rows(records)
    corrupt_data_files(lake.raw.root / "year=2024/month=03/day=02")
    assert_rows_equal(
        lake.raw.read().filter(F.col("ingest_date") == DAY_1), golden.DAY_1_ROWS
    )


def test_read_fails_on_corrupt_raw_record(lake, records):
    lake.raw.land_rows(records)
    # Deliberately truncated JSON line.
    Path(lake.raw.root.uri, "year=2024/month=03/day=02/more.json").write_text(
        '{"value": "1", "da'
    )
    with pytest.raises(
        Exception, match="damaged record in the raw snapshot of 2024-03-02"
    ):
        cleaning.clean(lake.raw.read()).collect()


def test_mirror_syncs_with_raw_layer_without_reparsing_unchanged_partitions(
    spark, lake, records
):
    lake.raw.land_rows(records)
    assert_rows_equal(lake.mirror.read(), golden.DAY_1_ROWS + golden.DAY_2_ROWS)

    corrupt_data_files(lake.raw.root / "year=2024/month=03/day=01")
    lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, golden.DAY_2_ROWS[:1]))
    assert_rows_equal(lake.mirror.read(), golden.DAY_1_ROWS + golden.DAY_2_ROWS[:1])

    lake.raw.land(create_df(spark, "ingest_date date, record string", []), [DAY_2])
    for _ in range(2):
        assert_rows_equal(lake.mirror.read(), golden.DAY_1_ROWS)


def test_rerun_overwrites_only_its_own_partition(spark, lake):
    runs = [
        (DAY_1, golden.EXPECTED_SUMMARY),
        (DAY_2, golden.EXPECTED_SUMMARY),
        (DAY_2, golden.EXPECTED_SUMMARY[:1]),
    ]
    for day, rows in runs:
        assert lake.analytics.replace(day, create_df(spark, ANALYTICS, rows)) == len(
            rows
        )
    expected = [(DAY_1, *row) for row in golden.EXPECTED_SUMMARY] + [
        (DAY_2, *golden.EXPECTED_SUMMARY[0])
    ]
    assert_rows_equal(lake.analytics.read_runs(), expected)


def test_rebuild_analytics_preserves_other_runs(spark, lake, records):
    later_day = date(2024, 4, 1)
    lake.analytics.replace(
        later_day, create_df(spark, ANALYTICS, golden.EXPECTED_SUMMARY[:1])
    )
    for _ in range(2):
        derived.rebuild_analytics(lake, records)
    assert_rows_equal(lake.analytics.read(DAY_2), golden.EXPECTED_SUMMARY)
    assert_rows_equal(lake.analytics.read(later_day), golden.EXPECTED_SUMMARY[:1])


def test_year_layer_is_fully_overwritten_and_pruned_by_year_range(lake, records):
    derived.rebuild_year_layer(lake, records)
    derived.rebuild_year_layer(lake, records.filter(F.col("ingest_date") == DAY_1))
    assert "year=2031" not in lake.by_year.root.names()
    corrupt_data_files(lake.by_year.root / "year=1989")
    nineties = lake.by_year.read_years(1990, 1999).select("year", "gdp_usd")
    assert_rows_equal(nineties, [(1990, 200.0), (1999, 50.0)])


def test_quarantined_records_keep_all_fields(lake, records):
    reasons = {
        3: "missing_value",
        5: "missing_country",
        6: "bad_year",
        7: "missing_indicator",
    }
    expected = [
        (*golden.DAY_1_ROWS[index], reason) for index, reason in reasons.items()
    ]
    expected.append((*golden.DAY_2_ROWS[2], "missing_value"))
    assert_rows_equal(derived.quarantine_rejected(lake, records), expected)


def test_unreadable_archive_files_are_reported(folder, caplog):
    # The truncated and empty files are deliberately invalid.
    valid_json = json.dumps([api_record(), api_record(value=None)], indent=2)
    for day, content in enumerate([valid_json, "[]", valid_json[:-30], ""], 1):
        path = Path(folder.uri, f"year=2024/month=03/day=0{day}/data.json")
        path.parent.mkdir(parents=True)
        path.write_text(content)

    with caplog.at_level(logging.WARNING, "yearbook"):
        scan = Archive(folder).scan()

    assert scan.record_count == 2
    assert_rows_equal(
        scan.records.select("ingest_date", "value"), [(DAY_1, "1.5"), (DAY_1, None)]
    )
    assert_rows_equal(scan.unreadable_files.select(F.day("ingest_date")), [(3,), (4,)])
    assert "2 snapshot files are unreadable" in caplog.text


def test_unpack_prevents_path_traversal_and_round_trips_paths(spark, folder):
    prefixes = ["../..", "/etc", "a//b", ".hidden", "_x", "c:d *~41%41+é"]
    paths = [f"{prefix}/year=2024/month=03/day=01/data.json" for prefix in prefixes]
    files = create_df(
        spark, "path string, content string", [(path, "[{}]") for path in paths]
    )
    archive = RestoredArchive.unpack(files, folder / "a b+c" / "inner")

    assert sorted(collect_rows(archive.scan().records.select("path"))) == [
        (p,) for p in sorted(paths)
    ]
    assert folder.names() == ["a b+c"] and (folder / "a b+c").names() == ["inner"]
