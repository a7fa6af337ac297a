import json
from pathlib import Path

import pytest

from tests.awkward import response_body, api_record
from tests.golden import DAY_1, TIME_1
from tests.support import assert_rows_equal, write_table
from yearbook import cli
from yearbook.schemas import (
    API_PAGES,
    COUNTRY_PROFILES,
    DIM_COUNTRY,
    FACT,
    RETIRED_KEYS,
)
from yearbook.streaming.responses import CompleteAttempts, FetchHealth
from yearbook.streaming.snapshots import CountryAverages

RECORDS = [
    api_record(year="2019", value=100),
    api_record(value=110),
    api_record("BB", "Borvia", value=5),
]


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: cli.main([*map(str, args), "--root", lake.root.uri])


@pytest.fixture
def responses(spark, tmp_path):
    write_table(
        tmp_path, API_PAGES, [("GDP", DAY_1, 1, 1, TIME_1, 200, response_body(RECORDS))]
    )
    return tmp_path / "api_pages.parquet"


def test_stages_run_individually_and_queries_read_from_lake(
    spark, lake, run, responses, tmp_path
):
    assert run("land", "--run-date", DAY_1) == 1
    assert run("extract", "--run-date", DAY_1, "--responses", responses) == 0
    assert run("land", "--run-date", DAY_1) == 0
    assert run("transform", "--run-date", DAY_1) == 0

    assert run("query", "yearly_growth", "--output", tmp_path / "growth") == 0
    growth_df = spark.read.parquet(str(tmp_path / "growth")).dropna()
    assert_rows_equal(growth_df, [("GDP", "AA", 2020, 110.0, 100.0, 10.0, 0.1)])

    assert run("stream", "country-averages") == 0
    averages_df = CountryAverages(lake.streams / "country-averages").read()
    assert_rows_equal(
        averages_df, [("Arland", "AA", 105.0, 2), ("Borvia", "BB", 5.0, 1)]
    )


def test_daily_run_from_args_file_and_star_schema_maintenance(
    lake, run, responses, tmp_path
):
    (tmp_path / "arguments").write_text(
        f"--run-date={DAY_1}\n--responses={responses}\n"
    )
    write_table(tmp_path, RETIRED_KEYS, [("country", "BB")])
    write_table(tmp_path, COUNTRY_PROFILES, [("AA", DAY_1, "North", "High")])

    assert run("daily", f"@{tmp_path / 'arguments'}", "--incremental") == 0
    assert run("retire", tmp_path / "retired_keys.parquet") == 0
    assert run("classify", tmp_path / "country_profiles.parquet") == 0

    star = lake.warehouse.read()
    assert_rows_equal(star[DIM_COUNTRY], [("AA", "Arland", "North", "High")])
    assert_rows_equal(
        star[FACT].select("time_key", "loaded_at"), [(2019, TIME_1), (2020, TIME_1)]
    )


def test_rejected_batch_fails_transform_but_is_skipped_by_backfill(lake, run, tmp_path):
    for day, records in [("01", RECORDS), ("02", [api_record("ABCD")])]:
        path = Path(tmp_path, f"archive/year=2024/month=03/day={day}/data.json")
        path.parent.mkdir(parents=True)
        path.write_text(json.dumps(records, indent=2))
    assert run("transform", "--archive", tmp_path / "archive") == 1
    assert run("backfill", "--archive", tmp_path / "archive") == 0
    assert lake.warehouse.read()[FACT].count() == 3


def test_archive_import_streaming_load_and_rollback(lake, run, tmp_path, capsys):
    path = Path(tmp_path, "archive/year=2024/month=03/day=01/data.json")
    path.parent.mkdir(parents=True)
    path.write_text(json.dumps(RECORDS, indent=2))

    assert (
        run("init") == run("import", tmp_path / "archive") == run("stream", "star") == 0
    )
    assert lake.warehouse.read()[FACT].count() == 3
    assert run("rebuild", "by-year") == 0
    assert lake.by_year.read_years(2020, 2020).count() == 2

    assert run("query", "load_star", "--output", tmp_path / "rehearsed") == 0
    assert lake.spark.read.parquet(str(tmp_path / "rehearsed")).count() == 3
    assert lake.warehouse.version().number == 2

    assert run("rollback", 1) == run("unused", "--keep-versions", 1) == 0
    assert lake.warehouse.read()[FACT].isEmpty()
    assert len(capsys.readouterr().out.splitlines()) == 4


def test_monitoring_streams_read_live_feed_log(lake, run, monkeypatch):
    page = response_body(RECORDS)
    monkeypatch.setattr(cli.HttpPages, "__call__", lambda *_: (200, page))
    assert (
        run(
            "extract", "--feed-url", "https://feed.example", "--indicator", "GDP", "POP"
        )
        == 0
    )
    assert run("stream", "complete-attempts") == run("stream", "fetch-health") == 0

    attempts_df = CompleteAttempts(lake.streams / "complete-attempts").read()
    assert_rows_equal(
        attempts_df.select("indicator_id", "record_count"), [("GDP", 3), ("POP", 3)]
    )
    windows_df = FetchHealth(lake.streams / "fetch-health").read()
    assert_rows_equal(windows_df.groupBy().sum("requests", "timeouts"), [(2, 0)])


def test_invalid_date_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("land", "--run-date", "2024/13/01")
