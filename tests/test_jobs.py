from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import golden
from tests.awkward import response_body, raw_observation_row, api_record
from tests.golden import DAY_1, DAY_2, TIME_2
from tests.support import assert_rows_equal, create_df, collect_rows
from yearbook.operators import cleaning
from yearbook.plans import daily
from yearbook.plans.backfill import BackfillReport, backfill
from yearbook.plans.load import LOAD_CLOCK
from yearbook.plans.transform import stage_and_load, transform
from yearbook.queries import layers
from yearbook.schemas import (
    API_PAGES,
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_TIME,
    FACT,
    RAW_OBSERVATIONS,
)
from yearbook.sources.feed import FeedOutageError, LiveFeed, ReplayFeed
from yearbook.sources.lake import Lake
from yearbook.sources.layers import ExtractLayer, RawLayer
from yearbook.sources.staging import Staging
from yearbook.sources.warehouse import StarTransaction


def inject_failures(monkeypatch, target, method_name, failing_calls):
    """Patch a method to fail on the given call numbers (1-based) and return a list that records every call."""
    original, calls = getattr(target, method_name), []

    def flaky_method(*args):
        calls.append(method_name)
        if len(calls) in failing_calls:
            raise OSError("stopped on purpose")
        return original(*args)

    monkeypatch.setattr(target, method_name, flaky_method)
    return calls


def read_fact_values(lake):
    return lake.warehouse.read()[FACT].select("country_key", "time_key", "gdp_usd")


@pytest.fixture
def second_day_feed(spark, lake):
    """Land the first golden snapshot and return a feed that replays the second."""
    lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS))
    records = [
        api_record(country["id"], country["value"], "GDP", year, value)
        for _, _, country, _, year, value, *_ in golden.DAY_2_ROWS
    ]
    return ReplayFeed(
        create_df(
            spark,
            API_PAGES,
            [("GDP", DAY_2, 1, 1, TIME_2, 200, response_body(records))],
        )
    )


def test_transform_matches_golden_results(spark, lake):
    lake.raw.land_rows(
        create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS + golden.DAY_2_ROWS)
    )
    report = transform(lake, DAY_2)

    stats = report.cleaning
    star = lake.warehouse.read()
    assert report.succeeded
    assert (stats.raw_rows, stats.cleaned_rows, stats.dropped_rows) == (15, 13, 2)
    assert (len(stats.sample), report.summary.summary_rows) == (5, 8)
    assert [
        tuple(row.values()) for row in report.summary.top_countries
    ] == golden.EXPECTED_SUMMARY
    assert report.warehouse.staged_rows == lake.processed.read(DAY_2).count() == 13
    assert_rows_equal(lake.analytics.read(DAY_2), golden.EXPECTED_SUMMARY)
    assert_rows_equal(read_fact_values(lake), golden.EXPECTED_FACTS)
    assert_rows_equal(
        star[DIM_COUNTRY],
        [(*pair, None, None) for pair in golden.EXPECTED_COUNTRY_NAMES.items()],
    )
    assert_rows_equal(star[DIM_TIME], golden.EXPECTED_DIM_TIME)
    assert_rows_equal(star[DIM_INDICATOR], [("GDP", "GDP")])

    transform(lake, DAY_2)
    assert_rows_equal(lake.warehouse.read()[FACT], collect_rows(star[FACT]))


def test_rejected_transform_keeps_layers_and_reports_reason(spark, lake):
    rows = [
        *golden.DAY_1_ROWS,
        raw_observation_row(DAY_1, "GDP", "ABCD", "Long", "2000", "1"),
    ]
    report = transform(lake, DAY_1, records=create_df(spark, RAW_OBSERVATIONS, rows))
    assert not report.succeeded
    assert "country_iso3 is longer than 3" in report.warehouse.rejection
    assert (lake.processed.read(DAY_1).count(), lake.analytics.read(DAY_1).count()) == (
        8,
        7,
    )
    assert read_fact_values(lake).isEmpty()


def test_country_averages_are_sorted_descending(spark, larger_data):
    averages = [
        row.avg_gdp_usd for row in layers.country_average(spark, larger_data).collect()
    ]
    assert averages == sorted(averages, reverse=True)


def test_failing_stage_aborts_run_after_two_retries(lake, second_day_feed, monkeypatch):
    calls = inject_failures(monkeypatch, RawLayer, "land", {1, 2, 3})
    with pytest.raises(daily.StageFailedError, match="land"):
        daily.run_day(lake, second_day_feed, DAY_2, retry_seconds=0)
    assert len(calls) == 3
    assert not lake.processed.root.exists() and not lake.warehouse.exists()


def test_stage_retries_do_not_lose_or_duplicate_data(
    lake, second_day_feed, monkeypatch
):
    inject_failures(monkeypatch, ExtractLayer, "save", {1})
    inject_failures(monkeypatch, RawLayer, "land", {1, 2})
    inject_failures(monkeypatch, StarTransaction, "publish", {1})
    inject_failures(monkeypatch, Staging, "clear", {1})

    assert daily.run_day(lake, second_day_feed, DAY_2, retry_seconds=0).succeeded

    assert_rows_equal(lake.analytics.read(DAY_2), golden.EXPECTED_SUMMARY)
    assert_rows_equal(read_fact_values(lake), golden.EXPECTED_FACTS)
    assert lake.staging.read().isEmpty()


def test_run_reports_failure_when_no_extraction_completes(lake, second_day_feed):
    unavailable_feed = ReplayFeed(
        second_day_feed.logged.withColumn("http_status", F.lit(503))
    )
    report = daily.run_day(lake, unavailable_feed, DAY_2)
    assert (
        report.landed_days == [] and report.transform.succeeded and not report.succeeded
    )


def test_resumed_backfill_matches_sequential_daily_loads(
    spark, lake, tmp_path, monkeypatch
):
    bad_day = date(2024, 3, 3)
    last_day = date(2024, 3, 4)
    later_rows = [
        raw_observation_row(bad_day, "BAD", "AA", "Badland", "1990", "999"),
        raw_observation_row(bad_day, "GDP", "XX", None, "1777", "1"),
        raw_observation_row(last_day, "GDP", "CC", "Bedonia", "2009", "11"),
    ]
    records = create_df(
        spark, RAW_OBSERVATIONS, later_rows + golden.DAY_2_ROWS + golden.DAY_1_ROWS
    )
    sequential_lake = Lake(spark, str(tmp_path / "one_by_one"))
    for day in (DAY_1, DAY_2, bad_day, last_day):
        batch = cleaning.clean(records.filter(F.col("ingest_date") == day))
        stage_and_load(sequential_lake, batch, datetime.combine(day, LOAD_CLOCK))

    inject_failures(monkeypatch, StarTransaction, "publish", {2})
    with pytest.raises(OSError):
        backfill(lake, records, days_per_version=2)
    report = backfill(lake, records, days_per_version=2)

    assert report.loaded_days == [last_day]
    assert report.rejected_days == [
        (bad_day, "0 over-long rows, 1 codes without a name")
    ]
    for table, expected_df in sequential_lake.warehouse.read().items():
        assert_rows_equal(
            lake.warehouse.read()[table].drop(FACT.key),
            collect_rows(expected_df.drop(FACT.key)),
        )


def create_daily_observations(spark, *days: int):
    """Create observations for the years 2000 and 2000 + day on each given March day, with the day as the value."""
    rows = [
        raw_observation_row(
            date(2024, 3, day), "GDP", "AA", "Arland", str(year), str(day)
        )
        for day in days
        for year in (2000, 2000 + day)
    ]
    return create_df(spark, RAW_OBSERVATIONS, rows)


def test_backfill_publishes_each_day_and_replays_late_data_in_order(spark, lake):
    day_3 = date(2024, 3, 3)
    backfill(lake, create_daily_observations(spark, 1, 3))
    day_1_facts = lake.warehouse.read(lake.warehouse.version(2))[FACT]
    assert_rows_equal(
        day_1_facts.select("time_key", "gdp_usd"), [(2000, 1.0), (2001, 1.0)]
    )

    assert backfill(lake, create_daily_observations(spark, 2)) == BackfillReport(
        [], [], [DAY_2]
    )
    assert backfill(lake, create_daily_observations(spark, 1, 2, 3)).loaded_days == [
        DAY_2,
        day_3,
    ]
    assert backfill(lake, create_daily_observations(spark, 1, 2, 3)) == BackfillReport(
        [], [], []
    )
    expected = {2000: 3.0, 2001: 1.0, 2002: 2.0, 2003: 3.0}
    assert_rows_equal(read_fact_values(lake).drop("country_key"), expected.items())
    assert lake.warehouse.version().number == 5 and lake.staging.read().isEmpty()


def test_live_feed_outage_aborts_run_without_modifying_data(
    lake, second_day_feed, monkeypatch
):
    lake.create_warehouse()
    version = lake.warehouse.version()
    calls = inject_failures(monkeypatch, LiveFeed, "responses", set())
    unavailable_feed = LiveFeed(
        lambda *_: (None, None), ["GDP"], lake.responses, attempts=1, connections=1
    )
    with pytest.raises(daily.StageFailedError, match="extract") as exc_info:
        daily.run_day(lake, unavailable_feed, DAY_2, retry_seconds=0)
    assert isinstance(exc_info.value.__cause__, FeedOutageError) and len(calls) == 3
    assert lake.warehouse.version() == version
    assert_rows_equal(
        lake.store_sizes(TIME_2).filter("row_count > 0"), [("raw", 8, None)]
    )
