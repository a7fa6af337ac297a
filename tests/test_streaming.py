"""Streaming tests covering out-of-order input, restarts and micro-batch replay."""

import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward, golden
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    collect_rows,
    run_sql,
    mask_new_ids,
    write_table,
)
from yearbook.operators.star import denormalize_facts
from yearbook.queries import layers_sql, streams, streams_sql
from yearbook.queries.sandbox import LOAD_TIME
from yearbook.schemas import API_PAGES, FACT, RAW_OBSERVATIONS, STAR_TABLES, Table
from yearbook.sources.tables import get_star_paths, stream_table
from yearbook.sources.warehouse import FactBuckets
from yearbook.streaming.control import SnapshotReplacedError, await_all
from yearbook.streaming.keyed_table import KeyedTable
from yearbook.streaming.responses import CompleteAttempts, FetchHealth
from yearbook.streaming.snapshots import (
    LAST_BATCH_MARKER,
    CleanedSnapshots,
    CountryAverages,
    LatestValues,
    StarLoader,
)


def shuffled_parts(table, num_parts):
    rows = awkward.build_edge_case_tables()[table]
    random.Random(3).shuffle(rows)
    return [rows[start::num_parts] for start in range(num_parts)]


def crash_before_commit(monkeypatch, job_class, method_name, run_stream):
    """Fail a stream after it writes a micro-batch but before it commits the checkpoint."""
    write_batch = getattr(job_class, method_name)

    def write_then_fail(*args):
        write_batch(*args)
        raise OSError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job_class, method_name, write_then_fail)
        run_stream()


@pytest.mark.parametrize(
    ("job", "table", "sql"),
    [
        (CountryAverages, RAW_OBSERVATIONS, layers_sql.COUNTRY_AVERAGES),
        (LatestValues, RAW_OBSERVATIONS, streams_sql.LATEST_VALUES),
        (CompleteAttempts, API_PAGES, streams_sql.COMPLETE_ATTEMPTS),
        (FetchHealth, API_PAGES, streams_sql.FETCH_HEALTH),
    ],
    ids=["averages", "latest", "attempts", "health"],
)
def test_output_is_independent_of_order_batching_and_replay(
    spark, folder, monkeypatch, job, table, sql
):
    def run_stream():
        source_df = stream_table(spark, folder.uri, table, batch_bytes=1)
        await_all(job(folder / "home").start(source_df))

    for part_index, rows in enumerate(shuffled_parts(table, 3)):
        write_table(Path(folder.uri), table, rows, part=str(part_index))
        if part_index == 0:
            run_stream()
        elif part_index == 1:
            crash_before_commit(monkeypatch, job, "_store", run_stream)
    run_stream()
    assert_tables_equal(job(folder / "home").read(), run_sql(folder.uri, sql))


def test_cleaned_rows_are_appended_exactly_once_across_restarts(spark, folder):
    job = CleanedSnapshots(folder / "home")
    for part_index, rows in enumerate(shuffled_parts(RAW_OBSERVATIONS, 2)):
        write_table(Path(folder.uri), RAW_OBSERVATIONS, rows, part=str(part_index))
        await_all(job.start(stream_table(spark, folder.uri, RAW_OBSERVATIONS)))

    # Simulate an orphan file left by a failed task.
    part_file = next(Path(job.home.uri).glob("table/ingest_date=*/part-*"))
    shutil.copy(part_file, part_file.with_name("part-stray.parquet"))
    assert_tables_equal(job.read(), run_sql(folder.uri, streams_sql.DATED_OBSERVATIONS))


def test_running_stream_processes_new_snapshot(spark, lake):
    lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS))
    job = CountryAverages(lake.streams / "averages")
    query = job.start(
        stream_table(spark, lake.root.uri, RAW_OBSERVATIONS), every="1 second"
    )
    try:
        query.processAllAvailable()
        lake.raw.land_rows(create_df(spark, RAW_OBSERVATIONS, golden.DAY_2_ROWS))
        # The first call may only wait for a trigger that started before the new files landed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), golden.EXPECTED_SUMMARY)


def test_attempt_is_recorded_once_when_first_page_arrives_late(spark, folder):
    retry_pages = [
        row
        for row in awkward.build_edge_case_tables()[API_PAGES]
        if (row[0], row[2]) == ("retried", 2)
    ]
    first_page, second_page = retry_pages[:2]
    job = CompleteAttempts(folder / "home")
    row_counts = []
    for part_index, row in enumerate([second_page, first_page, second_page]):
        write_table(Path(folder.uri), API_PAGES, [row], part=str(part_index))
        await_all(job.start(stream_table(spark, folder.uri, API_PAGES)))
        row_counts.append(job.read().count())
    assert row_counts == [0, 1, 1]


def test_streaming_star_load_matches_batch_load_after_replay(
    spark, lake, tmp_path, monkeypatch
):
    tables = awkward.build_edge_case_tables()
    for table in STAR_TABLES:
        write_table(tmp_path, table, tables[table])
    lake.warehouse.adopt(get_star_paths(spark, str(tmp_path)))
    load_times = iter([LOAD_TIME, LOAD_TIME, LOAD_TIME.replace(hour=7)])
    job = StarLoader(lake.streams, lake.warehouse, lambda: next(load_times))

    def run_stream():
        await_all(*job.start(stream_table(spark, str(tmp_path), RAW_OBSERVATIONS)))

    first_batch, second_batch = shuffled_parts(RAW_OBSERVATIONS, 2)
    first_batch.append(
        awkward.raw_observation_row(awkward.DAYS[0], "GDP", "DD", "Dunmar", "2019", "8")
    )
    second_batch.append(
        awkward.raw_observation_row(awkward.DAYS[1], "GDP", "DD", "Danmar", "2019", "6")
    )
    second_batch.append(
        awkward.raw_observation_row(awkward.DAYS[1], "GDP", "ABCD", "Long", "2019", "1")
    )
    write_table(tmp_path, RAW_OBSERVATIONS, first_batch, part="first")
    run_stream()
    write_table(tmp_path, RAW_OBSERVATIONS, second_batch, part="second")
    crash_before_commit(monkeypatch, StarLoader, "_load", run_stream)
    before_replay = collect_rows(lake.warehouse.read()[FACT])
    run_stream()

    assert_rows_equal(lake.warehouse.read()[FACT], before_replay)
    assert re.fullmatch(
        r"[0-9a-f-]{36}/1", lake.warehouse.version().marks[LAST_BATCH_MARKER]
    )
    max_existing_id = max(row[0] for row in tables[FACT])
    facts = mask_new_ids(
        denormalize_facts(lake.warehouse.read()).toArrow(), max_existing_id
    )
    assert_tables_equal(facts, run_sql(tmp_path, streams_sql.FACTS_AFTER_STREAM))
    null_name_rows = run_sql(
        tmp_path, f"{streams_sql.DATED_OBSERVATIONS} WHERE country_name IS NULL"
    )
    reason_counts_df = job.read_quarantine().groupBy("reason").count()
    assert_rows_equal(
        reason_counts_df,
        [("overlong_text", 1), ("missing_name", null_name_rows.num_rows)],
    )


def test_keyed_table_compaction_keeps_latest_rows(spark, lake):
    table = Table("pairs", {"key": "string", "value": "int"}, unique=(("key",),))
    keyed_table = KeyedTable(lake.streams / "pairs" / "table", table, max_folders=2)
    expected = {}
    for batch in [{"a": 1, None: 1}, {"a": None, "b": 2}, {None: 3}, {"b": 0}]:
        keyed_table.upsert(create_df(spark, table, batch.items()))
        expected |= batch
        assert_rows_equal(keyed_table.read(), list(expected.items()))
        assert len({Path(uri).parent for uri in keyed_table.read().inputFiles()}) <= 2

    unused = set(map(Path, lake.unused_folders(keep_versions=1)))
    in_use = {
        Path(uri.removeprefix("file://")).parent
        for uri in keyed_table.read().inputFiles()
    }
    assert len(unused) == 2 and not unused & in_use


def test_overwritten_snapshot_fails_stream_without_double_counting(spark, lake):
    snapshot_df = create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS[:2])
    lake.raw.land_rows(snapshot_df)
    job = CountryAverages(lake.streams / "averages")
    source_df = stream_table(spark, lake.root.uri, RAW_OBSERVATIONS)
    query = job.start(source_df, every="1 second")
    try:
        query.processAllAvailable()
        lake.raw.land_rows(snapshot_df)
        with pytest.raises(StreamingQueryException, match="day=01 was landed again"):
            query.awaitTermination(60)
    finally:
        query.stop()
    with pytest.raises(SnapshotReplacedError):
        job.start(source_df)

    rebuilt_job = CountryAverages(lake.streams / "rebuilt")
    await_all(rebuilt_job.start(source_df))
    for stream_job in (job, rebuilt_job):
        assert_rows_equal(stream_job.read(), [("Arland", "AA", 150.0, 2)])


def test_stream_star_load_splits_backlog_into_micro_batches(
    spark, tmp_path, monkeypatch
):
    for table in STAR_TABLES:
        write_table(tmp_path, table, [])
    for part_index, rows in enumerate(shuffled_parts(RAW_OBSERVATIONS, 2)):
        write_table(tmp_path, RAW_OBSERVATIONS, rows, part=str(part_index))
    load_results, original_load = [], StarLoader._load
    monkeypatch.setattr(
        StarLoader, "_load", lambda *args: load_results.append(original_load(*args))
    )

    facts = mask_new_ids(streams.stream_star_load(spark, str(tmp_path)).toArrow(), 0)
    assert_tables_equal(facts, run_sql(tmp_path, streams_sql.FACTS_AFTER_STREAM))
    assert len(load_results) == 2


def test_bucket_count_scales_with_fact_table_size():
    counts = [FactBuckets.for_size(gib << 30).count for gib in (0, 2, 200, 10**5)]
    assert counts == [16, 64, 4096, 16384]
