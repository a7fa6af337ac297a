"""Compare every query expressible in SQL with its reference SQL on sample, edge-case and empty tables."""

from functools import partial

import pytest

from tests.support import (
    assert_tables_equal,
    collect_rows,
    run_sql,
    with_canonical_json,
    mask_new_ids,
)
from yearbook.queries import (
    history,
    ingest,
    ingest_sql,
    jobs,
    jobs_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from yearbook.runtime import run_concurrently

WITH_NEW_IDS = {
    jobs.daily_run: jobs_sql.FACTS_AFTER_DAILY_RUN,
    jobs.transform_job: jobs_sql.FACTS_AFTER_TRANSFORM,
    jobs.backfill_star: jobs_sql.FACTS_AFTER_BACKFILL,
    jobs.merge_country_codes: jobs_sql.FACTS_AFTER_MERGING_CODES,
    warehouse.load_star: warehouse_sql.FACTS_AFTER_LOAD,
    warehouse.load_fact: warehouse_sql.FACTS_AFTER_KNOWN_KEYS,
    warehouse.load_fact_latest: warehouse_sql.FACTS_AFTER_LATEST_VALUES,
    warehouse.reload_after_delete: warehouse_sql.FACTS_AFTER_RELOAD,
    warehouse.star_change_feed: warehouse_sql.FACT_CHANGES,
    streams.stream_star_load: streams_sql.FACTS_AFTER_STREAM,
}


@pytest.fixture
def on_all_data(spark, sample_data, awkward_data, empty_data):
    """Run a check on all three datasets concurrently, since a single dataset leaves most cores idle."""

    def run_check(check, data_dir):
        try:
            check(data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    data_dirs = (sample_data, awkward_data, empty_data)
    return lambda check: run_concurrently(
        spark, *(partial(run_check, check, data_dir) for data_dir in data_dirs)
    )


@pytest.mark.parametrize("query", WITH_NEW_IDS)
def test_facts_match_sql_and_new_ids_exceed_existing_ids(spark, on_all_data, query):
    def check(data_dir):
        [(last_id,)] = collect_rows(
            run_sql(data_dir, "SELECT max(measurement_id) FROM fact_gdp")
        )
        facts = mask_new_ids(query(spark, data_dir).toArrow(), last_id or 0)
        assert_tables_equal(facts, run_sql(data_dir, WITH_NEW_IDS[query]))

    on_all_data(check)


def test_first_load_matches_sql_and_has_positive_ids(spark, on_all_data):
    def check(data_dir):
        facts = mask_new_ids(warehouse.star_first_load(spark, data_dir).toArrow(), 0)
        assert_tables_equal(
            facts, run_sql(data_dir, warehouse_sql.FACTS_AFTER_FIRST_LOAD)
        )

    on_all_data(check)


def test_extracted_records_match_sql_as_canonical_json(spark, on_all_data):
    def check(data_dir):
        records = ingest.extract_snapshots(spark, data_dir).toArrow()
        expected = run_sql(data_dir, ingest_sql.EXTRACTED_RECORDS)
        assert_tables_equal(
            with_canonical_json(records, "record"),
            with_canonical_json(expected, "record"),
        )

    on_all_data(check)
