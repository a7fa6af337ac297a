from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests import golden
from tests.awkward import raw_observation_row
from tests.golden import DAY_1, DAY_2, TIME_1, TIME_2
from tests.support import assert_rows_equal, create_df, collect_rows, write_table
from yearbook.operators import cleaning, reconciliation, star
from yearbook.operators.constraints import ConstraintViolationError
from yearbook.plans import load
from yearbook.queries.quality import check_star
from yearbook.schemas import (
    COUNTRY_PROFILES,
    DIM_COUNTRY,
    DIM_INDICATOR,
    DIM_TIME,
    FACT,
    RAW_OBSERVATIONS,
    RETIRED_KEYS,
    STAGING,
)
from yearbook.sources.tables import get_star_paths


def load_records(lake, records, load_time):
    lake.staging.replace(
        cleaning.clean(create_df(lake.spark, RAW_OBSERVATIONS, records))
    )
    return load.load_staged(lake.warehouse, lake.staging, load_time)


def read_facts_by_key(lake):
    """Map each (country, year) key to its (measurement ID, value, load time)."""
    rows = collect_rows(lake.warehouse.read()[FACT])
    return {
        (code, year): (fact_id, value, loaded_at)
        for fact_id, code, year, _, value, loaded_at in rows
    }


@pytest.fixture
def loaded(lake):
    lake.create_warehouse()
    load_records(lake, golden.DAY_1_ROWS, TIME_1)
    return lake


def test_upsert_updates_values_and_preserves_ids_and_dimension_edits(loaded):
    before = read_facts_by_key(loaded)
    txn = loaded.warehouse.begin()
    txn.write(
        {
            DIM_COUNTRY: txn.stored[DIM_COUNTRY].withColumn("region", F.lit("North")),
            DIM_INDICATOR: txn.stored[DIM_INDICATOR].withColumn(
                "indicator_name", F.lit("Output")
            ),
        }
    )
    txn.publish()

    load_records(loaded, golden.DAY_2_ROWS, TIME_2)

    after = read_facts_by_key(loaded)
    tables = loaded.warehouse.read()
    assert {key: after[key][0] for key in before} == {
        key: row[0] for key, row in before.items()
    }
    assert (
        min(after[key][0] for key in after.keys() - before.keys())
        > max(before.values())[0]
    )
    assert after["AA", 1990][1:] == (180.0, TIME_2)
    assert after["AA", 1989][1:] == (100.0, TIME_2)
    assert after["BB", 1999][1:] == (50.0, TIME_1)
    countries = collect_rows(tables[DIM_COUNTRY])
    assert {("CC", "Cedonia", "North", None), ("FF", "Farrow", None, None)} < set(
        countries
    )
    assert_rows_equal(tables[DIM_INDICATOR], [("GDP", "Output")])
    assert loaded.staging.read().isEmpty()


def test_create_warehouse_is_idempotent(spark, loaded):
    loaded.staging.replace(
        create_df(spark, STAGING, [("Arland", "AA", "GDP", 2000, 1.0)])
    )
    version = loaded.warehouse.version()
    loaded.create_warehouse()
    assert loaded.warehouse.version() == version
    assert loaded.staging.read().count() == 1


def test_null_country_name_fails_load_without_changing_warehouse_or_staging(
    spark, loaded
):
    batch = [(None, "AA", "GDP", 2000, 1.0), ("Newland", "NN", "NEW", 2001, 2.0)]
    loaded.staging.replace(create_df(spark, STAGING, batch))
    version = loaded.warehouse.version()
    with pytest.raises(ConstraintViolationError) as exc_info:
        load.load_staged(loaded.warehouse, loaded.staging, TIME_2)
    assert exc_info.value.violations == {"dim_country.country_name is null": 1}
    assert loaded.warehouse.version() == version
    assert_rows_equal(loaded.staging.read(), batch)


def test_publish_rejects_unique_and_foreign_key_violations(loaded):
    txn = loaded.warehouse.begin()
    facts_df = txn.stored[FACT]
    years_df = txn.stored[DIM_TIME]
    txn.write(
        {
            FACT: facts_df.union(facts_df.filter("time_key = 1999")),
            DIM_TIME: years_df.limit(0),
        }
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        txn.publish()
    assert exc_info.value.violations == {
        "fact_gdp(measurement_id) repeats": 2,
        "fact_gdp(indicator_key, country_key, time_key) repeats": 2,
        "fact_gdp.time_key is not in dim_time": 5,
    }
    assert loaded.warehouse.version() == txn.base


def test_publish_fails_after_concurrent_commit(loaded):
    stale_txn = loaded.warehouse.begin()
    stale_txn.write({DIM_TIME: stale_txn.stored[DIM_TIME]})
    load_records(loaded, golden.DAY_2_ROWS, TIME_2)
    with pytest.raises(FileExistsError):
        stale_txn.publish()
    assert len(read_facts_by_key(loaded)) == 7
    assert stale_txn.stored[FACT].count() == 4


def test_deleted_fact_ids_are_not_reused(spark, loaded):
    max_id = max(read_facts_by_key(loaded).values())[0]
    load.retire_dimension_rows(
        loaded.warehouse, create_df(spark, RETIRED_KEYS, [("indicator", "GDP")])
    )
    assert read_facts_by_key(loaded) == {}
    load_records(loaded, golden.DAY_1_ROWS, TIME_2)
    assert min(read_facts_by_key(loaded).values())[0] > max_id


def test_restore_rolls_back_load_and_preserves_id_high_water_mark(loaded):
    initial_version = loaded.warehouse.version()
    before = read_facts_by_key(loaded)
    load_records(loaded, golden.DAY_2_ROWS, TIME_2)
    max_id = max(read_facts_by_key(loaded).values())[0]
    assert loaded.warehouse.restore(initial_version.number).last_id == max_id
    assert read_facts_by_key(loaded) == before


def test_unused_folders_excludes_recent_versions_and_open_transactions(loaded):
    open_txn = loaded.warehouse.begin()
    open_txn.write({DIM_TIME: open_txn.stored[DIM_TIME]})
    v1_paths = [
        path for [path] in loaded.warehouse.paths(loaded.warehouse.version(1)).values()
    ]
    assert loaded.warehouse.unused_folders(keep_versions=1) == v1_paths
    assert loaded.warehouse.unused_folders(keep_versions=2) == []
    assert all(Path(path).exists() for path in v1_paths)


def test_single_indicator_update_rewrites_only_its_bucket(spark, lake):
    def load_and_verify(values, num_buckets):
        rows = [
            ("Arland", "AA", indicator, 2000, value)
            for indicator, value in values.items()
        ]
        incoming = star.build_batch_star(create_df(spark, STAGING, rows), TIME_1)
        load.load(
            lake.warehouse.begin_for(incoming[DIM_INDICATOR], num_buckets), incoming
        )
        expected.update(values)
        facts_df = lake.warehouse.read()[FACT]
        assert_rows_equal(facts_df.select("indicator_key", "gdp_usd"), expected.items())
        return set(lake.warehouse.paths()[FACT])

    expected = {}
    lake.warehouse.create()
    before = load_and_verify({f"I{i}": 1.0 for i in range(30)}, num_buckets=4)
    after = load_and_verify({"I7": 2.0}, num_buckets=4)
    assert len(before) == len(after) == 4 and len(before & after) == 3
    unused = tuple(lake.warehouse.unused_folders(keep_versions=1))
    assert not any(path.startswith(unused) for path in after)
    assert not after & load_and_verify({"NEW": 3.0}, num_buckets=2)


def test_load_succeeds_after_task_retries(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    cleaned_df = cleaning.clean(
        create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS + golden.DAY_2_ROWS)
    )
    flaky_df = cleaned_df.coalesce(2).mapInArrow(fail_on_first_attempt, STAGING.schema)
    lake.warehouse.create()
    report = load.load(lake.warehouse.begin(), star.build_batch_star(flaky_df, TIME_1))

    assert (
        sorted((*key, row[1]) for key, row in read_facts_by_key(lake).items())
        == golden.EXPECTED_FACTS
    )
    assert report.row_counts == {
        "dim_country": 6,
        "dim_indicator": 1,
        "dim_time": 9,
        "fact_gdp": 7,
    }


def test_preexisting_constraint_violation_does_not_block_loads(spark, lake, tmp_path):
    write_table(
        tmp_path, DIM_TIME, [(1950, 1950, 1950, "an era with far too long a name")]
    )
    for table in (DIM_COUNTRY, DIM_INDICATOR, FACT):
        write_table(tmp_path, table, [])
    lake.warehouse.adopt(get_star_paths(spark, str(tmp_path)))
    assert load_records(lake, golden.DAY_1_ROWS, TIME_1).row_counts["fact_gdp"] == 4


def test_check_star_counts_violations_per_constraint(spark, tmp_path, sample_data):
    write_table(
        tmp_path, DIM_COUNTRY, [("AA", None, None, None), ("ABCD", "Long", None, None)]
    )
    write_table(tmp_path, DIM_TIME, [(2000, 2000, 2000, None)] * 2)
    write_table(tmp_path, DIM_INDICATOR, [])
    write_table(
        tmp_path, FACT, [(1, "AA", year, "GDP", 1.0, None) for year in (2000, None)]
    )
    assert dict(
        collect_rows(check_star(spark, str(tmp_path)).filter("row_count > 0"))
    ) == {
        "dim_country.country_name is null": 1,
        "dim_country.country_key is longer than 3": 1,
        "dim_time(time_key) repeats": 2,
        "fact_gdp.time_key is null": 1,
        "fact_gdp(measurement_id) repeats": 2,
        "fact_gdp.indicator_key is not in dim_indicator": 2,
    }
    assert {count for _, count in collect_rows(check_star(spark, sample_data))} == {0}


def test_dimension_loads_do_not_read_fact_files(spark, lake, tmp_path):
    for table in FACT.parents:
        write_table(tmp_path, table, [])
    # Write a corrupt fact file so that any attempt to read it fails.
    (tmp_path / "fact_gdp.parquet").write_text("not Parquet")
    lake.warehouse.adopt(get_star_paths(spark, str(tmp_path)))
    batch_df = create_df(spark, STAGING, [("Arland", "AA", "GDP", 2000, 1.0)])
    for dimension in FACT.parents:
        assert (
            load.load_dimension(lake.warehouse, batch_df, dimension).row_counts[
                dimension.name
            ]
            == 1
        )
    profiles_df = create_df(spark, COUNTRY_PROFILES, [("AA", DAY_1, "N", "")])
    load.classify_countries(lake.warehouse, profiles_df)
    assert_rows_equal(lake.warehouse.read()[DIM_COUNTRY], [("AA", "Arland", "N", None)])


def test_only_unreferenced_dimension_keys_can_be_deleted(loaded):
    def delete_year(year):
        txn = loaded.warehouse.begin()
        txn.write({DIM_TIME: txn.stored[DIM_TIME].filter(F.col("time_key") != year)})
        txn.publish()

    delete_year(2010)
    with pytest.raises(ConstraintViolationError) as exc_info:
        delete_year(1999)
    assert exc_info.value.violations == {"fact_gdp.time_key is not in dim_time": 1}


def test_adopted_id_high_water_mark_is_preserved_after_fact_deletion(
    spark, lake, tmp_path
):
    for table in FACT.parents:
        write_table(tmp_path, table, [])
    write_table(tmp_path, FACT, [(2**40, "AA", 2000, "GDP", 1.0, None)])
    lake.warehouse.adopt(get_star_paths(spark, str(tmp_path)))
    assert (
        load.retire_dimension_rows(
            lake.warehouse, create_df(spark, RETIRED_KEYS, [])
        ).row_counts["fact_gdp"]
        == 0
    )
    assert lake.warehouse.last_id() == 2**40


def test_applying_change_feed_reproduces_current_facts(spark, loaded):
    before_df = loaded.warehouse.read()[FACT]
    load.retire_dimension_rows(
        loaded.warehouse, create_df(spark, RETIRED_KEYS, [("country", "CC")])
    )
    load_records(loaded, golden.DAY_2_ROWS, TIME_2)
    after_df = loaded.warehouse.read()[FACT]

    replica = {row[0]: row for row in collect_rows(before_df)}
    change_types = []
    for row in reconciliation.diff_facts(before_df, after_df).collect():
        change_types.append(row.change_type)
        fact = tuple(row[name.replace("gdp_usd", "new_value")] for name in FACT.columns)
        replica[row.measurement_id] = None if row.change_type == "deleted" else fact
    assert_rows_equal(after_df, filter(None, replica.values()))
    assert sorted(change_types) == [
        "deleted",
        *["inserted"] * 4,
        "restamped",
        "updated",
    ]


def test_merge_countries_prefers_current_code_and_fills_missing_data(spark, lake):
    old_rows = [
        raw_observation_row(DAY_1, "GDP", "AA", "Arland", year, "1")
        for year in ("1999", "2000")
    ]
    new_rows = [
        raw_observation_row(DAY_2, "GDP", "AR", "Arland", "2000", "0"),
        golden.DAY_1_ROWS[2],
    ]
    lake.create_warehouse()
    load_records(lake, old_rows + new_rows, TIME_1)
    profiles = [("AA", DAY_1, "North", "Low"), ("AR", DAY_1, None, "High")]
    load.classify_countries(
        lake.warehouse, create_df(spark, COUNTRY_PROFILES, profiles)
    )
    expected = read_facts_by_key(lake)
    expected["AR", 1999], _ = expected.pop(("AA", 1999)), expected.pop(("AA", 2000))

    for _ in range(2):
        load.merge_countries(
            lake.warehouse, create_df(spark, RAW_OBSERVATIONS, old_rows + new_rows)
        )
        assert read_facts_by_key(lake) == expected
        expected_countries = [
            ("AR", "Arland", "North", "High"),
            ("BB", "Borvia", None, None),
        ]
        assert_rows_equal(lake.warehouse.read()[DIM_COUNTRY], expected_countries)
