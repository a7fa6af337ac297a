"""Tests for staging and export, using a Derby database embedded in the Spark process."""

import uuid

import pytest

from tests import golden
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    create_df,
    collect_rows,
    run_sql,
)
from yearbook.operators import cleaning
from yearbook.operators.constraints import ConstraintViolationError
from yearbook.plans.export import export_star, read_export
from yearbook.plans.load import retire_dimension_rows
from yearbook.plans.transform import stage_and_load
from yearbook.queries import layers, layers_sql
from yearbook.schemas import FACT, RAW_OBSERVATIONS, RETIRED_KEYS, STAGING
from yearbook.sources import jdbc
from yearbook.sources.lake import Lake
from yearbook.sources.staging import JdbcStaging, ParquetStaging

STALE_ROWS = [("Leftover", "LL", "GDP", 1999, 1.0)]


@pytest.fixture
def database():
    return {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}


@pytest.fixture(params=["parquet", "jdbc"])
def staging(spark, folder, database, request):
    table = (
        JdbcStaging(spark, database)
        if request.param == "jdbc"
        else ParquetStaging(folder)
    )
    table.create()
    assert table.read().isEmpty()
    table.replace(create_df(spark, STAGING, STALE_ROWS))
    return table


def test_replace_overwrites_batch_and_preserves_duplicates_nulls_and_empty_strings(
    spark, staging
):
    rows = [("", "", "", -5, 0.0)] * 2 + [
        (None,) * 5,
        ("É😀", "😀😀😀", "X", 9999, -1.5),
    ]
    assert (
        staging.replace(
            create_df(spark, STAGING, [*rows, ("A", "AA    ", "X", 2000, 1.0)])
        )
        == 5
    )
    assert_rows_equal(staging.read(), [*rows, ("A", "AA ", "X", 2000, 1.0)])


def test_length_violation_rejects_batch_and_leaves_staging_empty(spark, staging):
    with pytest.raises(ConstraintViolationError, match="country_iso3 is longer than 3"):
        staging.replace(
            create_df(spark, STAGING, [*STALE_ROWS, ("A", "ABCD", "X", 2000, 1.0)])
        )
    assert staging.read().isEmpty()
    assert staging.read().dtypes == list(STAGING.columns.items())


def test_task_retry_leaves_no_duplicate_rows(spark, database, monkeypatch):
    original_write = jdbc.write
    retry_modes = ["append"]

    def write_with_one_retry(df, options, mode):
        original_write(df, options, mode)
        if retry_modes:
            original_write(df, options, retry_modes.pop())

    monkeypatch.setattr(jdbc, "write", write_with_one_retry)
    staging = JdbcStaging(spark, database)
    staging.replace(create_df(spark, STAGING, STALE_ROWS))
    assert_rows_equal(staging.read(), STALE_ROWS)


def test_session_config_selects_staging_table(spark, sample_data, database):
    session = spark.newSession()
    session.conf.set("spark.yearbook.jdbc.url", database["url"])
    session.conf.set("spark.yearbook.jdbc.dbtable", "chosen")
    expected = run_sql(sample_data, layers_sql.STAGED_ROWS)
    assert_tables_equal(layers.stage_cleaned_rows(session, sample_data), expected)
    assert spark.read.jdbc(database["url"], "chosen").count() == expected.num_rows


def test_star_schema_loads_and_exports_over_jdbc(spark, tmp_path, database):
    lake = Lake(spark, str(tmp_path), JdbcStaging(spark, database))
    records = create_df(spark, RAW_OBSERVATIONS, golden.DAY_1_ROWS + golden.DAY_2_ROWS)
    assert (
        stage_and_load(lake, cleaning.clean(records), golden.TIME_1).staged_rows == 13
    )
    assert lake.staging.read().isEmpty()

    report = export_star(lake.warehouse, database)
    assert report.row_counts == {
        "dim_country": 6,
        "dim_time": 9,
        "dim_indicator": 1,
        "fact_gdp": 7,
    }
    retire_dimension_rows(
        lake.warehouse, create_df(spark, RETIRED_KEYS, [("country", "BB")])
    )
    export_star(lake.warehouse, database)
    for table, exported_df in read_export(spark, database).items():
        assert_rows_equal(exported_df, collect_rows(lake.warehouse.read()[table]))


def test_failed_export_preserves_previous_export(spark, lake, database):
    stage_and_load(
        lake, create_df(spark, STAGING, [("", "010", "GDP ", 1999, 1.0)]), golden.TIME_1
    )
    export_star(lake.warehouse, database)
    previous_star = lake.warehouse.read()
    target_db = jdbc.Database(spark, database)
    target_db.execute('ALTER TABLE fact_gdp ADD CHECK ("gdp_usd" > 0)')

    stage_and_load(
        lake,
        create_df(spark, STAGING, [("New", "NN", "NEW", 2000, -1.0)]),
        golden.TIME_2,
    )
    with pytest.raises(Exception, match="check constraint"):
        export_star(lake.warehouse, database)
    for table, exported_df in read_export(spark, database).items():
        assert_rows_equal(exported_df, collect_rows(previous_star[table]))
    tables = spark.read.jdbc(database["url"], "sys.systables").filter("tabletype = 'T'")
    assert tables.count() == 4

    target_db.execute("DELETE FROM dim_time")
    assert read_export(spark, database)[FACT].isEmpty()
