"""Tests for query plan and runtime properties that only matter at scale or on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from yearbook import runtime
from yearbook.operators import merge, pages, revisions, star
from yearbook.queries import ingest, layers, quality, reports
from yearbook.schemas import API_PAGES, FACT, FACT_KEY, STAGING
from yearbook.sources.tables import read_table


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[-:] Exchange ", plan))


@pytest.fixture
def large_scale(spark):
    """Return a session with automatic broadcast joins disabled to simulate planning for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def test_summary_prunes_scan_to_required_fields(large_scale, sample_data):
    plan = get_final_plan(layers.top_countries(large_scale, sample_data))
    assert (
        "ReadSchema: struct<country:struct<id:string,value:string>,value:string>"
        in plan
    )
    assert "TakeOrderedAndProject" in plan and count_shuffles(plan) == 1


@pytest.mark.parametrize(
    "query",
    [
        reports.yearly_growth,
        reports.moving_average,
        reports.series_coverage,
        reports.decline_spells,
        reports.growth_outliers,
    ],
)
def test_series_reports_shuffle_once_and_push_down_filters(
    large_scale, sample_data, query
):
    plan = get_final_plan(query(large_scale, sample_data))
    assert count_shuffles(plan) == 1
    assert "LessThan(gdp_usd,Infinity)" in plan


@pytest.mark.parametrize(
    "query",
    [ingest.snapshot_file_audit, ingest.snapshot_schema_drift, quality.check_lengths],
)
def test_files_are_parsed_once(large_scale, sample_data, query):
    plan = get_final_plan(query(large_scale, sample_data))
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1


def test_page_bodies_are_parsed_once_without_being_shuffled(large_scale, sample_data):
    plan = get_final_plan(
        pages.inspect_pages(read_table(large_scale, sample_data, API_PAGES))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "body" not in plan.split("Exchange")[0]


def test_fact_merge_aggregates_batch_once_without_single_partition_stage(
    large_scale, sample_data
):
    incoming = star.get_max_values(read_table(large_scale, sample_data, STAGING))
    stored = read_table(large_scale, sample_data, FACT)
    plan = get_final_plan(
        merge.upsert_with_ids(stored, incoming, FACT_KEY, FACT.key, last_id=2**40)
    )
    assert plan.count("stg_gdp.parquet") == 1 and "partial_max" in plan
    assert "SinglePartition" not in plan and "Broadcast" not in plan


def test_merge_assigns_same_ids_after_shuffle_file_loss(large_scale, sample_data):
    incoming = star.get_max_values(read_table(large_scale, sample_data, STAGING))
    merged = star.merge_facts(
        read_table(large_scale, sample_data, FACT), incoming, last_id=2**40
    )
    original_rows = merged.collect()
    spark_env = large_scale.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(merged.collect()) == set(original_rows)


def test_skewed_snapshot_triggers_adaptive_skew_join(large_scale):
    large_scale.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    large_scale.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    large_scale.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    observations = large_scale.range(30_000).selectExpr(
        "if(id % 3 > 0, 'HOT', string(id % 100)) AS indicator_id",
        "string(id) AS country_iso3",
        "2000 + int(id % 7) AS year",
        "double(id) AS gdp_usd",
        "date_add(DATE '2025-01-01', if(id % 3 > 0, 0, int(id % 5))) AS ingest_date",
    )
    for report in (revisions.changes, revisions.masked):
        assert "skew=true" in get_final_plan(report(observations))


def test_revision_summary_partitions_scale_with_row_count(large_scale):
    cores = large_scale.sparkContext.defaultParallelism
    for num_tasks in (2 * cores, 6 * cores):
        observations = large_scale.range(100 * num_tasks).selectExpr(
            "string(id DIV 2 % 2) AS indicator_id",
            "string(id DIV 2) AS country_iso3",
            "int(id DIV 2 % 7) AS year",
            "double(2 + id % 2) AS gdp_usd",
            "date_add(DATE '2025-01-01', int(id % 2)) AS ingest_date",
        )
        summary = revisions.summary(observations, rows_per_task=100)
        plan = get_final_plan(summary)
        scan_stage = plan.rpartition("Exchange ")[2]
        assert (
            f", {num_tasks}), REPARTITION_BY_NUM" in scan_stage
            and "Aggregate" not in scan_stage
        )
        assert count_shuffles(plan) == 2
        assert_rows_equal(
            summary,
            [(name, 25 * num_tasks, 25 * num_tasks, 0, 0.5, 0.5) for name in "01"],
        )


def test_broadcasts_only_below_size_limit(large_scale):
    facts = large_scale.range(1000)
    lookup_df = large_scale.range(100).withColumn("text", F.lit("x" * 100))
    for limit, expected in [(20_000, True), (10_000, False)]:
        plan = get_final_plan(
            facts.join(runtime.broadcast_if_small(lookup_df, limit), "id")
        )
        assert ("BroadcastHashJoin" in plan) is expected


def test_scratch_folder_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    assert runtime.create_scratch_folder(session, "test").uri.startswith(
        f"{tmp_path}/yearbook-test-"
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_respect_session_config_and_revert_on_exit(large_scale):
    configured_key = "spark.sql.autoBroadcastJoinThreshold"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.default_settings(large_scale, {configured_key: "5", unset_key: "7"}):
        assert (
            large_scale.conf.get(configured_key),
            large_scale.conf.get(unset_key),
        ) == ("-1", "7")
    assert (
        large_scale.conf.get(configured_key),
        large_scale.conf.get(unset_key, None),
    ) == ("-1", None)
