"""Tests for the physical plan properties that performance at scale depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import parse_utc, values
from tradelake.operators import graph
from tradelake.operators.job_graph import build_dependency_edges
from tradelake.operators.joins import join_lookup
from tradelake.operators.merge import compute_merge_changes
from tradelake.operators.ordering import (
    BLOCK_ROWS_SETTING,
    with_running_aggregates,
    total,
)
from tradelake.operators.quality import TRADE_RULES, check_rules
from tradelake.operators.versions import silver_trades
from tradelake.plans.lake import Lake
from tradelake.queries import reports
from tradelake.session import repartition_small_scan
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.scratch import materialize
from tradelake.sources.tables import read_table


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that executes a DataFrame and returns its final plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )

    def get_final_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def test_silver_parses_once_and_partially_aggregates_before_single_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(silver_trades(read_table(spark, data_dir, "bronze_trades")))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    assert len(re.findall(r"try_cast\(price#", plan)) == 1


def test_merge_prunes_columns_and_semi_joins_without_shuffling_curated(
    spark, lake, data_dir, plan_of
):
    staged = read_table(spark, data_dir, "staged_trades")
    lake.adopt_curated(read_table(spark, data_dir, "curated_trades"))
    lake.curated.upsert(lake.curated.read().filter("version > 1"))
    plan = plan_of(
        compute_merge_changes(
            staged, lake.curated.matching(staged), parse_utc("2026-09-01")
        )
    )
    snapshot_scan = re.search(
        r"Bucketed: true.*ReadSchema: struct<trade_id:string,version:int>", plan
    )
    assert (
        "Exchange"
        not in plan[
            plan.rindex("LeftSemi", 0, snapshot_scan.start()) : snapshot_scan.start()
        ]
    )


def test_symbol_lookup_pushes_down_symbol_and_time_filters(spark, data_dir, plan_of):
    plan = plan_of(reports.symbol_range_notional(spark, data_dir))
    [pushed_filters] = re.findall(r"PushedFilters: \[(.*)\], ReadSchema", plan)
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(symbol",
            "GreaterThanOrEqual(trade_date",
            "LessThan(executed_at",
        )
    )


def test_curated_date_lookup_is_pruned_without_timestamp_statistics(
    spark, lake, data_dir, configure, plan_of
):
    configure({"spark.sql.parquet.outputTimestampType": "INT96"})
    lake.adopt_curated(read_table(spark, data_dir, "curated_trades"))
    days = [date(1970, 1, 1), date(2026, 6, 29), date(2026, 7, 1)]
    result = Lake(spark, lake.root, f"{lake.name}_again").curated_on(days)
    plan = plan_of(result)
    [(partition_filters, pushed_filters)] = re.findall(
        r"PartitionFilters: \[(.*)\], PushedFilters: \[(.*)\], ReadSchema", plan
    )
    assert "month" in partition_filters and "In(trade_date" in pushed_filters
    assert {timestamp.date() for timestamp in values(result, "executed_at")} == set(
        days[1:]
    )


@pytest.mark.parametrize(
    "wanted",
    ["id % 100000 = 7", "id BETWEEN 990000 AND 992000 OR id = 5"],
    ids=["ten", "a run"],
)
def test_small_batch_lookup_skips_most_rows_of_large_table(
    spark, lake, configure, wanted
):
    configure(
        {"parquet.page.row.count.limit": "1000", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(1_000_000).withColumn("key", F.format_string("T%07d", "id"))
    table = KeyedTable(lake, "state", df.schema, "key", buckets=4)
    batch = df.filter(wanted)
    table.replace(df)
    matched = table.matching_few(batch)
    assert sorted(matched.collect()) == batch.collect()
    scan_metrics = (
        matched._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    )
    assert batch.count() <= scan_metrics.apply("numOutputRows").value() < 50_000


def test_rule_checks_use_whole_stage_codegen(spark, data_dir, plan_of):
    plan = plan_of(
        check_rules(read_table(spark, data_dir, "staged_trades"), TRADE_RULES)
    )
    assert "*(1) Project" in plan


def test_only_scans_with_too_few_splits_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(100, numPartitions=2 * cores)
    assert repartition_small_scan(df, splits_per_core=2) is df
    assert (
        repartition_small_scan(df.coalesce(1), splits_per_core=2).rdd.getNumPartitions()
        == cores
    )


def test_running_aggregates_use_single_window_when_groups_are_small(
    spark, configure, plan_of
):
    configure({BLOCK_ROWS_SETTING: "1000"})
    df = spark.range(50_000).withColumn("key", F.col("id") % 10_000)
    plan = plan_of(
        with_running_aggregates(
            df, ["key"], ["id"], before={"earlier": total(F.lit(1))}
        ).filter("earlier <> id div 10000")
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


@pytest.fixture
def small_partitions(configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )


def test_lookup_against_own_aggregate_uses_skew_join(spark, small_partitions, plan_of):
    df = spark.range(100_000).withColumn("key", F.expr("if(id % 100 = 0, id, NULL)"))
    assert "skew=true" in plan_of(
        join_lookup(df, df.groupBy("key").count(), ["key"]).filter(
            "id + count > 198990"
        )
    )


@pytest.mark.parametrize("join", ["finding edges", "doubling paths"])
def test_high_fan_out_job_triggers_skew_join_without_force_optimize(
    spark, configure, small_partitions, plan_of, join
):
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    edges = spark.range(50_000).selectExpr(
        "id AS node", "if(id % 100 = 0, id div 2, 1) AS source", "1 AS span"
    )
    catalog = edges.selectExpr(
        "string(node) AS job_name", "array(string(source)) AS depends_on"
    )
    joined = (
        build_dependency_edges(catalog)
        if join == "finding edges"
        else graph._shortcut_links(materialize(edges), 8, F.min)
    )
    assert "skew=true" in plan_of(joined)
