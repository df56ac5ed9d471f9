from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, values
from tradelake.plans.lake import Lake
from tradelake.schemas import DATE, LONG, STRING, schema
from tradelake.sources.catalog import PartitionedTable
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.scratch import get_shared_folder

KEY_VALUE_SCHEMA = schema(key=STRING, value=LONG)


@pytest.fixture
def pairs(spark):
    return lambda **entries: make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [{"key": key, "value": value} for key, value in entries.items()],
    )


def test_versions_remain_readable_after_upserts_deletes_and_compaction(lake, pairs):
    table = KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key", max_change_sets=3)
    assert (table.version(), values(table.read())) == (0, [])
    table.replace(pairs(a=1, b=1, c=1))
    table.upsert(pairs(a=2, d=2))
    table.upsert(pairs(a=3, b=None), removed=F.col("value").isNull())
    table.upsert(pairs(e=4))
    table.upsert(pairs(b=5))

    assert dict(values(table.read())) == {"a": 3, "b": 5, "c": 1, "d": 2, "e": 4}
    assert dict(values(table.read(3))) == {"a": 3, "c": 1, "d": 2}
    before_df, after_df = table.difference(2, 4)
    assert (dict(values(before_df)), dict(values(after_df))) == (
        {"a": 2, "b": 1},
        {"a": 3, "e": 4},
    )
    assert [Path(folder).name[:8] for folder in table.superseded_folders()] == [
        f"0000000{n}" for n in (1, 2, 3, 4)
    ]
    assert table.superseded_folders(oldest_needed=3) == []


def test_small_upserts_are_combined_without_rewriting_large_table(lake, pairs):
    table = KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key", max_change_sets=2)
    filler_df = lake.spark.range(20_000).selectExpr(
        "md5(string(id)) AS key", "-1 AS value"
    )
    table.replace(filler_df.union(pairs(a=1, b=1)))
    table.upsert(pairs(a=2, b=None), removed=F.col("value").isNull())
    table.upsert(pairs(c=3))
    table.upsert(pairs(a=4))

    def read_entries(version=None):
        return dict(values(table.read(version).filter("value > 0")))

    def list_input_folders():
        return sorted({Path(file).parent.name for file in table.read().inputFiles()})

    assert (read_entries(2), read_entries(3), read_entries()) == (
        {"a": 2},
        {"a": 2, "c": 3},
        {"a": 4, "c": 3},
    )
    assert list_input_folders() == ["00000001-full-8", "00000004-combined"]
    assert [dict(values(df)) for df in table.difference(3, 4)] == [{"a": 2}, {"a": 4}]
    assert [Path(folder).name for folder in table.superseded_folders(3)] == [
        "00000002-changes",
        "00000003-changes",
    ]
    table.compact()
    assert (read_entries(), list_input_folders()) == (
        {"a": 4, "c": 3},
        ["00000004-compacted-8"],
    )


@pytest.mark.parametrize("write", [KeyedTable.upsert, KeyedTable.replace])
def test_failed_write_is_not_committed_and_can_be_retried(lake, pairs, write):
    table = KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key")
    table.replace(pairs(a=1))
    two_partition_df = lake.spark.range(2, numPartitions=2)
    failing_df = two_partition_df.selectExpr(
        "'a' AS key", "if(id = 1, raise_error('lost'), 9) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        write(table, failing_df)
    assert (table.version(), values(table.read())) == (1, [("a", 1)])
    write(table, pairs(a=2))
    assert (table.version(), values(lake.spark.table(f"{lake.name}.pairs"))) == (
        2,
        [("a", 2)],
    )


def test_files_without_success_marker_are_ignored(lake, pairs):
    table = KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key")
    table.replace(pairs(a=1))
    writer = pairs(b=9).withColumn("_removed", F.lit(False)).write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        f"{table.path}/00000002-changes"
    )
    assert values(table.read()) == [("a", 1)]
    table.upsert(pairs(c=2))
    assert values(table.read()) == [("a", 1), ("c", 2)]


def test_attach_registers_existing_table_in_empty_catalog(lake, pairs):
    KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key").replace(pairs(a=1, b=1))
    KeyedTable(lake, "pairs", KEY_VALUE_SCHEMA, "key").upsert(pairs(b=2))
    session = lake.spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    table_name = KeyedTable(
        Lake(session, lake.root, f"{lake.name}_again"), "pairs", KEY_VALUE_SCHEMA, "key"
    ).attach()
    assert values(
        session.sql(f"SELECT * FROM {table_name} WHERE key IN ('a', 'b')")
    ) == [("a", 1), ("b", 2)]


def test_namespace_cannot_be_reused_with_different_root(lake, tmp_path):
    with pytest.raises(ValueError, match="belongs to"):
        Lake(lake.spark, str(tmp_path / "other"), lake.name)


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    lake, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    day1, day2, day3 = (date(2026, 7, day) for day in (1, 2, 3))
    table = PartitionedTable(lake, "days", schema(day=DATE, value=LONG), "day")

    def make_daily_df(value, *dates):
        return make_df(
            lake.spark, table.schema, [{"day": day, "value": value} for day in dates]
        )

    table.replace(make_daily_df(1, day1, day2, day3))
    table.replace_partitions(make_daily_df(2, day2), [day2, day3])
    assert values(table.read()) == [(day1, 1), (day2, 2)]
    table.replace_partitions(make_daily_df(0), [day2])
    assert values(lake.spark.table(table.attach()), "day") == [day1]
    table.replace(make_daily_df(3, day3))
    assert values(lake.spark.table(table.attach()), "day") == [day3]


def test_small_table_writes_few_files_despite_many_shuffle_partitions(lake, configure):
    configure({"spark.sql.shuffle.partitions": "500"})
    table = PartitionedTable(lake, "halves", schema(half=LONG, id=LONG), "half", ["id"])
    table.replace(lake.spark.range(2000).selectExpr("id % 2 AS half", "id"))
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 2000)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
