import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import collect_dicts, make_df, values
from tradelake.operators import ordering
from tradelake.operators.ordering import (
    exact_quantiles,
    lowest,
    nearest,
    number_rows,
    with_running_aggregates,
    total,
)
from tradelake.schemas import LONG, STRING, schema

ROW_SCHEMA = schema(key=STRING, place=LONG, id=LONG, value=LONG)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    return [
        {
            "key": rng.choice(["hot", "hot", None, f"cold{rng.randrange(40)}"]),
            "place": rng.choice([None, 0, rng.randrange(50)]),
            "id": n,
            "value": rng.choice([None, None, None, rng.randrange(-9, 9)]),
        }
        for n in range(400)
    ]


def test_scan_folds_the_rows_on_either_side(spark, rows, any_block_size):
    def position(row):
        return (row["place"] is not None, row["place"], row["id"])

    def expected(row):
        group = sorted(
            (r for r in rows if r["key"] == row["key"] and r["value"] is not None),
            key=position,
        )
        earlier = [r["value"] for r in group if position(r) < position(row)][::-1]
        later = [r["value"] for r in group if position(r) > position(row)]
        folded = [
            (sum(side), min(side, default=None), next(iter(side), None))
            for side in (earlier, later)
        ]
        return (row["id"], *folded[0], *folded[1])

    before, after = (
        {
            f"{fold.__name__}_{side}": fold(F.col("value"))
            for fold in (total, lowest, nearest)
        }
        for side in ("before", "after")
    )
    scanned = with_running_aggregates(
        make_df(spark, ROW_SCHEMA, rows),
        ["key"],
        ["place", "id"],
        before=before,
        after=after,
    )
    assert values(scanned, "id", *before, *after) == [expected(row) for row in rows]


def test_a_hot_group_is_shared_by_many_tasks(spark, configure):
    configure(
        {
            ordering.BLOCK_ROWS_SETTING: "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    one_group = spark.range(100_000).withColumn("key", (F.col("id") < 0).cast("int"))
    scanned = with_running_aggregates(
        one_group, ["key"], ["id"], before={"earlier": total(F.lit(1))}
    )
    tasks = collect_dicts(
        scanned.groupBy(F.spark_partition_id()).agg(
            F.count_if(F.expr("earlier = id")).alias("right")
        )
    )
    assert sum(task["right"] for task in tasks) == 100_000
    assert max(task["right"] for task in tasks) < 25_000


def test_the_greatest_number_of_blocks_still_gives_exact_results(spark, configure):
    configure({ordering.BLOCK_ROWS_SETTING: "1"})
    size = 3 * ordering.MAX_BLOCKS
    one_group = spark.range(size).withColumn("key", F.col("id") < 0)
    assert (
        with_running_aggregates(
            one_group, ["key"], ["id"], before={"earlier": total(F.lit(1))}
        )
        .filter("earlier = id")
        .count()
        == size
    )


def test_rows_are_numbered_across_partitions(spark, configure, rows):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered = number_rows(
        make_df(spark, ROW_SCHEMA, rows), [F.desc_nulls_last("place"), "id"], "n"
    )
    expected = sorted(
        rows, key=lambda row: (row["place"] is None, -(row["place"] or 0), row["id"])
    )
    assert values(numbered, "n", "id") == [
        (n, row["id"]) for n, row in enumerate(expected, 1)
    ]
    assert number_rows(make_df(spark, ROW_SCHEMA, []), ["id"], "n").isEmpty()


def test_quantiles_are_values_at_exact_places(spark, rows, any_block_size):
    present = [row for row in rows if row["value"] is not None]
    shares = {"median": Fraction(1, 2), "tail": Fraction(95, 100)}
    result = collect_dicts(
        exact_quantiles(make_df(spark, ROW_SCHEMA, present), ["key"], "value", shares)
    )
    assert len(result) == len({row["key"] for row in present})
    for found in result:
        group = sorted(row["value"] for row in present if row["key"] == found["key"])
        places = {
            name: group[math.ceil(share * len(group)) - 1]
            for name, share in shares.items()
        }
        assert found == {"key": found["key"], "group_size": len(group), **places}


def test_winners_do_not_depend_on_row_order(spark):
    tied = [
        {"key": "k", "place": 1, "id": 1},
        {"key": "k", "place": 1, "id": 2},
        {"key": "k", "place": None, "id": 3},
    ]
    for arrival in (tied, tied[::-1]):
        assert values(
            ordering.max_row_per_key(
                make_df(spark, ROW_SCHEMA, arrival), ["key"], ["place"]
            ),
            "id",
        ) == [2]
        assert values(
            ordering.min_row_per_key(
                make_df(spark, ROW_SCHEMA, arrival), ["key"], ["place"]
            ),
            "id",
        ) == [3]
