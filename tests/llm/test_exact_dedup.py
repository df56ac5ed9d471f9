import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    uses_python_workers,
)
from tests.support import assert_tables_equal, values
from tradelake.llm.exact_dedup import DigestCollision, find_exact_duplicates
from tradelake.llm.queries import EXACT_DEDUP_SQL, exact_dedup


@pytest.mark.parametrize("fan_in, rounds", [(2, 4), (3, 3), (16, 1)])
def test_tree_aggregation_finds_min_id_per_text_for_any_fan_in(spark, fan_in, rounds):
    ids_df = spark.range(300, numPartitions=11)
    documents_df = ids_df.selectExpr(
        "id AS doc_id", "string(if(id < 290, id % 7, id)) AS text"
    )
    result_df = find_exact_duplicates(documents_df, fan_in=fan_in, compare_texts=False)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 2 * rounds and not uses_python_workers(
        result_df
    )
    expected = [(n, n % 7, len(range(n % 7, 290, 7))) for n in range(290)] + [
        (n, n, 1) for n in range(290, 300)
    ]
    assert values(result_df, "doc_id", "keep_id", "group_size") == expected


def test_digest_collision_does_not_merge_distinct_texts(spark):
    result_df = find_exact_duplicates(
        make_documents_df(spark, ["ab", "ba", "ab"]), digest=F.length
    )
    assert values(result_df, "doc_id", "keep_id") == [(0, 0), (1, 1), (2, 0)]


def test_byte_comparison_raises_when_all_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    with pytest.raises(DigestCollision):
        find_exact_duplicates(make_documents_df(spark, ["ab", "ba"]), digest=F.length)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None),
        (2, ""),
        (None, ""),
        (None, "own"),
        (-3, "a"),
        (-3, "a"),
        (-4, "a"),
        (5, "A"),
    ]
    result_df = find_exact_duplicates(
        add_conflicting_columns(
            make_documents_df(spark, [*rows, (6, long_text), (7, long_text + " ")])
        ),
        keep="largest",
    )
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 2, 3, False),
        (-4, -3, 3, False),
        (-3, -3, 3, True),
        (-3, -3, 3, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (5, 5, 1, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
    ]
    assert find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").to_view("documents")
    assert_tables_equal(
        exact_dedup(spark, data_dir).toArrow(),
        connection.sql(EXACT_DEDUP_SQL).to_arrow_table(),
    )
