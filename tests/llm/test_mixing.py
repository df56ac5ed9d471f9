from collections import Counter

import pytest

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
)
from tests.support import collect_dicts, values
from tradelake.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    schedule_blocks,
)
from tradelake.llm.queries import source_mix


def test_slots_are_ranked_per_source_and_every_prefix_is_balanced(spark):
    block_ranges = [(0, 2000), (2000, 1), (2001, 0), (2001, 999)]
    slots = values(
        schedule_blocks(
            spark.createDataFrame(block_ranges, "first_block long, blocks long"), 3000
        ),
        "slot",
        "block",
    )
    for first, count in block_ranges:
        source_slots = [
            (position, block)
            for position, (_, block) in enumerate(slots)
            if first <= block < first + count
        ]
        assert [block for _, block in source_slots] == list(range(first, first + count))
        assert all(
            abs(block - first - position * count / 3000) < 5
            for position, block in source_slots
        )


def test_redistributes_excess_quota_from_small_sources(spark):
    sizes = {"a": 10, "b": 70, "c": 420, "d": 500}
    rows = [
        (1000 * ord(name) + n, "w " * 10, name)
        for name, size in sizes.items()
        for n in range(size // 10)
    ]
    documents_df = make_documents_df(spark, rows)
    mix = mix_sources(
        documents_df, named_weights({"a": 3, "b": 2, "c": 4, "d": 1}), block_words=16
    )
    source_totals_df = mix.taken().groupBy("source", "target").sum("taken")
    assert values(source_totals_df) == [
        ("a", 30, 30),
        ("b", 210, 210),
        ("c", 608, 608),
        ("d", 152, 152),
    ]
    block_size_counts = Counter(
        values(mix.spans.groupBy("slot").sum("words"), "sum(words)")
    )
    assert block_size_counts == {16: 1 + 13 + 38 + 9, 14: 1, 2: 1, 8: 1}
    assert values(mix.rows(documents_df).groupBy("source").count()) == [
        ("a", 3),
        ("b", 21),
        ("c", 61),
        ("d", 15),
    ]


def test_query_meets_targets_regardless_of_partitioning(spark, data_dir, configure):
    result = collect_dicts(source_mix(spark, data_dir).orderBy("doc_id"))
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_input_rows(data_dir)
    }
    assert {row["doc_id"]: row["size"] for row in result} == sizes
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in result)
    targets = {row["source"]: row["target"] for row in result}
    sampled_words = Counter()
    for row in result:
        sampled_words[row["source"]] += row["taken"]
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted(targets))}
    words_per_weight = sum(sizes.values()) / sum(weights.values())
    assert targets == pytest.approx(
        {source: words_per_weight * weight for source, weight in weights.items()}
    )
    assert sampled_words == pytest.approx(targets, abs=0.5)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_dicts(source_mix(spark, data_dir).orderBy("doc_id")) == result


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "w " * 90_000, "b"),
        *[(3, "x y", None)] * 2,
    ]
    documents_df = add_conflicting_columns(make_documents_df(spark, rows))
    mix = mix_sources(documents_df, cyclic_weights([1, 2, 3]))
    expected = [
        (None, 90_000, 89_992, 89_992),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 4, 12, 12),
    ]
    assert values(mix.taken(), "doc_id", "size", "target", "taken") == expected
    sampled_rows = values(mix.rows(documents_df), "doc_id", "epoch", "size")
    assert sampled_rows == [
        (None, 0, "extra"),
        *((3, epoch // 2, "extra") for epoch in range(6)),
    ]
    assert (
        mix_sources(make_documents_df(spark, []), cyclic_weights([1])).taken().isEmpty()
    )
