import random
from functools import cache

import pytest

from tests.support import make_df, values
from tradelake.operators import graph
from tradelake.schemas import LONG, schema

SIZE = 1620


@pytest.fixture(scope="module")
def sources():
    """Map each node to its direct dependencies.

    The graph has a large random subgraph, a long chain, a long cycle between two short ones, and small random subgraphs.
    """
    rng = random.Random(5)
    dependencies = {
        node: set(rng.sample(range(100), rng.choice([0, 0, 1, 1, 2, 3])))
        for node in range(100)
    }
    dependencies[99] = set(range(60, 90))
    dependencies |= {100: set(), **{node: {node - 1} for node in range(101, 420)}}
    dependencies |= {300: {301}, 310: {309, 400}, 410: {409, 412}, 415: {414, 415}}
    for node in range(420, SIZE):
        dependencies[node] = {
            node - node % 12 + rng.randrange(12)
            for _ in range(rng.choice([0, 1, 1, 2]))
        }
    return dependencies


@pytest.fixture(scope="module")
def edges(spark, sources):
    rows = [
        {"node": node, "source": source}
        for node, dependencies in sources.items()
        for source in dependencies
    ]
    return make_df(spark, schema(node=LONG, source=LONG), rows)


@pytest.fixture(scope="module")
def distances(sources):
    """Return the shortest hop count from each node to each of its transitive dependencies."""

    def bfs(node):
        hop_counts, frontier, depth = {}, sources[node], 1
        while frontier:
            hop_counts |= dict.fromkeys(frontier, depth)
            frontier, depth = {
                s for current in frontier for s in sources[current]
            } - hop_counts.keys(), depth + 1
        return hop_counts

    return {node: bfs(node) for node in sources}


def test_longest_paths(spark, sources, edges, distances):
    @cache
    def compute_longest_path(node):
        if any(ancestor in distances[ancestor] for ancestor in distances[node]):
            return None
        return node % 7 + max(map(compute_longest_path, sources[node]), default=0)

    nodes = spark.range(SIZE).selectExpr("id AS node", "id % 7 AS weight")
    assert values(graph.compute_longest_paths(nodes, edges)) == [
        (node, compute_longest_path(node)) for node in range(SIZE)
    ]


def test_cyclic_components(sources, edges, distances):
    components = {
        node: [other for other in distances[node] if node in distances[other]]
        for node in range(SIZE)
    }
    expected = [
        (node, min(members), len(members), node in sources[node])
        for node, members in components.items()
        if members
    ]
    assert values(graph.find_cyclic_components(edges)) == expected


def test_nearest_origins_and_downstream_nodes(spark, edges, distances):
    origin_ids = [3, 17, 40, 41, 100, 350, *range(420, SIZE, 4)]
    origins = make_df(spark, schema(node=LONG), [{"node": node} for node in origin_ids])
    candidates = {
        node: [
            (distances[node][origin], origin)
            for origin in origin_ids
            if origin != node and origin in distances[node]
        ]
        for node in range(SIZE)
    }
    assert values(graph.find_nearest_origins(origins, edges)) == [
        (n, *min(pairs)) for n, pairs in candidates.items() if pairs
    ]
    assert values(graph.find_downstream_nodes(origins, edges), "node") == [
        n for n in candidates if candidates[n] or n in origin_ids
    ]


def test_reachability_counts_and_flags(spark, edges, distances):
    def compute_expected(node):
        downstream = {other for other in distances if node in distances[other]} | {node}
        return (
            node,
            len(distances[node].keys() - {node}),
            len(downstream) - 1,
            sum({1 << n % 40 for n in downstream}),
        )

    nodes = spark.range(SIZE).selectExpr(
        "id AS node", "shiftleft(1L, int(id % 40)) AS flags"
    )
    assert values(graph.reach(nodes, edges)) == [
        compute_expected(node) for node in range(SIZE)
    ]


def test_connected_components(sources, edges):
    components = {node: {node} for node in sources}
    for node, dependencies in sources.items():
        merged = components[node].union(
            *(components[source] for source in dependencies)
        )
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(components[node]))
        for node in range(SIZE)
        if min(components[node]) < node
    ]
    assert values(graph.find_connected_components(edges)) == expected


def test_longest_paths_converge_in_logarithmic_iterations_on_deep_dag(
    spark, monkeypatch
):
    calls = []
    original_materialize = graph.materialize
    monkeypatch.setattr(
        graph, "materialize", lambda df: calls.append(df) or original_materialize(df)
    )
    nodes = spark.range(4000).selectExpr("id AS node", "1 AS weight")
    previous_layer_expr = (
        "explode(array(node div 2 * 2 - 2, node div 2 * 2 - 1)) AS source"
    )
    layer_edges = nodes.filter("node >= 2").selectExpr("node", previous_layer_expr)
    assert (
        graph.compute_longest_paths(nodes, layer_edges)
        .filter("total = node div 2 + 1")
        .count()
        == 4000
    )
    assert len(calls) <= 13
