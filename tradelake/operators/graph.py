"""Graph algorithms on edge tables, implemented as iterative joins and aggregations.

An edge is a row of ``node`` and ``source``, where the node depends on the source. Node ids may be of any
orderable type. No graph or component is collected onto one machine, and chains and cycles may have any length.

The directed algorithms use label propagation with path doubling. In each iteration, every node merges the labels
of its sources and then replaces its link to a source with that source's own links. A chain of n nodes therefore
converges in about log2(n) iterations, and the iteration count is bounded by the depth of the graph. Each
iteration is materialized to shared storage to truncate the lineage.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import number_rows
from tradelake.sources.scratch import materialize

# Shortcut sources with at most this many links, as long as the link count is at most twice the edge count.
# Above that budget, shortcut only sources with a single link, which cannot increase the link count.
_MAX_SHORTCUT_DEGREE = 8
# Longest paths advance several hops per materialization. Fan-out compounds per hop, so the degree limit is lower.
_HOPS, _HOP_WIDTH = 3, 3
_WORD_BITS = 64


def compute_longest_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``total``: the maximum sum of ``weight`` over paths ending at and including the node.

    The total is null for nodes on or downstream of a cycle. Weights must be non-negative integers. A node's running
    total is stored as a link with a null source, so one join both propagates totals and extends paths. A resolved
    node is carried into the next iteration only if a link still references it.
    """
    weights = nodes.select("node", F.col("weight").cast("long").alias("span"))
    is_link = F.col("source").isNotNull()
    waiting = F.col("waiting")
    paths = _to_paths_and_totals(
        weights.join(edges, "node", "left"), F.col("source"), F.col("span")
    )
    totals, prev_waiting, link_budget = [], None, None
    while True:
        paths = paths.groupBy("node", "source").agg(
            F.max("span").alias("span"), F.max(waiting).alias("waiting")
        )
        state, metrics = _stored(
            paths, waiting=F.count_if(waiting), links=F.count_if(is_link)
        )
        totals.append(state.filter(~is_link))
        # If an iteration resolves no nodes, every waiting node depends on another, which implies a cycle.
        if metrics["waiting"] in (0, prev_waiting):
            totals_by_node = reduce(DataFrame.union, totals).groupBy("node")
            return totals_by_node.agg(
                F.max(F.when(~waiting, F.col("span"))).alias("total")
            )
        prev_waiting = metrics["waiting"]
        link_budget = link_budget or 2 * metrics["links"]
        width = _HOP_WIDTH if metrics["links"] <= link_budget else 1
        paths = _extend_paths(state.filter(is_link), _get_next_hops(state, width + 1))
        paths = paths.union(state.filter(waiting).withColumn("waiting", F.lit(False)))


def _extend_paths(links: DataFrame, next_hops: DataFrame) -> DataFrame:
    """Return the paths and totals after ``_HOPS`` hops along ``next_hops``, plus the totals of the original sources.

    Every node reached by a later hop is the source of some link, so the first hop carries all totals still needed.
    """
    hop_exprs = (
        "node",
        "next_source AS source",
        "if(source IS NULL, span, try_add(span, next_span)) AS span",
        "carried",
    )
    source_total = F.when(
        F.col("next_source").isNull(),
        _path_struct("source", F.col("next_source"), F.col("next_span")),
    )
    paths = (
        join_lookup(links, next_hops, ["source"], "inner")
        .withColumn("carried", source_total)
        .selectExpr(*hop_exprs)
    )
    for _ in range(_HOPS - 1):
        paths = join_lookup(paths, next_hops, ["source"]).selectExpr(*hop_exprs)
    return _to_paths_and_totals(paths, F.col("source"), F.col("span"), F.col("carried"))


def _to_paths_and_totals(
    df: DataFrame, source: Column, span: Column, *extra_structs: Column
) -> DataFrame:
    """Convert each row to a path from ``source``, or to a total if it is null. A path also marks its node as waiting."""
    waiting_marker = F.when(
        source.isNotNull(), _path_struct("node", F.lit(None), F.lit(None), waiting=True)
    )
    return df.select(
        F.inline(
            F.array(_path_struct("node", source, span), waiting_marker, *extra_structs)
        )
    ).filter("node IS NOT NULL")


def _path_struct(
    node: str, source: Column, span: Column, waiting: bool = False
) -> Column:
    endpoints = F.col(node).alias("node"), source.alias("source")
    return F.struct(*endpoints, span.alias("span"), F.lit(waiting).alias("waiting"))


def find_downstream_nodes(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes in ``origins`` and all their direct and transitive dependents."""

    def merge_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
        return labels.unionByName(messages.drop("span")).distinct()

    initial_labels = origins.select("node", F.lit(True).alias("reached"))
    return _propagate_labels(
        edges.withColumn("span", F.lit(0)),
        initial_labels,
        merge_labels,
        F.count("reached"),
    ).select("node")


def find_nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its ``distance`` for each node downstream of an origin other than itself.

    Ties are broken by the lowest origin id. Each node tracks its two nearest origins, since one may be excluded
    as a self-match.
    """

    def merge_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
        candidates = messages.select(
            "node", "origin", (F.col("distance") + F.col("span")).alias("distance")
        )
        distances = (
            labels.unionByName(candidates)
            .groupBy("node", "origin")
            .agg(F.min("distance").alias("distance"))
        )
        row_number = F.row_number().over(
            Window.partitionBy("node").orderBy("distance", "origin")
        )
        return (
            distances.withColumn("place", row_number).filter("place <= 2").drop("place")
        )

    initial_labels = origins.select(
        "node", F.col("node").alias("origin"), F.lit(0).cast("long").alias("distance")
    )
    links = edges.withColumn("span", F.lit(1).cast("long"))
    other_origins = _propagate_labels(
        links, initial_labels, merge_labels, _checksum(initial_labels)
    ).filter("node <> origin")
    return (
        other_origins.groupBy("node")
        .agg(F.min(F.struct("distance", "origin")).alias("best"))
        .select("node", "best.*")
    )


def reach(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's exact ``upstream_count`` and ``downstream_count``, and its ``downstream_flags``.

    ``downstream_flags`` is the bitwise OR of ``flags`` over the node and its descendants. A node's ancestors are
    stored as a sparse bitmap, one row per 64 nodes, to avoid shuffling node pairs. Its descendants are the nodes
    whose bitmaps have its bit set.
    """
    indexed = number_rows(nodes, ["node"], "position").selectExpr(
        "node",
        "flags",
        f"position div {_WORD_BITS} AS word",
        f"int(position % {_WORD_BITS}) AS bit",
    )

    def merge_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
        return (
            labels.unionByName(messages.drop("span"))
            .groupBy("node", "word")
            .agg(F.bit_or("bits").alias("bits"))
        )

    set_bit_count = F.sum(F.bit_count("bits"))
    initial_labels = indexed.selectExpr("node", "word", "shiftleft(1L, bit) AS bits")
    bitmaps = _propagate_labels(
        edges.withColumn("span", F.lit(0)), initial_labels, merge_labels, set_bit_count
    )
    upstream = bitmaps.groupBy("node").agg((set_bit_count - 1).alias("upstream_count"))
    downstream = (
        bitmaps.join(indexed.select("node", "flags"), "node")
        .groupBy("word", "bits")
        .agg(F.count("*").alias("holders"), F.bit_or("flags").alias("flags"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))))
        .filter(F.getbit("bits", "bit") == 1)
        .groupBy("word", "bit")
        .agg(
            (F.sum("holders") - 1).alias("downstream_count"),
            F.bit_or("flags").alias("downstream_flags"),
        )
    )
    node_stats = indexed.join(downstream, ["word", "bit"]).join(upstream, "node")
    return node_stats.select(
        "node", "upstream_count", "downstream_count", "downstream_flags"
    )


def find_cyclic_components(edges: DataFrame) -> DataFrame:
    """Return nodes on cycles, with the lowest node id (``group``) and ``size`` of their strongly connected component.

    Each node gets a pseudo-random rank and is coloured with the minimum ranks upstream and downstream of it. If the
    two match, they identify its component. Otherwise, a cycle can only contain nodes with the same pair of ranks,
    so all other edges are dropped and the process repeats on the remaining subgraph.
    """
    remaining_edges = edges = materialize(edges)
    components = []
    while True:
        colours = materialize(_colour_nodes(remaining_edges))
        components.append(
            colours.filter("above = below").select(
                "node", F.col("above.id").alias("leader")
            )
        )
        unassigned = colours.filter("above <> below")
        remaining_edges = materialize(
            remaining_edges.join(unassigned, "node")
            .join(
                unassigned.withColumnRenamed("node", "source"),
                ["source", "above", "below"],
            )
            .select("node", "source")
        )
        if remaining_edges.isEmpty():
            break

    self_loops = (
        edges.filter("node = source")
        .select("node", F.lit(True).alias("on_loop"))
        .distinct()
    )
    members = (
        reduce(DataFrame.unionByName, components)
        .join(self_loops, "node", "left")
        .fillna({"on_loop": False})
    )
    groups = members.groupBy("leader").agg(
        F.min("node").alias("group"), F.count("*").alias("size")
    )
    return (
        join_lookup(members, groups, ["leader"])
        .filter("size > 1 OR on_loop")
        .select("node", "group", "size", "on_loop")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the lowest node id in their weakly connected ``component``, omitting that lowest node.

    Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It never increases the edge count and converges to one star per component.
    """

    def get_min_neighbours(pairs: DataFrame, key: str) -> DataFrame:
        return pairs.groupBy(F.col("high").alias(key)).agg(F.min("low").alias("lowest"))

    endpoints = ("node", "source")
    pairs = (
        edges.select(
            F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
        )
        .filter("high <> low")
        .distinct()
    )
    prev_metrics = None
    while True:
        pairs, metrics = _stored(pairs, state=_checksum(pairs))
        if metrics == prev_metrics:
            return pairs.toDF("node", "component")
        prev_metrics = metrics
        large_star = join_lookup(pairs, get_min_neighbours(pairs, "low"), ["low"])
        large_star = large_star.select("high", F.coalesce("lowest", "low").alias("low"))
        relinked_node = F.when(
            F.col("low") == F.col("lowest"), F.col("high")
        ).otherwise(F.col("low"))
        small_star = join_lookup(
            large_star, get_min_neighbours(large_star, "high"), ["high"]
        )
        pairs = small_star.select(
            relinked_node.alias("high"), F.col("lowest").alias("low")
        ).distinct()


def _colour_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum-rank ancestor (``above``) and descendant (``below``), including the node itself.

    Only nodes with a cycle both upstream and downstream are returned.
    """
    links = _build_bidirectional_links(edges)
    rank = F.struct(F.xxhash64("node.id").alias("draw"), "node.id")
    initial_labels = (
        links.select("node")
        .distinct()
        .withColumns({"best": rank, "waiting": F.lit(True)})
    )

    def merge_labels(labels: DataFrame, messages: DataFrame) -> DataFrame:
        combined = labels.withColumn("waiting", F.lit(False)).unionByName(
            messages.drop("span")
        )
        return combined.groupBy("node").agg(
            F.min("best").alias("best"), F.max("waiting").alias("waiting")
        )

    is_upstream = F.col("node.upstream")
    return (
        _propagate_labels(
            links, initial_labels, merge_labels, _checksum(initial_labels)
        )
        .filter("waiting")
        .groupBy(F.col("node.id").alias("node"))
        .agg(
            F.min(F.when(is_upstream, F.col("best"))).alias("above"),
            F.min(F.when(~is_upstream, F.col("best"))).alias("below"),
        )
        .dropna()
    )


def _propagate_labels(
    links: DataFrame,
    labels: DataFrame,
    merge_labels: Callable[[DataFrame, DataFrame], DataFrame],
    progress: Column,
    span_agg: Callable[[Column], Column] = F.min,
) -> DataFrame:
    """Propagate labels along ``links`` until no links remain or the labels' ``progress`` aggregate stops changing.

    ``merge_labels`` takes the current labels and incoming messages and returns the updated labels. A node's
    messages are the labels of its sources, each with the ``span`` of the link.
    """
    label_columns = labels.columns
    is_link = F.col("source").isNotNull()
    link_budget = prev_progress = None
    while True:
        state = labels.unionByName(links, allowMissingColumns=True)
        state, metrics = _stored(state, links=F.count_if(is_link), progress=progress)
        labels = state.filter(~is_link).select(label_columns)
        links = state.filter(is_link).select("node", "source", "span")
        if metrics["links"] == 0 or metrics["progress"] == prev_progress:
            return labels
        prev_progress = metrics["progress"]
        link_budget = link_budget or 2 * metrics["links"]
        messages = links.join(
            labels.withColumnRenamed("node", "source"), "source"
        ).drop("source")
        labels = merge_labels(labels, messages)
        links = _shortcut_links(
            links,
            _MAX_SHORTCUT_DEGREE if metrics["links"] <= link_budget else 1,
            span_agg,
        )


def _shortcut_links(
    links: DataFrame, width: int, span_agg: Callable[[Column], Column]
) -> DataFrame:
    """Shortcut links past sources with at most ``width`` links. Links to higher-degree sources are unchanged.

    A source without links has nothing more to propagate, so links to it are dropped.
    """
    return (
        join_lookup(links, _get_next_hops(links, width), ["source"], "inner")
        .groupBy("node", F.col("next_source").alias("source"))
        .agg(span_agg(F.try_add("span", "next_span")).alias("span"))
    )


def _get_next_hops(links: DataFrame, width: int) -> DataFrame:
    """Map each ``source`` to its next hops, or to itself if it has more than ``width`` rows."""
    # Keeping width + 1 rows is enough to detect a high-degree node. Each task applies that limit before the shuffle.
    row_number = F.row_number().over(Window.partitionBy("node").orderBy("source"))
    is_high_degree = F.count("*").over(Window.partitionBy("node")) > width
    return (
        links.withColumn("place", row_number)
        .filter(f"place <= {width + 1}")
        .withColumn("wide", is_high_degree)
        .filter("NOT wide OR place = 1")
        .selectExpr(
            "node AS source",
            "if(wide, node, source) AS next_source",
            "if(wide, 0, span) AS next_span",
        )
    )


def _build_bidirectional_links(edges: DataFrame) -> DataFrame:
    """Emit each edge forward and reversed, with nodes tagged by direction, so one loop traverses both ways."""

    def build_link(node: str, source: str, is_upstream: bool) -> Column:
        return F.struct(
            _directed_node(node, is_upstream).alias("node"),
            _directed_node(source, is_upstream).alias("source"),
        )

    links = edges.select(
        F.inline(
            F.array(
                build_link("node", "source", True), build_link("source", "node", False)
            )
        )
    )
    return links.withColumn("span", F.lit(0))


def _directed_node(node: str, is_upstream: bool) -> Column:
    return F.struct(F.col(node).alias("id"), F.lit(is_upstream).alias("upstream"))


def _checksum(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate for detecting changes to a set of distinct rows."""
    return F.zeroifnull(
        F.bit_xor(F.when(F.col(df.columns[-1]).isNotNull(), F.xxhash64(*df.columns)))
    )


def _stored(df: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
    """Materialize ``df`` and return it with the given aggregate metrics, observed during the write."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, *(value.alias(name) for name, value in aggregates.items())
        )
    )
    return materialized, observation.get
