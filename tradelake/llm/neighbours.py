"""Approximate nearest neighbour search using shifted space-filling curves.

Every vector gets a key on each of several Hilbert curves, and Spark range-partitions and sorts the keys. A query's
candidates are the vectors within a window of its key on any curve. They are scored exactly, merged and reranked.

The required window size depends on the data: small for clustered vectors, large for uniformly distributed ones. It is
therefore tuned by measuring the recall of sample queries against a brute-force search.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.llm.arrays import Ragged
from tradelake.llm.frames import stored, materialize_with_metric
from tradelake.llm.hilbert import Curves
from tradelake.operators.joins import join_lookup

MIN_WINDOW = 64
_KEY_BATCH_SIZE = 1024
_NEIGHBOURS_SCHEMA = "query_id long, vec_id long, score double"


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    skip_own_id: bool = True,
    curves: int = 32,
    recall: float = 0.96,
    fit_rows: int = 2048,
    trial_queries: int = 256,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest ``vectors`` for each query. Both inputs need ``vec_id`` and ``embedding``.

    Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (double-precision Euclidean distance), with ties
    broken by lowest id. ``window`` (rows on each side) and ``trial_recall`` report the tuning result: the smallest
    window that reaches the target ``recall`` on up to ``trial_queries`` sampled queries. Grid scaling is fitted on up
    to ``fit_rows`` sampled vectors, and every vector is indexed. Each task compares about ``block_rows`` queries with
    the same number of vectors at a time, regardless of duplicates in either input.

    Rows are dropped if the id is null or the vector is null, empty, all zeros, or contains a null or non-finite value.
    Duplicate ids are resolved by keeping the minimum vector. Shorter vectors are zero-padded. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    if min(k, curves, fit_rows, trial_queries, block_rows) < 1 or not 0 < recall <= 1:
        raise ValueError("counts must be positive, and recall above 0 and at most 1")
    combined = _prepare_vectors(vectors, True).unionByName(
        _prepare_vectors(queries, False)
    )
    points, dimensions = materialize_with_metric(combined, F.max(F.size("embedding")))
    index_points = points.filter("indexed")
    query_points = points.filter("NOT indexed")
    sample = _sample_points(index_points, fit_rows, seed)
    trials = _sample_points(query_points, trial_queries, seed)
    if not (len(sample) and len(trials)):
        empty_df = points.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        return _global_top_k(empty_df, k).withColumns(
            {"window": F.lit(0).cast("long"), "trial_recall": F.lit(1.0)}
        )

    def search_block(probes: pa.Table, block: pa.Table) -> pa.Table:
        return _nearest_in_block(probes, block, dimensions, k, skip_own_id)

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield the partition's top ``k`` rows per trial query, regardless of how many blocks it contains."""
        top_k = []
        for batch in batches:
            for start in range(0, len(batch), block_rows):
                matches = search_block(trials, pa.table(batch.slice(start, block_rows)))
                top_k = [_local_top_k(pa.concat_tables([*top_k, matches]), k)]
        for matches in top_k:
            yield from matches.to_batches()

    orderings = _rank_along_curves(
        points,
        Curves.fit(_to_embedding_matrix(sample, dimensions), curves, seed),
        dimensions,
    )
    ground_truth = _global_top_k(
        index_points.mapInArrow(search_brute_force, _NEIGHBOURS_SCHEMA), k
    )
    window, trial_recall = _tune_window(
        orderings, ground_truth, recall, max(MIN_WINDOW, k + 1)
    )
    probes, blocks = _assign_tiles(
        orderings, index_points, query_points, window, block_rows
    )
    matches = (
        probes.groupBy("tile")
        .cogroup(blocks.groupBy("tile"))
        .applyInArrow(search_block, _NEIGHBOURS_SCHEMA)
    )
    return _global_top_k(matches, k).withColumns(
        {"window": F.lit(window).cast("long"), "trial_recall": F.lit(trial_recall)}
    )


def _prepare_vectors(df: DataFrame, is_indexed: bool) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    deduped = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )
    return deduped.withColumn("indexed", F.lit(is_indexed))


def _sample_points(points: DataFrame, count: int, seed: int) -> pa.Table:
    return points.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(count).toArrow()


def _rank_along_curves(points: DataFrame, curves: Curves, dimensions: int) -> DataFrame:
    """Compute ``position``, the number of preceding indexed entries, for each point and ``curve``.

    Queries sort before vectors with the same key, so their window covers the lowest ids in any group of duplicates.
    """

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _KEY_BATCH_SIZE):
                batch = input_batch.slice(start, _KEY_BATCH_SIZE)
                keys = curves.keys(_to_embedding_matrix(batch, dimensions))
                curve, rows = np.divmod(
                    np.arange(len(keys), dtype=np.int32), len(batch)
                )
                key = Ragged.sized(
                    keys.ravel(), np.full(len(keys), keys.shape[1])
                ).to_binary()
                passthrough = {
                    name: batch[name].take(rows) for name in ("indexed", "vec_id")
                }
                yield pa.record_batch({"curve": curve, "key": key, **passthrough})

    def add_running_count(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_count = 0
        for batch in batches:
            is_indexed = batch["indexed"].to_numpy(zero_copy_only=False)
            yield batch.append_column(
                "before", pa.array(running_count + np.cumsum(is_indexed) - is_indexed)
            )
            running_count += is_indexed.sum()

    entries = points.mapInArrow(
        compute_keys, "curve int, key binary, indexed boolean, vec_id long"
    )
    ordered = (
        entries.repartitionByRange(*entries.columns)
        .sortWithinPartitions(*entries.columns)
        .drop("key")
    )
    ranked = ordered.mapInArrow(
        add_running_count, "curve int, indexed boolean, vec_id long, before long"
    )
    ranked = stored(ranked.withColumn("part", F.spark_partition_id()))
    partition_sizes = dict(ranked.groupBy("part").agg(F.count_if("indexed")).collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(part, 0) for part in range(max(partition_sizes))),
            initial=0,
        )
    )
    partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[F.col("part")]
    return ranked.select(
        "curve",
        "indexed",
        "vec_id",
        (partition_offset + F.col("before")).alias("position"),
    )


def _tune_window(
    orderings: DataFrame, ground_truth: DataFrame, recall: float, min_window: int
) -> tuple[int, float]:
    """Return the smallest window of at least ``min_window`` that reaches ``recall``, and its measured recall.

    The broadcast and collected data is bounded by the number of trial neighbours and curves.
    """
    query_positions = orderings.filter("NOT indexed").selectExpr(
        "curve", "vec_id AS query_id", "position AS origin"
    )
    pairs = query_positions.join(F.broadcast(stored(ground_truth)), "query_id")
    offset = F.col("position") - F.col("origin")
    pair_positions = orderings.filter("indexed").join(
        F.broadcast(stored(pairs)), ["curve", "vec_id"]
    )
    windows_df = pair_positions.groupBy("query_id", "vec_id").agg(
        F.min(F.greatest(offset + 1, -offset)).alias("reach")
    )
    required_windows = windows_df.toArrow()["reach"].to_numpy()
    if not required_windows.size:
        return min_window, 1.0
    window = max(
        int(np.quantile(required_windows, recall, method="inverted_cdf")), min_window
    )
    return window, float((required_windows <= window).mean())


def _assign_tiles(
    orderings: DataFrame,
    index_points: DataFrame,
    query_points: DataFrame,
    window: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Key queries and vectors by ``tile``: a block of one curve, salted if too many query windows overlap it."""
    position = F.col("position")
    block_keys = ["curve", "block"]
    block_range = F.sequence(
        F.floor((position - window) / block_rows),
        F.floor((position + window - 1) / block_rows),
    )
    probes = orderings.filter("NOT indexed").withColumn("block", F.explode(block_range))
    salt_counts = stored(
        probes.groupBy(*block_keys).agg(
            F.ceil(F.count("*") / block_rows).alias("shares")
        )
    )
    probes = join_lookup(probes, salt_counts, block_keys).withColumn(
        "share", F.pmod(F.xxhash64("vec_id"), "shares")
    )
    vectors = (
        orderings.filter("indexed")
        .withColumn("block", F.floor(position / block_rows))
        .join(salt_counts, block_keys)
    )
    vectors = vectors.withColumn(
        "share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
    )
    tile = F.concat_ws("/", *block_keys, "share").alias("tile")
    probes = probes.select(
        "vec_id",
        tile,
        (position - window).alias("low"),
        (position + window).alias("high"),
    )
    vectors = vectors.select("vec_id", tile, position).join(
        index_points.drop("indexed"), "vec_id"
    )
    # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguous references in the cogroup.
    return probes.join(query_points.drop("indexed"), "vec_id"), vectors.toDF(
        *vectors.columns
    )


def _nearest_in_block(
    probes: pa.Table, block: pa.Table, dimensions: int, k: int, skip_own_id: bool
) -> pa.Table:
    """Return each query's ``k`` nearest vectors in the block, limited to positions in ``[low, high)`` if provided."""
    queries = _to_embedding_matrix(probes, dimensions)
    vectors = _to_embedding_matrix(block, dimensions)
    query_ids = probes["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    allowed = (query_ids[:, None] != ids) | (not skip_own_id)
    if "low" in probes.column_names:
        low = probes["low"].to_numpy()
        high = probes["high"].to_numpy()
        positions = block["position"].to_numpy()
        allowed &= (low[:, None] <= positions) & (positions < high[:, None])

    # Prefilter with a matrix product, allowing for rounding error, then compute exact distances from the differences.
    squared_norms = np.square(vectors).sum(axis=1)
    approx_scores = np.where(allowed, squared_norms - 2 * queries @ vectors.T, np.inf)
    tolerance = 1e-12 * (squared_norms.max(initial=0) + np.square(queries).sum(axis=1))
    kth_score = (
        np.partition(approx_scores, k - 1, axis=1)[:, k - 1]
        if len(ids) >= k
        else np.inf
    )
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, query, mask in zip(
        query_ids,
        queries,
        allowed & (approx_scores <= (kth_score + tolerance)[:, None]),
    ):
        distances = np.sqrt(np.square(vectors[mask] - query).sum(axis=1))
        top_k = np.lexsort((ids[mask], distances))[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[mask][top_k], distances[top_k])
        )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _local_top_k(candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest candidates per query among those a task has seen so far."""
    ordered = candidates.sort_by(
        [(name, "ascending") for name in ("query_id", "score", "vec_id")]
    )
    query_ids = ordered["query_id"].to_numpy()
    return ordered.filter(
        np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
    )


def _global_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduped = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return deduped.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_embedding_matrix(
    rows: pa.Table | pa.RecordBatch, dimensions: int
) -> np.ndarray:
    """Convert the ``embedding`` column to a zero-padded, double-precision matrix."""
    sizes = pc.list_value_length(rows["embedding"]).to_numpy()
    matrix = np.zeros((len(sizes), dimensions))
    matrix[np.arange(dimensions) < sizes[:, None]] = pc.list_flatten(
        rows["embedding"]
    ).to_numpy()
    return matrix
