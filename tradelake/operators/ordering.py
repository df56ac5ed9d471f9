"""Skew-tolerant deduplication, running aggregates, row numbers and quantiles.

A window function sends a whole group to one task, and a single symbol, job or trade id can account for a third of
a table. These operators return the same results as a window function without that bottleneck.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.operators.joins import join_lookup
from tradelake.session import get_shuffle_partitions
from tradelake.sources.scratch import materialize

BLOCK_ROWS_SETTING = "spark.tradelake.blockRows"
DEFAULT_BLOCK_ROWS = 250_000
# Caps the broadcast size for running aggregates. Beyond this limit, blocks grow in size rather than number.
MAX_BLOCKS = 32_768
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 16


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Nulls sort lowest.

    The remaining columns break ties, so the result is deterministic. Partial aggregation reduces each task to
    one row per key before the shuffle.
    """
    return _pick_row_per_key(F.max, df, keys, order_by)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key. See ``max_row_per_key``."""
    return _pick_row_per_key(F.min, df, keys, order_by)


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key, supporting mixed sort directions.

    Spark plans this filter as a window group limit in each task, before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def _pick_row_per_key(
    agg_func, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_winner")
    )
    return deduplicated.select(*keys, "_winner.*").select(df.columns)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be computed separately and then merged."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False


def total(value: Column) -> MergeableAggregate:
    """Build a sum aggregate that returns zero for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda acc, x: F.coalesce(acc + x, acc, x, F.lit(0))
    )


def lowest(value: Column) -> MergeableAggregate:
    """Build a minimum aggregate."""
    return MergeableAggregate(value, F.min, F.least)


def nearest(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the non-null value nearest to the current row."""
    return MergeableAggregate(
        value,
        partial(F.last, ignorenulls=True),
        lambda acc, x: F.coalesce(x, acc),
        needs_order=True,
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add one column per aggregate, computed over the rows strictly ``before`` or ``after`` each row in its group.

    Groups are sorted by the ``order_by`` columns, nulls first, which must uniquely identify each row in a group.

    If no group is large, this uses a plain window. Otherwise large groups are split at sampled boundaries into
    blocks of up to roughly ``spark.tradelake.blockRows`` rows. Each block is a separate window partition, and its
    results are merged with the aggregate of the preceding or following blocks. Sampling only affects the boundaries;
    the result is exact. The input is shuffled once but read several times, so pass a materialized table or a cheap
    view of one.
    """
    aggs = [
        _RunningAggregate(name, aggregate, True)
        for name, aggregate in (before or {}).items()
    ]
    aggs += [
        _RunningAggregate(name, aggregate, False)
        for name, aggregate in (after or {}).items()
    ]
    blocks = _assign_blocks(df, keys, order_by)
    if blocks is None:
        return df.withColumns(
            {
                agg.name: agg.fold.combine(
                    F.lit(None), agg.over(agg.fold.value, keys, order_by)
                )
                for agg in aggs
            }
        )

    block_keys = [*keys, "_block"]
    block_totals = (
        blocks.filter("_is_cut")
        .groupBy(block_keys)
        .agg(*(agg.over_block(order_by) for agg in aggs))
    )
    across_blocks = block_totals.select(
        *block_keys,
        F.struct(*(agg.over(agg.name, keys, ["_block"]) for agg in aggs)).alias("_far"),
    )
    within_block = blocks.withColumn(
        "_near",
        F.struct(*(agg.over(agg.fold.value, block_keys, order_by) for agg in aggs)),
    )
    return join_lookup(within_block, F.broadcast(across_blocks), block_keys).select(
        *df.columns,
        *(
            agg.fold.combine(F.col("_far")[agg.name], F.col("_near")[agg.name]).alias(
                agg.name
            )
            for agg in aggs
        ),
    )


class _RunningAggregate(NamedTuple):
    """A named aggregate over the preceding rows if ``ascending``, otherwise over the following rows."""

    name: str
    fold: MergeableAggregate
    ascending: bool

    def over(
        self, value: Column | str, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*keys).orderBy(
            *map(F.asc if self.ascending else F.desc, order_by)
        )
        return (
            self.fold.aggregate(value)
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
            .alias(self.name)
        )

    def over_block(self, order_by: Sequence[str]) -> Column:
        """Return the aggregate expression for a whole block, independent of input row order."""
        value = self.fold.value
        if not self.fold.needs_order:
            return self.fold.aggregate(value).alias(self.name)
        last_by = F.max_by if self.ascending else F.min_by
        return last_by(value, F.when(value.isNotNull(), F.struct(*order_by))).alias(
            self.name
        )


def _assign_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame | None:
    """Add ``_block``, the count of the group's block boundaries at or below the row, and the ``_is_cut`` flag.

    Returns None if no group is large enough to split.
    """
    spark, row_count = df.sparkSession, df.count()
    rows_per_block = int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))
    if row_count <= rows_per_block:
        return None
    block_count = min(
        max(
            row_count // rows_per_block,
            BLOCKS_PER_PARTITION * get_shuffle_partitions(spark),
        ),
        MAX_BLOCKS,
    )
    boundaries = materialize(
        _compute_block_boundaries(df, keys, order_by, row_count // block_count + 1)
    )
    max_boundaries = boundaries.agg(F.max(F.size("_cuts"))).first()[0]
    if not max_boundaries:
        return None

    # Binary search, unrolled so that it runs in generated code. Groups with no boundaries stay in block 0.
    # Each step references the previous one three times, so inlining would grow the expression exponentially.
    blocks = join_lookup(df, F.broadcast(boundaries), keys).withColumns(
        {"_block": F.lit(0), "_is_cut": F.col("_cuts").isNotNull()}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_block = F.col("_block") + (1 << bit)
        boundary_reached = F.get("_cuts", candidate_block - 1) <= F.struct(*order_by)
        search_step = evaluate_once(
            _block=F.when(boundary_reached, candidate_block).otherwise(F.col("_block"))
        )
        blocks = blocks.select(*df.columns, "_cuts", "_is_cut", search_step)
    return blocks.drop("_cuts")


def _compute_block_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Sample the sorted block start boundaries (``_cuts``) for each group larger than about ``rows_per_block``."""
    stride = min(SAMPLES_PER_BLOCK, rows_per_block)
    samples = df.select(*keys, F.struct(*order_by).alias("_place")).sample(
        stride / rows_per_block, seed=0
    )
    sample_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_place"))
    return (
        samples.withColumn("_draw_no", sample_number)
        .filter(F.col("_draw_no") % stride == 0)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Assign consecutive global row numbers, starting at 1, in the given order.

    The sort is range-partitioned. Each partition numbers its own rows, offset by the row counts of the preceding
    partitions. The sorted rows are materialized first so that executor loss cannot change the partition boundaries.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_part").agg(F.count("*"), F.min("_id")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_part"] + 1 if partition_stats else 1)
    for (partition_id, _, first_id), first_number in zip(
        partition_stats, accumulate((p[1] for p in partition_stats), initial=1)
    ):
        offsets[partition_id] = first_number - first_id
    # Pass the list as a single literal; building it element by element would cost one JVM call per partition.
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("_part"))
    return sorted_df.select((F.col("_id") + offset).alias(output_column), *df.columns)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, Fraction]
) -> DataFrame:
    """Return each key's ``group_size`` and, for each quantile q, the value at rank ``ceil(q * group_size)``.

    Equal values are pre-aggregated into counts before the running sum, so no task collects all of a group's values.
    """
    value_counts = materialize(
        df.groupBy(*keys, value).agg(F.count("*").alias("_copies"))
    )
    group_sizes = value_counts.groupBy(*keys).agg(F.sum("_copies").alias("group_size"))
    cumulative_counts = join_lookup(
        with_running_aggregates(
            value_counts, keys, [value], before={"_below": total(F.col("_copies"))}
        ),
        group_sizes,
        keys,
    )

    def get_quantile_value(quantile: Fraction) -> Column:
        is_within_rank = (
            F.col("_below") * quantile.denominator
            < F.col("group_size") * quantile.numerator
        )
        return F.max(F.when(is_within_rank, F.col(value)))

    return cumulative_counts.groupBy(*keys, "group_size").agg(
        *(get_quantile_value(q).alias(name) for name, q in quantiles.items())
    )
