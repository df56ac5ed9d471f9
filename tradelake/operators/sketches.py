"""Approximate aggregations using bounded-size sketches, which merge across tasks without shuffling the rows."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date, utc_month
from tradelake.operators.joins import join_lookup
from tradelake.schemas import STORED_NOTIONAL

_MERGE_BUCKETS = 512
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# A notional below this limit has at most 15 digits, so it round-trips through a double without precision loss.
_EXACT_DOUBLE_LIMIT = 10 ** (15 - STORED_NOTIONAL.scale)


def _with_merge_bucket(df: DataFrame) -> DataFrame:
    """Add a bucket (``lane``) per partition. Sketches merge by bucket first, so no task merges every partition's."""
    return df.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)


def estimate_notional_quantiles(trades: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate median and tail notionals per desk and month, and per desk overall (null month).

    Each estimate is a notional from the input, and its normalized rank error rarely exceeds ``3 / accuracy``. The
    KLL sketch stores doubles, so the rare estimate that exceeds double precision is joined back to its exact value.
    """
    group_keys = ["desk", "trade_month"]
    months = F.array(utc_month("executed_at"), F.lit(None))
    notional_double = F.col("notional").cast("double").alias("estimate")
    notionals = trades.select(
        "desk", "notional", notional_double, F.explode(months).alias("trade_month")
    )
    by_bucket = _with_merge_bucket(notionals).groupBy("lane", *group_keys)
    partial_sketches = by_bucket.agg(
        F.count("*").alias("rows"),
        F.kll_sketch_agg_double("estimate", accuracy).alias("sketch"),
    )
    quantiles = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("sketch"), F.lit(list(QUANTILES.values()))
    )
    group_quantiles = partial_sketches.groupBy(*group_keys).agg(
        F.sum("rows").alias("trade_count"), quantiles.alias("estimates")
    )
    estimates = group_quantiles.select(
        *group_keys, "trade_count", F.posexplode("estimates").alias("place", "estimate")
    )
    large_notionals = notionals.filter(
        (F.col("notional") >= _EXACT_DOUBLE_LIMIT)
        | (F.col("notional") <= -_EXACT_DOUBLE_LIMIT)
    )
    exact_notionals = large_notionals.groupBy(*group_keys, "estimate").agg(
        F.min("notional").alias("notional")
    )
    notional = F.coalesce("notional", F.col("estimate").try_cast(STORED_NOTIONAL))
    return (
        join_lookup(estimates, exact_notionals, [*group_keys, "estimate"])
        .groupBy(*group_keys, "trade_count")
        .agg(
            *(
                F.max(F.when(F.col("place") == i, notional)).alias(name)
                for i, name in enumerate(QUANTILES)
            )
        )
    )


def daily_id_sketches(messages: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of trade ids (16 KB, 0.6% standard error) per ingestion date."""
    # The sketch ignores empty strings, so add a prefix to make sure an empty id is counted.
    trade_id = F.concat(F.lit("#"), "trade_id")
    by_bucket = _with_merge_bucket(messages).groupBy(
        "lane", utc_date("ingested_at").alias("ingest_date")
    )
    partial_sketches = by_bucket.agg(
        F.count("*").alias("rows"),
        F.hll_sketch_agg(trade_id, log2_registers).alias("sketch"),
    )
    by_date = partial_sketches.groupBy("ingest_date")
    return by_date.agg(
        F.sum("rows").alias("row_count"), F.hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_trades(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct trade ids. The input has one row per calendar day."""
    date_window = Window.orderBy(F.unix_date("ingest_date"))

    def estimate_from(start_offset: int):
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(date_window.rangeBetween(start_offset, 0))
        )

    return sketches.select(
        "ingest_date",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("day_trades"),
        estimate_from(-6).alias("week_trades"),
        estimate_from(Window.unboundedPreceding).alias("to_date_trades"),
    )


def find_frequent_books(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find every raw (desk, symbol) pair with at least ``min_share`` of the rows, and none with under half of that.

    A frequent-items sketch with ``100 / min_share`` counters has an error below ``min_share / 20``, so a
    threshold of ``0.75 * min_share`` satisfies both guarantees.
    """
    book = F.to_json(F.struct("desk", "symbol"))
    num_counters = F.lit(math.ceil(100 / min_share))
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_books = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / min_share))
    )
    return (
        _with_merge_bucket(messages)
        .groupBy("lane")
        .agg(
            F.call_function("approx_top_k_accumulate", book, num_counters).alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy(F.lit(True))
        .agg(top_books.alias("leaders"), F.sum("rows").alias("total_rows"))
        .select(F.inline("leaders"), "total_rows")
        .filter(F.col("count") >= F.col("total_rows") * (0.75 * min_share))
        .withColumn("book", F.from_json("item", "desk string, symbol string"))
        .select("book.*", F.col("count").alias("estimated_rows"), "total_rows")
    )
