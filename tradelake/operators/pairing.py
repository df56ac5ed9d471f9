"""Fallback matching, by trade attributes and time, for trades and clearing records that did not match by id.

A trade and a record are candidates if symbol, side and quantity are equal and price and time are within tolerance.
A direct join would enumerate every pair within a high-volume symbol. Instead, each trade's price band is split into
aligned ranges whose widths are powers of two, as in a segment tree, and each record is assigned to the range
of each width that contains its price. A trade and a record then share a range if and only if their prices are
within tolerance, and within a range the nearest in time is a neighbour in sort order. The cost is linear in the
number of unmatched rows, times the logarithm of the band's width.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import floor_div, to_micros
from tradelake.operators.joins import join_lookup, pack_struct
from tradelake.operators.ordering import (
    MergeableAggregate,
    lowest,
    with_running_aggregates,
)
from tradelake.operators.reconciliation import Tolerances
from tradelake.schemas import PRICE
from tradelake.session import get_shuffle_partitions
from tradelake.sources.scratch import materialize

_TICKS_PER_UNIT = 10**PRICE.scale
_MATCH_KEYS = ("symbol", "side", "quantity")
_RANGE_KEYS = ("range_no", "level", *_MATCH_KEYS)


def find_unmatched(
    trades: DataFrame, clearing: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the trades and the clearing records that have no match by ``trade_id``.

    Unmatched records are the last record for each unknown trade, plus the distinct records with a null ``trade_id``.
    """
    match_columns = (*_MATCH_KEYS, "price", "executed_at")
    records = pack_struct(clearing, "trade_id", "record", "record_id", *match_columns)
    latest_records = (
        records.dropna(subset="trade_id")
        .groupBy("trade_id")
        .agg(F.max("record").alias("record"))
    )
    null_id_records = records.filter(F.col("trade_id").isNull()).distinct()
    joined = pack_struct(trades, "trade_id", "trade", *match_columns).join(
        latest_records, "trade_id", "full"
    )
    unmatched = materialize(
        joined.filter("trade IS NULL OR record IS NULL").unionByName(
            null_id_records, allowMissingColumns=True
        )
    )
    return unmatched.filter("record IS NULL").select(
        "trade_id", "trade.*"
    ), unmatched.filter("trade IS NULL").select("record.*")


def match_mutual_nearest(
    trades: DataFrame,
    records: DataFrame,
    price_tolerance: Decimal = Tolerances.price,
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Match trades and records that are each other's nearest candidate in time, breaking ties by lowest id."""
    combined = _select_match_fields(trades, "trade_id").unionByName(
        _select_match_fields(records, "record_id"), allowMissingColumns=True
    )
    # Repartition evenly before the explode multiplies each row.
    repartitioned = _filter_matchable(combined, max_gap).repartition(
        get_shuffle_partitions(combined.sparkSession), "trade_id", "record_id"
    )
    candidates = _with_nearest_neighbour(
        _explode_price_ranges(repartitioned, int(price_tolerance * _TICKS_PER_UNIT))
    )
    best_matches = (
        candidates.filter(F.col("other.gap") <= to_micros(max_gap))
        .groupBy("trade_id", "record_id", "time", "price")
        .agg(F.min("other").alias("other"))
    )

    def record_minus_trade(name: str) -> Column:
        difference = F.col("other")[name] - F.col(name)
        return F.when(F.col("record_id").isNull(), difference).otherwise(-difference)

    pairs = best_matches.groupBy(
        F.coalesce("trade_id", "other.trade_id").alias("trade_id"),
        F.coalesce("record_id", "other.record_id").alias("record_id"),
        record_minus_trade("time").alias("gap_micros"),
        record_minus_trade("price").alias("price_diff"),
    )
    return pairs.count().filter(F.col("count") == 2).drop("count")


def _select_match_fields(df: DataFrame, id_column: str) -> DataFrame:
    side = F.upper("side").alias("side")
    time = F.unix_micros("executed_at").alias("time")
    return df.select(id_column, "symbol", side, "quantity", "price", time).dropna()


def _filter_matchable(df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Keep rows whose match keys also appear in the other source, in the same or an adjacent time bucket."""
    is_trade = F.col("record_id").isNull()
    time_bucket = floor_div(F.col("time"), to_micros(max_gap) + 1)
    nearby_buckets = F.explode(F.array(time_bucket - 1, time_bucket, time_bucket + 1))
    candidate_keys = df.select(
        *_MATCH_KEYS, (~is_trade).alias("is_trade"), nearby_buckets.alias("slot")
    )
    with_bucket = df.withColumns({"is_trade": is_trade, "slot": time_bucket})
    return join_lookup(
        with_bucket, candidate_keys.distinct(), candidate_keys.columns, "left_semi"
    ).select(df.columns)


def _explode_price_ranges(df: DataFrame, tolerance_ticks: int) -> DataFrame:
    """Explode each row into its price ranges. Range ``n`` at level ``k`` holds the ticks ``t`` with ``t >> k == n``.

    At each level, a trade's price band covers the ranges in ``[low, high)``. Only the ranges at odd boundaries
    are emitted, since the rest are covered by the next level.
    """
    levels = list(range((2 * tolerance_ticks + 1).bit_length()))
    ticks = (F.col("price") * _TICKS_PER_UNIT).cast("long")

    def to_range_index(tick: Column) -> Column:
        return F.call_function("shiftright", tick, F.col("level"))

    low = -to_range_index(tolerance_ticks - F.col("ticks"))
    high = to_range_index(F.col("ticks") + tolerance_ticks + 1)
    band_ranges = F.array(
        F.when((low < high) & (low.bitwiseAND(1) == 1), low),
        F.when((low < high) & (high.bitwiseAND(1) == 1), high - 1),
    )
    ranges = F.when(F.col("record_id").isNull(), band_ranges).otherwise(
        F.array(to_range_index(F.col("ticks")))
    )
    return (
        df.withColumn("ticks", ticks)
        .withColumn("level", F.explode(F.lit(levels)))
        .withColumn("range_no", F.explode(ranges))
        .filter(F.col("range_no").isNotNull())
        .drop("ticks")
    )


def _with_nearest_neighbour(df: DataFrame) -> DataFrame:
    """Add ``other``: the other source's row in the same range with the smallest time ``gap``, then the lowest id."""
    is_trade = F.col("record_id").isNull()

    def build_nearest_aggregates(
        direction: str, sort_key: Column
    ) -> dict[str, MergeableAggregate]:
        candidate = F.struct(
            sort_key.alias("remoteness"), "trade_id", "record_id", "time", "price"
        )
        return {
            f"trade_{direction}": lowest(F.when(is_trade, candidate)),
            f"record_{direction}": lowest(F.when(~is_trade, candidate)),
        }

    def get_candidate(direction: str) -> Column:
        neighbour = F.when(is_trade, F.col(f"record_{direction}")).otherwise(
            F.col(f"trade_{direction}")
        )
        fields = [
            neighbour[name].alias(name)
            for name in ("trade_id", "record_id", "time", "price")
        ]
        return F.when(
            neighbour.isNotNull(),
            F.struct(F.abs(neighbour["time"] - F.col("time")).alias("gap"), *fields),
        )

    with_neighbours = with_running_aggregates(
        materialize(df),
        _RANGE_KEYS,
        ["time", "trade_id", "record_id"],
        before=build_nearest_aggregates("earlier", -F.col("time")),
        after=build_nearest_aggregates("later", F.col("time")),
    )
    return with_neighbours.withColumn(
        "other", F.least(get_candidate("earlier"), get_candidate("later"))
    )
