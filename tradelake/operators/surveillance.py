"""Surveillance checks on validated trades: duplicate bookings, off-market prices and audit sampling."""

from datetime import timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.times import to_micros, micros_between, utc_date, utc_month
from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import (
    exact_quantiles,
    nearest,
    with_running_aggregates,
    total,
)
from tradelake.operators.positions import EXECUTION_ORDER
from tradelake.sources.scratch import materialize

_DUPLICATE_KEYS = ("price", "quantity", "symbol", "side", "desk")
# With 256 histogram bins per stratum, sampling sorts only about 0.4% of the trades beyond those it selects.
_BIN_BITS = 8


def find_duplicate_bookings(
    trades: DataFrame, max_gap: timedelta = timedelta(seconds=2)
) -> DataFrame:
    """Find trades that repeat an earlier trade's terms within ``max_gap``, linking each to the first of its series.

    Only consecutive trades are compared. The second pass covers just the duplicate series, which are normally few.
    """
    trade = F.struct(*EXECUTION_ORDER)
    bookings = trades.select(*_DUPLICATE_KEYS, *EXECUTION_ORDER, "notional")
    with_previous = with_running_aggregates(
        bookings, _DUPLICATE_KEYS, EXECUTION_ORDER, before={"before": nearest(trade)}
    )
    duplicates = materialize(
        with_previous.filter(
            micros_between("before.executed_at", "executed_at") <= to_micros(max_gap)
        )
    )

    # A trade starts a series if it precedes a duplicate but is not a duplicate itself.
    predecessors = duplicates.select(*_DUPLICATE_KEYS, "before.*")
    series_starts = predecessors.join(duplicates, "trade_id", "left_anti").withColumn(
        "opener", trade
    )
    series = materialize(
        duplicates.drop("before").unionByName(series_starts, allowMissingColumns=True)
    )
    linked_duplicates = (
        with_running_aggregates(
            series,
            _DUPLICATE_KEYS,
            EXECUTION_ORDER,
            before={"first": nearest(F.col("opener"))},
        )
        .filter(F.col("opener").isNull())
        .withColumn("first_trade_id", F.col("first.trade_id"))
    )
    series_sizes = linked_duplicates.groupBy("first_trade_id").agg(
        (F.count("*") + 1).alias("series_size")
    )
    return join_lookup(linked_duplicates, series_sizes, ["first_trade_id"]).select(
        "trade_id",
        "first_trade_id",
        "series_size",
        micros_between("first.executed_at", "executed_at").alias("gap_micros"),
        "notional",
    )


def find_off_market_trades(
    trades: DataFrame, max_deviation: Decimal = Decimal("0.05"), min_trades: int = 3
) -> DataFrame:
    """Find trades whose relative deviation from their symbol's exact daily median price exceeds ``max_deviation``."""
    group_keys = ["symbol", "trade_date"]
    trade_prices = trades.select(
        "trade_id", "symbol", utc_date("executed_at").alias("trade_date"), "price"
    )
    medians = exact_quantiles(
        trade_prices, group_keys, "price", {"median_price": Fraction(1, 2)}
    )
    median = F.col("median_price")
    eligible_medians = medians.filter(
        (F.col("group_size") >= min_trades) & (median > 0)
    )
    price_diff = F.col("price") - median
    return (
        join_lookup(trade_prices, eligible_medians, group_keys, "inner")
        .filter(F.abs(price_diff) > median * max_deviation)
        .select(
            *trade_prices.columns,
            median,
            F.col("group_size").alias("day_trades"),
            (price_diff.cast("double") / median.cast("double")).alias("deviation"),
        )
    )


def stratified_sample(
    trades: DataFrame, sampling_interval: int = 50, seed: int = 42
) -> DataFrame:
    """Sample exactly one in ``sampling_interval`` trades, rounded up, per desk and month.

    Trades are selected in order of a seeded hash of their id, so the sample is independent of row order and
    partitioning. A histogram of the hashes gives each stratum's cutoff bin, and only trades up to it are sorted.
    """
    stratum_keys = ["desk", "trade_month"]
    hashed_trades = trades.select(
        "desk",
        utc_month("executed_at").alias("trade_month"),
        "trade_id",
        "notional",
        F.xxhash64(F.lit(seed), "trade_id").alias("ticket"),
    ).withColumn("bin", F.shiftright("ticket", 64 - _BIN_BITS))

    def is_sampled(preceding_count_col: str) -> Column:
        return F.col(preceding_count_col) * sampling_interval < F.col("stratum_size")

    stratum_window = Window.partitionBy(*stratum_keys)
    histogram = (
        hashed_trades.groupBy(*stratum_keys, "bin")
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "below": F.sum("count").over(stratum_window.orderBy("bin"))
                - F.col("count"),
            }
        )
    )
    cutoffs = (
        histogram.filter(is_sampled("below"))
        .groupBy(*stratum_keys, "stratum_size")
        .agg(F.max("bin").alias("last_bin"))
    )
    candidates = materialize(
        join_lookup(hashed_trades, materialize(cutoffs), stratum_keys).filter(
            "bin <= last_bin"
        )
    )
    return (
        with_running_aggregates(
            candidates,
            stratum_keys,
            ["ticket", "trade_id"],
            before={"earlier": total(F.lit(1))},
        )
        .filter(is_sampled("earlier"))
        .select(
            *stratum_keys,
            (F.col("earlier") + 1).alias("draw_no"),
            "stratum_size",
            "trade_id",
            "notional",
        )
    )
