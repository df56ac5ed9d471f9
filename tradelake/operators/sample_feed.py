"""A seeded synthetic trade feed of any size, with amendments and defects, for load tests.

Every value is derived from a hash of the seed and a row number. Copies can therefore recompute their source row
without a join, and the generated rows do not depend on partitioning or task retries.
"""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import SECONDS_PER_HOUR, day_start
from tradelake.operators.ordering import number_rows
from tradelake.schemas import PRICE, QUANTITY
from tradelake.session import get_shuffle_partitions

# Feed parameters: sides, lot sizes, UTC trading hours, and the maximum relative price move of an amendment.
SIDES = ["BUY", "SELL"]
LOT_SIZES = [100, 200, 250, 500, 1000, 2500, 5000]
OPENING_HOUR, CLOSING_HOUR = 9, 17
MAX_PRICE_MOVE = Decimal("0.005")
DEFECTS = ["negative_quantity", "zero_price", "unknown_side", "missing_time"]

_PRICE_PLACES = 4
_RANDOM_STEPS = 1_000_000
_MIN_FILE_ROWS = 10_000


@dataclass(frozen=True)
class FeedSpec:
    """Settings for a feed of ``count`` trades on ``day``. Rates are fractions of ``count``, rounded down to whole rows."""

    count: int
    day: date
    amend_rate: float = 0.10
    defect_rate: float = 0.05
    seed: int = 42

    def __post_init__(self):
        if self.count < 0 or self.defect_rate < 0 or not 0 <= self.amend_rate <= 1:
            raise ValueError(
                "count and rates must not be negative, and a trade is amended at most once"
            )

    @property
    def amendments(self) -> int:
        return int(self.count * Fraction(str(self.amend_rate)))

    @property
    def defects(self) -> int:
        return int(self.count * Fraction(str(self.defect_rate)))

    def draw(self, salt: str, id_col: str, upper_bound: int) -> Column:
        """Return a uniform integer in ``[0, upper_bound)`` by hashing the seed, ``salt`` and the ``id_col`` column."""
        return F.pmod(
            F.xxhash64(F.lit(f"{self.seed}:{salt}"), id_col), F.lit(max(upper_bound, 1))
        )

    def pick(self, salt: str, id_col: str, values: list) -> Column:
        """Select one of ``values`` deterministically using ``draw``."""
        return F.get(F.lit(values), self.draw(salt, id_col, len(values)).cast("int"))


def generate_feed(spec: FeedSpec, reference_trades: DataFrame) -> DataFrame:
    """Generate the feed in pseudorandom order, with the eight trade fields and each row's ``kind``.

    Symbols, their price ranges and desks are taken from ``reference_trades``.
    """
    price_ranges = reference_trades.groupBy("symbol").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    symbols = number_rows(price_ranges, ["symbol"], "symbol_no")
    desks = number_rows(
        reference_trades.select("desk").dropna().distinct(), ["desk"], "desk_no"
    )
    symbol_count = symbols.count()
    if spec.count and not symbol_count:
        raise ValueError("there are no trades to take symbols from")

    rows = _generate_numbered_rows(reference_trades.sparkSession, spec).withColumns(
        {
            "symbol_no": spec.draw("symbol", "trade_no", symbol_count) + 1,
            "desk_no": spec.draw("desk", "trade_no", desks.count()) + 1,
            "place": F.xxhash64(F.lit(spec.seed), "id"),
        }
    )
    enriched = rows.join(symbols, "symbol_no").join(desks, "desk_no", "left")
    return enriched.sortWithinPartitions("place").select("kind", *_trade_fields(spec))


def _generate_round_robin_ids(spark: SparkSession, count: int) -> DataFrame:
    """Generate the ids below ``count``, partitioned round-robin so a local sort can mix them without a shuffle."""
    num_partitions = min(get_shuffle_partitions(spark), count // _MIN_FILE_ROWS + 1)
    rows_per_partition = count // num_partitions + 1
    ids = spark.range(
        0, num_partitions * rows_per_partition, numPartitions=num_partitions
    )
    return ids.selectExpr(
        f"id % {rows_per_partition} * {num_partitions} + id div {rows_per_partition} AS id"
    ).filter(F.col("id") < count)


def _generate_numbered_rows(spark: SparkSession, spec: FeedSpec) -> DataFrame:
    """Generate originals, amendments and defects, in that id order, each with its trade number and version."""
    row_no = F.col("id")
    source_row_no = F.col("copied")
    valid_count = spec.count + spec.amendments
    is_valid = row_no < valid_count
    rows = _generate_round_robin_ids(spark, valid_count + spec.defects).withColumns(
        {
            "kind": F.when(row_no < spec.count, "original")
            .when(is_valid, "amendment")
            .otherwise("defect"),
            "copied": F.when(is_valid, row_no).otherwise(
                spec.draw("copied", "id", valid_count)
            ),
            "defect": F.when(~is_valid, spec.pick("defect", "id", DEFECTS)),
        }
    )

    # Amendments sample from disjoint ranges of trade numbers, so no trade is amended twice.
    def get_range_start(amendment_no: Column) -> Column:
        return F.call_function(
            "div",
            amendment_no.cast("decimal(19,0)") * spec.count,
            F.lit(spec.amendments or 1),
        )

    start = get_range_start(source_row_no - spec.count)
    end = get_range_start(source_row_no - spec.count + 1)
    amended_trade_no = start + F.try_mod(
        spec.draw("amended", "copied", 2**62), end - start
    )
    is_original = source_row_no < spec.count
    return rows.withColumns(
        {
            "trade_no": F.when(is_original, source_row_no).otherwise(amended_trade_no),
            "version": F.when(is_original, 1).otherwise(2),
        }
    )


def _trade_fields(spec: FeedSpec) -> list[Column]:
    def draw_fraction(salt: str) -> Column:
        return (spec.draw(salt, "trade_no", _RANDOM_STEPS + 1) / _RANDOM_STEPS).cast(
            "decimal(7,6)"
        )

    def inject_defect(defect: str, valid_value: Column, invalid_value) -> Column:
        return F.when(F.col("defect") == defect, invalid_value).otherwise(valid_value)

    original_price = F.round(
        F.col("low") + (F.col("high") - F.col("low")) * draw_fraction("price"),
        _PRICE_PLACES,
    )
    price_move = F.floor(
        original_price * (draw_fraction("move") * MAX_PRICE_MOVE), F.lit(_PRICE_PLACES)
    )
    price = original_price + F.when(
        F.col("version") > 1, price_move * spec.pick("up", "trade_no", [-1, 1])
    ).otherwise(0)
    quantity = spec.pick("quantity", "trade_no", LOT_SIZES)
    offset_seconds = spec.draw(
        "time", "trade_no", (CLOSING_HOUR - OPENING_HOUR) * SECONDS_PER_HOUR
    )
    open_epoch_seconds = (
        F.unix_seconds(day_start(F.lit(spec.day))) + OPENING_HOUR * SECONDS_PER_HOUR
    )
    return [
        F.format_string(f"T{spec.day:%Y%m%d}-%06d", F.col("trade_no") + 1).alias(
            "trade_id"
        ),
        F.col("version"),
        F.col("symbol"),
        inject_defect(
            "unknown_side", spec.pick("side", "trade_no", SIDES), "HOLD"
        ).alias("side"),
        inject_defect("negative_quantity", quantity, -quantity)
        .cast(QUANTITY)
        .alias("quantity"),
        inject_defect("zero_price", price, 0).try_cast(PRICE).alias("price"),
        inject_defect(
            "missing_time",
            F.timestamp_seconds(open_epoch_seconds + offset_seconds),
            None,
        ).alias("executed_at"),
        F.col("desk"),
    ]
