"""Price bars, positions and PnL. A book is a (desk, symbol) pair."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tradelake.functions.times import utc_date
from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import nearest, with_running_aggregates, total
from tradelake.operators.rollups import mean_price
from tradelake.schemas import QUANTITY, STORED_NOTIONAL_SUM
from tradelake.sources.scratch import materialize

BOOK_KEY = ("desk", "symbol")
EXECUTION_ORDER = ("executed_at", "trade_id")


def compute_price_bars(trades: DataFrame) -> DataFrame:
    """Compute OHLC prices, volume, VWAP and unweighted mean price per symbol and UTC date."""
    tick = F.struct(*EXECUTION_ORDER, "price")
    turnover = F.sum(F.col("quantity") * F.col("price")).cast("double")
    return trades.groupBy("symbol", utc_date("executed_at").alias("trade_date")).agg(
        F.min(tick)["price"].alias("open_price"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.max(tick)["price"].alias("close_price"),
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("total_quantity"),
        F.try_divide(turnover, F.sum("quantity")).alias("weighted_price"),
        mean_price(F.sum("price"), F.count("*")),
    )


def _signed_sum(amount_col: str) -> Column:
    return F.sum(
        F.when(F.col("side") == "BUY", F.col(amount_col)).otherwise(-F.col(amount_col))
    )


def mark_positions_to_market(trades: DataFrame) -> DataFrame:
    """Compute each book's running position, cash and PnL on the days it traded, marked at the day's last price.

    The window runs over daily totals, so each book's partition has at most one row per calendar day.
    """
    daily_totals = materialize(
        trades.filter(F.col("side").isin("BUY", "SELL"))
        .groupBy(*BOOK_KEY, utc_date("executed_at").alias("trade_date"))
        .agg(
            _signed_sum("quantity").alias("bought"),
            (-_signed_sum("notional")).alias("received"),
            F.max(F.struct(*EXECUTION_ORDER, "price")).alias("last_trade"),
        )
    )
    mark_prices = daily_totals.groupBy("symbol", "trade_date").agg(
        F.max("last_trade")["price"].alias("mark_price")
    )
    cumulative_window = Window.partitionBy(*BOOK_KEY).orderBy("trade_date")
    positions = join_lookup(daily_totals, mark_prices, ["symbol", "trade_date"]).select(
        *BOOK_KEY,
        "trade_date",
        F.sum("bought")
        .over(cumulative_window)
        .cast(DecimalType(28, 4))
        .alias("net_quantity"),
        F.sum("received").over(cumulative_window).alias("cash"),
        "mark_price",
    )
    market_value = (F.col("net_quantity") * F.col("mark_price")).cast(
        STORED_NOTIONAL_SUM
    )
    return positions.withColumns(
        {"market_value": market_value, "pnl": F.col("cash") + market_value}
    )


def compute_fifo_realized_pnl(trades: DataFrame) -> DataFrame:
    """Compute daily realized PnL per book using FIFO lot matching.

    Each lot covers an interval of cumulative quantity within its book and side. A buy and a sell match where
    their intervals overlap. Each overlap is found once, by pairing the later-starting lot with the preceding
    lot on the opposite side. This yields fewer matches than trades and avoids a join.
    """
    lots = trades.filter(
        (F.col("quantity") > 0) & F.col("side").isin("BUY", "SELL")
    ).select(*BOOK_KEY, *EXECUTION_ORDER, "side", "quantity", "price")
    with_offsets = with_running_aggregates(
        lots,
        [*BOOK_KEY, "side"],
        EXECUTION_ORDER,
        before={"start": total(F.col("quantity"))},
    )
    lot = F.struct(
        (F.col("start") + F.col("quantity")).alias("end"), "price", "executed_at"
    )
    intervals = materialize(
        with_offsets.select(*BOOK_KEY, "side", "start", lot.alias("lot"))
    )

    current_buy, current_sell = (
        F.when(F.col("side") == side, F.col("lot")) for side in ("BUY", "SELL")
    )
    candidates = with_running_aggregates(
        intervals,
        BOOK_KEY,
        ["start", "side"],
        before={"last_buy": nearest(current_buy), "last_sell": nearest(current_sell)},
    )
    buy = F.coalesce(current_buy, "last_buy")
    sell = F.coalesce(current_sell, "last_sell")
    matched_quantity = (F.least(buy["end"], sell["end"]) - F.col("start")).cast(
        QUANTITY
    )
    return (
        candidates.filter(
            (buy["end"] > F.col("start")) & (sell["end"] > F.col("start"))
        )
        .groupBy(
            *BOOK_KEY,
            utc_date(F.greatest(buy["executed_at"], sell["executed_at"])).alias(
                "realized_date"
            ),
        )
        .agg(
            F.sum(matched_quantity).alias("matched_quantity"),
            F.sum(matched_quantity * (sell["price"] - buy["price"])).alias(
                "realized_pnl"
            ),
            F.count("*").alias("pair_count"),
        )
    )
