"""Price, position and surveillance queries over the curated trades."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import positions, surveillance
from tradelake.sources.tables import read_table


def daily_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily OHLC prices, volume-weighted average price (VWAP) and unweighted mean price.

    Timestamp ties are broken by trade id. Outlier prices are not filtered out.
    """
    return positions.compute_price_bars(read_table(spark, data_dir, "curated_trades"))


def desk_positions_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's running position and mark-to-market P&L per symbol.

    One row per desk, symbol and date with a trade. Positions start at zero and may go short. ``pnl`` is cumulative:
    net cash flow to date plus the position, valued at the symbol's last trade price that day across all desks.
    """
    return positions.mark_positions_to_market(
        read_table(spark, data_dir, "curated_trades")
    )


def fifo_realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realized P&L per desk, symbol and day using FIFO matching of buys and sells.

    A trade can be split across several matches, and a sell can precede its matching buy. A match is realized on the
    date of its later trade.
    """
    return positions.compute_fifo_realized_pnl(
        read_table(spark, data_dir, "curated_trades")
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate bookings with different trade ids, which deduplication by version cannot detect.

    Trades with the same symbol, side, quantity, price and desk are sessionized with a maximum gap of two seconds.
    One row per trade after the first in its session.
    """
    return surveillance.find_duplicate_bookings(
        read_table(spark, data_dir, "curated_trades")
    )


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades whose price deviates more than 5% from the symbol's daily median.

    These pass validation but are often data entry errors. The median is exact, uses the lower middle value for an
    even count, and requires at least three trades that day.
    """
    return surveillance.find_off_market_trades(
        read_table(spark, data_dir, "curated_trades")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, one_in_n: int = 50, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample of trades, stratified by desk and month.

    Each stratum is sampled uniformly at a rate of ``1 / one_in_n``, with the sample size rounded up. The same seed
    and trades produce the same sample.
    """
    return surveillance.stratified_sample(
        read_table(spark, data_dir, "curated_trades"), one_in_n, seed
    )
