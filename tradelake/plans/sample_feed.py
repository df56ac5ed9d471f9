"""Generation of landing files from a synthetic trade feed."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.sample_feed import FeedSpec, generate_feed
from tradelake.sources.landing import write_landing

# Synthetic seed data (symbols, price ranges and desks) for users who have no trades yet.
_SEED_MARKET_SQL = """
    SELECT symbol, explode(CAST(array(low, high) AS ARRAY<DECIMAL(18, 6)>)) AS price, desk
    FROM VALUES ('ALDER', 18, 26, 'EQUITY'),
                ('BIRCH', 72, 95, 'EQUITY'),
                ('CEDAR', 140, 190, 'PROGRAM'),
                ('LARCH', 310, 420, 'PROGRAM'),
                ('ROWAN', 5, 9, 'RETAIL') AS market(symbol, low, high, desk)
"""


def build_seed_market(spark: SparkSession) -> DataFrame:
    """Return seed rows of symbol, price and desk for generating a feed without real trades."""
    return spark.sql(_SEED_MARKET_SQL)


def write_sample_feed(spec: FeedSpec, seed_trades: DataFrame, folder: str) -> DataFrame:
    """Write a feed modelled on ``seed_trades`` to a new directory, and return its rows with their ``kind``."""
    feed = generate_feed(spec, seed_trades)
    write_landing(feed, folder)
    return feed
