"""Maintain the open reconciliation items from streams of trades and clearing records.

Either side may be corrected at any time, and a stream-stream join cannot retract its output. Instead, Spark's state
store holds the highest version and the latest clearing record of each trade, without a watermark. Both are max
aggregates, so arrival order and duplicates do not matter, and a batch updates only the state of its own trade ids.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.operators.reconciliation import (
    COMPARED_FIELDS,
    MATCHED,
    Tolerances,
    clearing_record_struct,
    match_status,
)
from tradelake.plans.lake import Lake
from tradelake.schemas import CLEARING, INT, LONG, STRING, schema
from tradelake.sources import folders
from tradelake.sources.catalog import Table
from tradelake.sources.keyed_table import KeyedTable


def open_items(lake: Lake) -> KeyedTable:
    """Return the open items table, with one row per unmatched trade id."""
    return KeyedTable(
        lake,
        "open_items",
        schema(trade_id=STRING, status=STRING, version=INT, record_id=LONG),
        "trade_id",
    )


def _initial_trades_table(lake: Lake) -> Table:
    field_types = {name: CLEARING[name].dataType for name in COMPARED_FIELDS}
    return Table(
        lake,
        "reconciliation_start",
        schema(trade_id=STRING, version=INT, **field_types),
    )


def seed_initial_trades(lake: Lake, curated: DataFrame) -> None:
    """Seed the job's first batch with curated trades. They take precedence over streamed trades of the same version."""
    _initial_trades_table(lake).replace(curated)


def reconciliation_stream(
    lake: Lake,
    trades: DataFrame,
    clearing: DataFrame,
    tolerances: Tolerances = Tolerances(),
) -> DataStreamWriter:
    """Build the streaming job that updates ``open_items`` from trade versions and clearing records.

    Records without a trade id can never be matched, and are left to the daily reconciliation.
    """
    seed_table = _initial_trades_table(lake)
    folders.make_folder(lake.spark, seed_table.path)
    curated = lake.spark.readStream.schema(seed_table.schema).parquet(seed_table.path)
    records = clearing.filter(F.col("trade_id").isNotNull()).select(
        "trade_id", clearing_record_struct().alias("record")
    )
    latest_per_trade = (
        _to_trade_struct(curated, is_curated=True)
        .unionByName(_to_trade_struct(trades, is_curated=False))
        .unionByName(records, allowMissingColumns=True)
        .groupBy("trade_id")
        .agg(F.max("trade").alias("trade"), F.max("record").alias("record"))
    )
    status = match_status(F.col("trade"), F.col("record"), tolerances)
    items = latest_per_trade.select(
        "trade_id", status.alias("status"), "trade.version", "record.record_id"
    )
    writer = items.writeStream.outputMode("update").option(
        "checkpointLocation", lake.path("checkpoints/open_items")
    )
    return writer.foreachBatch(
        lambda batch_df, _: open_items(lake).upsert(
            batch_df, removed=F.col("status") == MATCHED
        )
    )


def _to_trade_struct(trades: DataFrame, is_curated: bool) -> DataFrame:
    trade = F.struct("version", F.lit(is_curated).alias("is_curated"), *COMPARED_FIELDS)
    return trades.select("trade_id", trade.alias("trade"))
