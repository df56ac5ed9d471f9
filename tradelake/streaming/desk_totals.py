"""Incrementally maintained daily desk totals. An amendment retracts the version that it replaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradelake import schemas
from tradelake.functions.labels import null_safe_gt
from tradelake.functions.times import utc_date
from tradelake.operators.quality import get_valid_trades
from tradelake.operators.versions import VERSION_ORDER
from tradelake.plans.lake import Lake
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.scratch import materialize

_GROUP_KEYS = ("trade_date", "desk", "side")
_MEASURE_COLUMNS = ("trade_count", "total_quantity", "total_notional")


def read_live_totals(lake: Lake) -> DataFrame:
    """Read the trade count, quantity and notional per date, desk and side, as of the latest batch."""
    return _desk_totals_table(lake).read().drop("group_key")


def _current_trades_table(lake: Lake) -> KeyedTable:
    """Return the table of each trade's ``current`` version and the version that it ``replaced``."""
    version_schema = StructType([schemas.SILVER[name] for name in VERSION_ORDER])
    table_schema = schemas.schema(
        trade_id=schemas.STRING, current=version_schema, replaced=version_schema
    )
    return KeyedTable(lake, "live_trades", table_schema, "trade_id")


def _desk_totals_table(lake: Lake) -> KeyedTable:
    fields = StructType(
        [schemas.GOLD[name] for name in (*_GROUP_KEYS, *_MEASURE_COLUMNS)]
    )
    return KeyedTable(
        lake,
        "live_desk_totals",
        schemas.schema(fields, group_key=schemas.STRING),
        "group_key",
        buckets=8,
    )


def totals_stream(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Build the streaming job that updates the live desk totals from raw messages, which may arrive out of order."""
    writer = messages.writeStream.option(
        "checkpointLocation", lake.path("checkpoints/desk_totals")
    )
    return writer.foreachBatch(lambda batch_df, _: update_desk_totals(lake, batch_df))


def update_desk_totals(lake: Lake, messages: DataFrame) -> None:
    """Upsert new and superseding trade versions, then apply deltas to the totals of their old and new groups.

    The totals are committed with the version of the trades table that they reflect. If a run fails at any point, the
    next applies exactly the missing deltas. Stored trades are read only once, with the scan pruned by the batch's
    trade ids.
    """
    trades_table = _current_trades_table(lake)
    totals_table = _desk_totals_table(lake)
    latest_trade = F.max(F.struct(*VERSION_ORDER)).alias("current")
    incoming = materialize(
        get_valid_trades(messages).groupBy("trade_id").agg(latest_trade)
    )
    stored = trades_table.matching_few(incoming).select(
        "trade_id", F.col("current").alias("replaced")
    )
    trades_table.upsert(
        incoming.join(stored, "trade_id", "left").filter(
            null_safe_gt(F.col("current"), F.col("replaced"))
        )
    )

    table_version = trades_table.version()
    changes = trades_table.written(totals_table.version(), table_version)
    current = changes.select("current.*")
    replaced = changes.filter("replaced IS NOT NULL").select("replaced.*")
    deltas = (
        _signed_deltas(current, 1)
        .unionByName(_signed_deltas(replaced, -1))
        .withColumn("moved", F.lit(True))
    )
    updated_totals = (
        deltas.unionByName(read_live_totals(lake), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
            F.bool_or("moved").alias("moved")
        )
        .filter("moved")
        .withColumn("group_key", F.to_json(F.struct(*_GROUP_KEYS)))
    )
    totals_table.upsert(
        updated_totals, removed=F.col("trade_count") == 0, version=table_version
    )


def _signed_deltas(trades: DataFrame, sign: int) -> DataFrame:
    signed_quantity = F.col("quantity") if sign > 0 else -F.col("quantity")
    return trades.select(
        utc_date("executed_at").alias("trade_date"),
        "desk",
        "side",
        F.lit(sign).alias("trade_count"),
        signed_quantity.alias("total_quantity"),
        (signed_quantity * F.col("price")).alias("total_notional"),
    )
