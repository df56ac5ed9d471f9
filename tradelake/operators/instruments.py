"""Enrich trades with instrument reference data, which has one row per symbol and revision."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import max_row_per_key

ATTRIBUTES = ("instrument_name", "asset_class", "sector", "lot_size")


def with_current_instrument(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the attributes of each symbol's latest revision and ``instrument_known``. Preserves the row count."""
    latest_revisions = max_row_per_key(
        instruments.filter(F.col("symbol").isNotNull()), ["symbol"], ["valid_from"]
    )
    return join_lookup(trades, latest_revisions, ["symbol"]).select(
        *trades.columns,
        *ATTRIBUTES,
        F.col("valid_from").isNotNull().alias("instrument_known")
    )


def with_instrument_as_of(daily_totals: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the attributes as of ``trade_date``, their effective date ``instrument_from``, and ``instrument_known``.

    This as-of join unions rows with revisions and forward-fills per symbol instead of joining each row to every
    revision. Pass daily totals, not individual trades, so that the date range bounds each window partition's size.
    """
    revision = F.struct(
        F.col("valid_from").alias("instrument_from"), *ATTRIBUTES
    ).alias("_revision")
    revisions = instruments.select(
        "symbol", F.col("valid_from").alias("trade_date"), revision
    ).distinct()
    is_fact_row = F.col("_revision").isNull()
    window = Window.partitionBy("symbol").orderBy("trade_date", is_fact_row)
    return (
        daily_totals.unionByName(revisions, allowMissingColumns=True)
        .withColumn("_in_force", F.last("_revision", ignorenulls=True).over(window))
        .filter(is_fact_row)
        .select(
            *daily_totals.columns,
            "_in_force.*",
            F.col("_in_force").isNotNull().alias("instrument_known")
        )
    )


def summarize_sector_activity(gold: DataFrame, instruments: DataFrame) -> DataFrame:
    """Aggregate monthly trading activity by each symbol's asset class and sector as of the trade date."""

    def sum_notional(side: str):
        return F.sum(
            F.when(F.col("side") == side, F.col("total_notional")).otherwise(0)
        )

    return (
        with_instrument_as_of(gold, instruments)
        .groupBy(
            F.trunc("trade_date", "month").alias("trade_month"),
            "instrument_known",
            "asset_class",
            "sector",
        )
        .agg(
            F.sum("trade_count").alias("trade_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            sum_notional("BUY").alias("buy_notional"),
            sum_notional("SELL").alias("sell_notional"),
        )
    )
