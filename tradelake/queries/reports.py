"""Trading activity reports: summaries, slices, subtotals, the star schema and reference data."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import rollups
from tradelake.operators.instruments import (
    summarize_sector_activity,
    with_current_instrument,
)
from tradelake.operators.star import summarize_calendar_activity
from tradelake.operators.versions import silver_trades
from tradelake.plans import reporting
from tradelake.plans.lake import create_scratch_lake
from tradelake.plans.trade_load import merge_staging
from tradelake.queries.seeding import create_seeded_lake
from tradelake.sources.tables import read_messages, read_table, read_tables


def daily_summary(
    spark: SparkSession, data_dir: str, day: date = date(2026, 7, 1)
) -> DataFrame:
    """Aggregate one day of curated trades by symbol, desk and side, ranked by descending notional.

    ``day`` is a UTC date and ``avg_price`` is unweighted. The rank is returned in ``sort_order``, so the ordering
    can be restored after the result is written.
    """
    return rollups.summarize_day(read_table(spark, data_dir, "curated_trades"), day)


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, merge staging, refresh only the affected dates, and return gold with those dates flagged.

    A date is affected if a trade was added to or removed from it; a date with no remaining trades has no rows.
    Files for other dates are not rewritten, and the result matches a full rebuild.
    """
    lake = create_seeded_lake(spark, data_dir, "curated_trades", "staged_trades")
    reporting.refresh_gold(lake)
    merge_staging(lake)
    is_refreshed = F.col("trade_date").isin(reporting.refresh_gold(lake))
    return (
        reporting.curated_gold_table(lake)
        .read()
        .drop("sum_price")
        .withColumn("refreshed", is_refreshed)
    )


def reporting_model_refresh(
    spark: SparkSession, data_dir: str, load_job: str = "CORE_PUBLISH_TRADES"
) -> DataFrame:
    """Rebuild the daily activity report from gold and return it. It is empty unless the last load succeeded.

    One row per date, desk and side, with the ``load_job`` run that it reflects. After a failed or unfinished load,
    readers continue to see the previous report.
    """
    lake = create_scratch_lake(spark)
    trades, runs = read_tables(spark, data_dir, "curated_trades", "job_runs")
    reporting.refresh_activity_report(lake, trades, runs, load_job)
    return reporting.activity_report(lake).read()


def gold_attach_slice(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str | None] = ("QORVEN", "ZELMAK"),
    sides: Sequence[str] = ("BUY",),
    desks: Sequence[str | None] = ("EQUITY-NORTH", "PROGRAM-1", None),
) -> DataFrame:
    """Register the gold folder as an external table and filter it to the given symbols, sides and desks.

    The table points at the Parquet files, so reporting tools do not need a copy. ``None`` matches null values but
    not empty strings.
    """
    table = reporting.publish_reporting_gold(
        create_scratch_lake(spark), read_table(spark, data_dir, "curated_trades")
    )
    gold = rollups.slice_gold(
        spark.table(table), symbol=symbols, side=sides, desk=desks
    )
    return gold.select(
        "trade_date",
        *rollups.DIMENSION_COLUMNS,
        "trade_count",
        "total_quantity",
        "total_notional",
        "avg_price"
    )


def symbol_range_notional(
    spark: SparkSession,
    data_dir: str,
    symbols: Sequence[str] = ("QORVEN", "ZELMAK", "VUNDRI"),
    start: datetime = datetime(2026, 6, 1, 12, tzinfo=UTC),
    end: datetime = datetime(2026, 7, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Compute hourly notional for the given symbols and time range, from a table sorted for this lookup.

    ``start`` is inclusive and ``end`` is exclusive. One row per symbol and UTC hour with at least one trade.
    """
    lake = create_scratch_lake(spark)
    reporting.publish_symbol_store(lake, read_table(spark, data_dir, "curated_trades"))
    return rollups.compute_hourly_notional(
        reporting.read_symbol_trades(lake, symbols, start, end)
    )


def measures_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trade count, notional and mean price by month, symbol, desk and side, with all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (month 8, symbol 4, desk 2, side 1), which distinguishes
    a subtotal from a null desk. All means are computed over individual trades.
    """
    monthly = rollups.monthly_rollup(read_table(spark, data_dir, "curated_trades"))
    return rollups.aggregate_with_subtotals(
        monthly, ["trade_month", *rollups.DIMENSION_COLUMNS]
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the star schema, then query it for the activity per calendar day and side.

    The fact table is the daily rollup, with dimensions for symbol, desk, side and every date from the first trade
    to the last. A duplicate or missing dimension member fails the job. Days without trades are zero-filled.
    """
    trades = read_table(spark, data_dir, "curated_trades")
    return summarize_calendar_activity(
        *reporting.publish_star(create_scratch_lake(spark), trades)
    )


def time_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each desk's daily notional with month-to-date, year-to-date, trailing-week and previous-day measures.

    One row per desk and date with at least one trade. The trailing week is seven calendar days, and the previous
    day is the last earlier date on which that desk traded.
    """
    gold = rollups.daily_rollup(
        read_table(spark, data_dir, "curated_trades"), by=["desk"]
    )
    return rollups.compute_period_measures(gold, by=["desk"])


def top_symbols_by_desk(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return the top symbols by notional for each desk and month, with their share and previous rank.

    ``previous_rank`` is the symbol's rank at that desk in the previous calendar month, even if outside the top N,
    and null if it was not traded that month.
    """
    return rollups.rank_top_symbols(
        read_table(spark, data_dir, "curated_trades"), top_n
    )


def instrument_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich silver trades with current instrument data. Unknown symbols are kept and flagged.

    Uses each symbol's latest revision regardless of the trade date. The join neither duplicates nor drops trades.
    """
    trades = silver_trades(read_messages(spark, data_dir)).select(
        "trade_id", "version", "symbol", "notional"
    )
    return with_current_instrument(
        trades, read_table(spark, data_dir, "instruments")
    ).drop("lot_size")


def sector_activity_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly trading by asset class and sector, using the reference data as of each trade date.

    A later reclassification therefore does not change historical results. Trades that predate a symbol's first
    revision are grouped with ``instrument_known`` set to false.
    """
    trades, instruments = read_tables(spark, data_dir, "curated_trades", "instruments")
    return summarize_sector_activity(
        rollups.daily_rollup(trades, by=["symbol", "side"]), instruments
    )
