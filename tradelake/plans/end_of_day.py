"""End-of-day jobs that publish the reconciliation results and per-desk reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tradelake import schemas
from tradelake.operators.reconciliation import Tolerances, summarize_by_desk, reconcile
from tradelake.plans.lake import Lake
from tradelake.sources.catalog import PartitionedTable, Table

RECONCILIATION = schemas.schema(
    trade_id=schemas.STRING,
    record_id=schemas.LONG,
    status=schemas.STRING,
    differing_fields=schemas.STRING_ARRAY,
    quantity_diff=DecimalType(19, 4),
    price_diff=DecimalType(19, 6),
)
DESK_REPORT = schemas.schema(
    trade_date=schemas.DATE,
    desk=schemas.STRING,
    trade_count=schemas.LONG,
    total_notional=schemas.STORED_NOTIONAL_SUM,
    avg_price=schemas.DOUBLE,
    matched_count=schemas.LONG,
    break_count=schemas.LONG,
    missing_count=schemas.LONG,
    open_notional=schemas.STORED_NOTIONAL_SUM,
    loaded_count=schemas.LONG,
    desk_folder=schemas.STRING,
)


def reconciliation_table(lake: Lake) -> Table:
    """Return the table holding the latest reconciliation results."""
    return Table(lake, "reconciliation", RECONCILIATION)


def publish_reconciliation(
    lake: Lake,
    trades: DataFrame,
    clearing: DataFrame,
    tolerances: Tolerances = Tolerances(),
) -> None:
    """Reconcile trades against clearing records and overwrite the reconciliation table."""
    reconciliation_table(lake).replace(reconcile(trades, clearing, tolerances))


def desk_report_table(lake: Lake) -> PartitionedTable:
    """Return the end-of-day report table, with one partition per desk."""
    return PartitionedTable(
        lake, "desk_report", DESK_REPORT, "desk_folder", ["trade_date"]
    )


def publish_desk_report(
    lake: Lake, reconciled: DataFrame, loaded: Column | None = None
) -> None:
    """Rebuild the report from trades with a ``status`` column. ``loaded_count`` counts those matching ``loaded``."""
    loaded_count = F.lit(None) if loaded is None else F.count_if(loaded)
    summary = summarize_by_desk(reconciled, loaded_count.alias("loaded_count"))
    desk_report_table(lake).replace(
        summary.withColumn("desk_folder", desk_folder(F.col("desk")))
    )


def fetch_desk_report(lake: Lake, desk: str | None) -> DataFrame:
    """Return the report rows for one desk, reading only its partition."""
    partition_filter = F.col("desk_folder") == desk_folder(F.lit(desk).cast("string"))
    return desk_report_table(lake).read().filter(partition_filter).drop("desk_folder")


def desk_folder(desk: Column) -> Column:
    """Build a short ASCII partition value that is unique to the desk.

    The raw desk name is unsafe: null and empty strings share a partition, names can exceed path length limits,
    and some file systems are case-insensitive or normalize Unicode.
    """
    slug = F.substring(F.regexp_replace(desk, "[^A-Za-z0-9]+", "-"), 1, 32)
    return F.coalesce(
        F.concat(slug, F.lit("_"), F.substring(F.sha2(desk, 256), 1, 16)),
        F.lit("no-desk"),
    )
