"""Reporting tables: daily rollups of curated, the star schema and the symbol lookup."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.times import utc_date
from tradelake.operators import star
from tradelake.operators.job_runs import SUCCEEDED, get_latest_runs
from tradelake.operators.rollups import (
    DIMENSION_COLUMNS,
    daily_rollup,
    aggregate_measures,
)
from tradelake.operators.versions import with_notional
from tradelake.plans.errors import LoadCheckFailed
from tradelake.plans.lake import Lake
from tradelake.session import repartition_for_write, run_concurrently
from tradelake.sources import folders
from tradelake.sources.catalog import PartitionedTable, Table
from tradelake.sources.scratch import materialize

ACTIVITY_REPORT = schemas.schema(
    trade_date=schemas.DATE,
    desk=schemas.STRING,
    side=schemas.STRING,
    trade_count=schemas.LONG,
    total_notional=schemas.STORED_NOTIONAL_SUM,
    avg_price=schemas.DOUBLE,
    load_run_id=schemas.STRING,
)


def curated_gold_table(lake: Lake) -> PartitionedTable:
    """Return the daily rollup table of curated, maintained by ``refresh_gold``. Notional is unrounded, as in silver."""
    return lake.daily_table("curated_daily")


def refresh_gold(lake: Lake) -> list[date]:
    """Incrementally refresh the daily rollup of curated, rewriting only the affected dates. Returns those dates.

    A date is affected if a trade row was added to or removed from it since the last processed curated version.
    The version checkpoint is written last, so a retry after a failure picks up the same dates.
    """
    gold = curated_gold_table(lake)
    checkpoint_dir = f"{gold.path}/_curated_versions"
    processed_version = max(
        map(int, folders.list_children(lake.spark, checkpoint_dir)), default=0
    )
    current_version = lake.curated.version()
    if current_version == processed_version:
        return []

    before, after = lake.curated.difference(processed_version, current_version)
    affected_dates = sorted(
        before.unionByName(after).agg(F.collect_set("trade_date")).first()[0]
    )
    if processed_version:
        affected_trades = with_notional(
            lake.curated_on(affected_dates, current_version)
        )
        gold.replace_partitions(
            materialize(daily_rollup(affected_trades)), affected_dates
        )
    else:
        gold.replace(daily_rollup(with_notional(lake.curated.read(current_version))))
    folders.touch(lake.spark, f"{checkpoint_dir}/{current_version}")
    return affected_dates


def reporting_gold_table(lake: Lake) -> PartitionedTable:
    """Return the daily reporting rollup, which is also the star schema's fact table. It sums stored notionals."""
    columns = {field.name: field.dataType for field in schemas.GOLD} | {
        "total_notional": schemas.STORED_NOTIONAL_SUM
    }
    return PartitionedTable(
        lake, "fact_daily", schemas.schema(**columns), "trade_date", DIMENSION_COLUMNS
    )


def publish_reporting_gold(lake: Lake, trades: DataFrame) -> str:
    """Overwrite the reporting rollup, register it in the catalog with all partitions, and return the table name."""
    gold = reporting_gold_table(lake)
    gold.replace(daily_rollup(trades))
    return gold.attach()


def activity_report(lake: Lake) -> Table:
    """Return the table of daily trading activity per desk and side, tagged with the source load's run id."""
    return Table(lake, "activity_report", ACTIVITY_REPORT)


def refresh_activity_report(
    lake: Lake, trades: DataFrame, runs: DataFrame, load_job: str
) -> bool:
    """Rebuild the report only if the latest run of ``load_job`` succeeded. Returns whether it was rebuilt."""
    latest_run = (
        get_latest_runs(runs.filter(F.upper("job_name") == load_job.upper()))
        .select("run_id", "status")
        .first()
    )
    if latest_run is None or latest_run.status != SUCCEEDED:
        return False
    gold = lake.spark.table(publish_reporting_gold(lake, trades))
    report = aggregate_measures(gold, ["trade_date", "desk", "side"]).withColumn(
        "load_run_id", F.lit(latest_run.run_id)
    )
    activity_report(lake).replace(report)
    return True


def publish_star(lake: Lake, trades: DataFrame) -> tuple[DataFrame, star.Dimensions]:
    """Write the fact and dimension tables, validate key integrity, and return the stored tables."""
    gold = reporting_gold_table(lake)
    rollup = materialize(daily_rollup(trades))
    dimension_dfs = star.build_dimensions(rollup)
    write_tasks = [
        partial(lake.publish, f"dim_{key}", df) for key, df in dimension_dfs.items()
    ]
    _, *stored_dfs = run_concurrently(
        lake.spark, partial(gold.replace, rollup), *write_tasks
    )

    fact = lake.spark.table(gold.attach())
    dimensions = dict(zip(dimension_dfs, stored_dfs))
    violation = star.find_integrity_violations(fact, dimensions).first()
    if violation:
        raise LoadCheckFailed(f"the star schema is not sound: {violation.asDict()}")
    return fact, dimensions


def _symbol_store_table(lake: Lake) -> Table:
    return Table(
        lake,
        "trades_by_symbol",
        schemas.schema(schemas.CURATED, trade_date=schemas.DATE),
    )


def publish_symbol_store(lake: Lake, trades: DataFrame) -> None:
    """Write the trades sorted by symbol and time to enable data skipping with Parquet statistics.

    A high-volume symbol spans multiple files, each covering its own time range.
    """
    sort_columns = ("symbol", "executed_at")
    partitioned = repartition_for_write(trades, *sort_columns, "trade_id")
    _symbol_store_table(lake).replace(
        partitioned.sortWithinPartitions(*sort_columns).withColumn(
            "trade_date", utc_date("executed_at")
        )
    )


def read_symbol_trades(
    lake: Lake, symbols: Iterable[str], start: datetime, end: datetime
) -> DataFrame:
    """Return the stored trades for ``symbols`` from ``start`` (inclusive) to ``end`` (exclusive).

    Also filters on the date, because Spark's default Parquet timestamp encoding has no statistics.
    """
    date_filter = F.col("trade_date").between(
        utc_date(F.lit(start)), utc_date(F.lit(end))
    )
    time_filter = (F.col("executed_at") >= start) & (F.col("executed_at") < end)
    return (
        _symbol_store_table(lake)
        .read()
        .filter(F.col("symbol").isin(*symbols) & date_filter & time_filter)
    )
