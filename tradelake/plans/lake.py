"""Definitions and storage layout of the tables shared across jobs."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.times import utc_date, utc_month
from tradelake.operators.rollups import DIMENSION_COLUMNS
from tradelake.plans.errors import LoadCheckFailed
from tradelake.sources.catalog import Namespace, PartitionedTable, Table
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.scratch import new_scratch_path


class Lake(Namespace):
    """The layers of the trade lake under one root directory. Job-specific tables are declared by their jobs.

    - ``bronze``: raw messages from batch or streaming ingestion, with every field still a string
    - ``quarantine``: rejected messages with their reasons, in one partition per job and batch
    - ``silver``: the latest valid version of each trade in bronze
    - ``gold``: the daily rollup of silver
    - ``staging`` and ``held_back``: silver trades pending merge, and those that violate curated constraints
    - ``curated``: all merged trades, partitioned by month; ``source_file`` is set only on rows written by the stream
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        super().__init__(spark, root, name)
        self.bronze = Table(self, "bronze_trades", schemas.BRONZE)
        self.quarantine = PartitionedTable(
            self, "quarantine", schemas.QUARANTINE, "batch", ["source_file"]
        )
        self.silver = KeyedTable(self, "silver_trades", schemas.SILVER, "trade_id")
        self.gold = self.daily_table("gold_daily")
        self.staging = Table(self, "staged_trades", schemas.STAGED)
        self.held_back = Table(self, "held_back_trades", schemas.STAGING_REJECTS)
        curated_schema = schemas.schema(
            schemas.CURATED,
            source_file=schemas.STRING,
            trade_date=schemas.DATE,
            month=schemas.DATE,
        )
        self.curated = KeyedTable(
            self,
            "curated_trades",
            curated_schema,
            "trade_id",
            partition_by="month",
            generated=_date_columns,
        )

    def daily_table(self, name: str) -> PartitionedTable:
        """Return a table with the gold schema, partitioned by ``trade_date``."""
        return PartitionedTable(
            self, name, schemas.GOLD, "trade_date", DIMENSION_COLUMNS
        )

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the unpartitioned table ``name`` with ``df`` and return the stored rows."""
        table = Table(
            self,
            name,
            schemas.schema(**{field.name: field.dataType for field in df.schema}),
        )
        table.replace(df)
        self.detach(name)
        return table.read()

    def adopt_curated(self, trades: DataFrame, check_key: bool = True) -> None:
        """Initialize curated from externally merged trades.

        Raises ``LoadCheckFailed`` on a null or duplicate trade id, unless ``check_key`` is false.
        """
        key_violations = (
            trades.groupBy("trade_id").count().filter("trade_id IS NULL OR count > 1")
        )
        if check_key and (violation := key_violations.first()):
            raise LoadCheckFailed(
                f"trade_id is no key: {violation['count']} rows have {violation.trade_id!r}"
            )
        self.curated.replace(with_null_source(trades))

    def curated_on(
        self, dates: Iterable[date], version: int | None = None
    ) -> DataFrame:
        """Return the curated trades for the given UTC dates, reading only the matching month partitions."""
        days = sorted(set(dates))
        months = sorted({day.replace(day=1) for day in days})
        return self.curated.read(version).filter(
            F.col("month").isin(months) & F.col("trade_date").isin(days)
        )


def _date_columns() -> dict[str, Column]:
    return {"trade_date": utc_date("executed_at"), "month": utc_month("executed_at")}


def with_null_source(trades: DataFrame) -> DataFrame:
    """Set ``source_file`` to null, for curated rows that are not written by the stream."""
    return trades.withColumn("source_file", F.lit(None))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the shared scratch directory."""
    return Lake(spark, new_scratch_path(spark, "lake"))
