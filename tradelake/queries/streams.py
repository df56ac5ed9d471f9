"""Streaming jobs. Each replays a stored table in several batches and stops the stream after each batch."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.operators.feed_health import (
    summarize_ingested_files,
    summarize_quarantine_recovery,
)
from tradelake.operators.joins import join_lookup
from tradelake.plans import quarantine, trade_load
from tradelake.plans.lake import Lake, create_scratch_lake
from tradelake.queries.seeding import attach_messages, create_seeded_lake
from tradelake.sources.tables import INPUT_TABLES, read_table
from tradelake.sources.text_files import write_lines
from tradelake.streaming import (
    curate,
    desk_totals,
    ingest,
    open_items,
    quality_monitor,
    timeouts,
)
from tradelake.streaming.replay import (
    ParquetStreamSource,
    run_until_complete,
    split_by_timestamp,
    replay_landing,
    replay_tables,
)


def _prepare_feed(
    lake: Lake, data_dir: str, table: str, timestamp_col: str
) -> tuple[ParquetStreamSource, list[DataFrame]]:
    source = ParquetStreamSource(
        lake.spark, lake.path(f"inbox/{table}"), INPUT_TABLES[table]
    )
    return source, split_by_timestamp(
        read_table(lake.spark, data_dir, table), timestamp_col
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into bronze and return an ingestion summary with one row per file.

    Each file is ingested exactly once, even across restarts. The summary counts each file's rows, corrupt lines,
    lines without an id and distinct trades.
    """
    lake = create_scratch_lake(spark)
    lines = read_table(spark, data_dir, "landing_lines")
    replay_landing(partial(ingest.ingest_stream, lake), lines, lake.path("landing"))
    return summarize_ingested_files(lake.bronze.read())


def stream_fed_load(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 7, 6, tzinfo=UTC),
) -> DataFrame:
    """Stream two deliveries of landing files into bronze, run the daily load after each, and return its control totals.

    The second delivery contains the files that arrived at or after ``cutoff``. Each load reprocesses all of bronze
    through every layer; curated persists between loads, and every reject is quarantined exactly once.
    """
    lake = create_seeded_lake(spark, data_dir, "curated_trades")
    lines = read_table(spark, data_dir, "landing_lines")
    delivery_number = F.when(F.min("arrived_at") < cutoff, 1).otherwise(2)
    lines_with_delivery = join_lookup(
        lines,
        lines.groupBy("file_name").agg(delivery_number.alias("number")),
        ["file_name"],
    )

    def ingest_and_load(delivery: int) -> DataFrame:
        write_lines(
            lines_with_delivery.filter(F.col("number") == delivery),
            lake.path("landing"),
        )
        run_until_complete(ingest.ingest_stream(lake, lake.path("landing")))
        return trade_load.load_from_bronze(lake).select(
            F.lit(delivery).alias("delivery"), "*"
        )

    return ingest_and_load(1).union(ingest_and_load(2))


def shared_quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write batch and streaming rejects to a shared quarantine, replay it into curated, and return a recovery summary.

    One row per origin and trade id ever quarantined, with the number of recovered rejects and the trade's final
    state in curated. A repaired message must pass the validation rules of the job that rejected it.
    """
    lake = create_seeded_lake(spark, data_dir, "curated_trades")
    lines = read_table(spark, data_dir, "landing_lines")
    trade_load.transform_silver(lake, attach_messages(lake, data_dir))
    replay_landing(partial(curate.curate_stream, lake), lines, lake.path("landing"))
    quarantine.replay(lake)
    trade_load.load_staging(lake)
    trade_load.merge_staging(lake)
    return summarize_quarantine_recovery(lake.quarantine.read(), lake.curated.read())


def stream_curated_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing files into the curated table and return it with each trade's ``origin``.

    Each micro-batch is validated, with rejects quarantined and valid rows upserted. Amendments have no lateness
    limit. Version ties go to the initial row, then to the first file by name. ``origin`` is ``unchanged``,
    ``updated`` or ``inserted``.
    """
    lake = create_seeded_lake(spark, data_dir, "curated_trades")
    lines = read_table(spark, data_dir, "landing_lines")
    initial_version = lake.curated.version()
    replay_landing(partial(curate.curate_stream, lake), lines, lake.path("landing"))

    initial = lake.curated.read(initial_version).select(
        "trade_id", F.lit("updated").alias("if_streamed")
    )
    origin = F.when(F.col("source_file").isNull(), "unchanged").otherwise(
        F.coalesce("if_streamed", F.lit("inserted"))
    )
    return (
        lake.curated.read()
        .join(initial, "trade_id", "left")
        .select(*schemas.STAGED.names, origin.alias("origin"))
    )


def stream_desk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily desk totals from the raw message stream and return the final totals.

    One row per date, desk and side. An amendment retracts the previous version's contribution, even from a
    different group, and groups with no remaining trades are dropped.
    """
    lake = create_scratch_lake(spark)
    replay_tables(
        partial(desk_totals.totals_stream, lake),
        _prepare_feed(lake, data_dir, "bronze_trades", "ingested_at"),
    )
    return desk_totals.read_live_totals(lake)


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed from curated, reconcile the streams of staged versions and clearing records, and return the open items.

    One row per unmatched trade id. An amendment or a correction can open or close an item at any time, and the
    result does not depend on the arrival order of the two feeds.
    """
    lake = create_scratch_lake(spark)
    open_items.seed_initial_trades(lake, read_table(spark, data_dir, "curated_trades"))
    replay_tables(
        partial(open_items.reconciliation_stream, lake),
        _prepare_feed(lake, data_dir, "staged_trades", "executed_at"),
        _prepare_feed(lake, data_dir, "clearing_records", "received_at"),
    )
    return open_items.open_items(lake).read()


def stream_clearing_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and clearing records, and return one alert per trade not acknowledged within a day.

    Any clearing record for the trade received within 24 hours of execution acknowledges it. An alert is raised once
    the clearing feed's event time passes the ``deadline``, and a late record does not retract it.
    """
    lake = create_scratch_lake(spark)
    replay_tables(
        partial(timeouts.timeout_stream, lake),
        _prepare_feed(lake, data_dir, "curated_trades", "executed_at"),
        _prepare_feed(lake, data_dir, "clearing_records", "received_at"),
    )
    return timeouts.timeout_alerts(lake).read().drop("batch_id")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the reject rate of the raw messages over a sliding window and return the final metrics.

    One row per 24-hour window, sliding every six hours. ``alert`` flags windows with a reject rate above 5%.
    """
    lake = create_scratch_lake(spark)
    replay_tables(
        partial(quality_monitor.monitor_stream, lake),
        _prepare_feed(lake, data_dir, "bronze_trades", "ingested_at"),
    )
    return quality_monitor.reject_rates(lake).read()
