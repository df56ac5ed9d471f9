"""Alerts for trades that the clearing feed has not acknowledged in time.

Deadlines are checked against the latest ``received_at``. A watermarked outer join would instead advance with the slower
of the two streams, have only millisecond precision, and drop late data. So each batch is joined to a small state table:
the pending trades, the receipts that could match a future trade, and the maximum event time of each stream.
Each stream must arrive in event-time order, but either may lag behind the other.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake.functions.labels import holds
from tradelake.functions.times import floor_div, to_micros, micros_between, add_duration
from tradelake.plans.lake import Lake
from tradelake.schemas import TIMESTAMP, LONG, STORED_NOTIONAL, STRING, schema
from tradelake.sources.catalog import PartitionedTable, Table

GRACE_PERIOD = timedelta(hours=24)

_EVENT_SCHEMA = schema(
    kind=STRING,
    trade_id=STRING,
    desk=STRING,
    notional=STORED_NOTIONAL,
    executed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)


def timeout_alerts(lake: Lake) -> PartitionedTable:
    """Return the alerts table, with one row per overdue trade, partitioned by the ``batch_id`` that emitted it."""
    alert_schema = schema(
        trade_id=STRING,
        desk=STRING,
        notional=STORED_NOTIONAL,
        deadline=TIMESTAMP,
        batch_id=LONG,
    )
    return PartitionedTable(
        lake, "timeout_alerts", alert_schema, "batch_id", ["trade_id"]
    )


def timeout_stream(
    lake: Lake,
    trades: DataFrame,
    clearing: DataFrame,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataStreamWriter:
    """Build the streaming job that alerts on trades with no clearing record within ``grace_period`` of execution."""
    writer = union_events(trades, clearing).writeStream.option(
        "checkpointLocation", lake.path("checkpoints/timeouts")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: emit_timeout_alerts(
            lake, batch_df, batch_id, grace_period
        )
    )


def union_events(trades: DataFrame, clearing: DataFrame) -> DataFrame:
    """Union the trade and clearing feeds, tagging each row with its ``kind``."""
    executions = trades.select(
        F.lit("trade").alias("kind"), "trade_id", "desk", "notional", "executed_at"
    )
    receipts = clearing.select(
        F.lit("receipt").alias("kind"), "trade_id", "received_at"
    )
    return executions.unionByName(receipts, allowMissingColumns=True)


def emit_timeout_alerts(
    lake: Lake,
    batch_df: DataFrame,
    batch_id: int,
    grace_period: timedelta = GRACE_PERIOD,
) -> None:
    """Process a batch from ``union_events`` and emit alerts for the trades that are now overdue.

    The state alternates between two tables, so a replayed batch reads the same starting state
    and overwrites its own alerts with identical rows.
    """
    previous_state, next_state = (
        Table(lake, f"timeout_state_{n % 2}", _EVENT_SCHEMA)
        for n in (batch_id, batch_id + 1)
    )
    events = previous_state.read().unionByName(batch_df)
    max_event_times = events.agg(
        F.unix_micros(F.max("executed_at")), F.unix_micros(F.max("received_at"))
    ).first()
    max_executed_at, max_received_at = (
        F.timestamp_micros(F.lit(micros).cast("long")) for micros in max_event_times
    )

    trades = events.filter("kind = 'trade'").drop("received_at")
    receipts = _downsample_receipts(
        events.filter("kind = 'receipt' AND trade_id IS NOT NULL"), grace_period
    )
    is_on_time = F.abs(micros_between("executed_at", "received_at")) <= to_micros(
        grace_period
    )
    acknowledgements = receipts.select(
        F.col("trade_id").alias("acknowledged_id"), "received_at"
    )
    unacknowledged = trades.join(
        acknowledgements, F.expr("trade_id = acknowledged_id") & is_on_time, "left_anti"
    )
    unacknowledged = unacknowledged.withColumn(
        "deadline", add_duration("executed_at", grace_period)
    ).persist()
    try:
        is_overdue = holds(F.col("deadline") < max_received_at)
        alerts = unacknowledged.filter(is_overdue).withColumn(
            "batch_id", F.lit(batch_id)
        )
        timeout_alerts(lake).replace_partitions(alerts, [batch_id])

        unexpired_receipts = receipts.filter(
            ~holds(F.col("received_at") < add_duration(max_executed_at, -grace_period))
        )
        high_water_marks = lake.spark.range(1, numPartitions=1).select(
            F.lit("clock").alias("kind"),
            max_executed_at.alias("executed_at"),
            max_received_at.alias("received_at"),
        )
        retained_events = unacknowledged.filter(~is_overdue).unionByName(
            unexpired_receipts, allowMissingColumns=True
        )
        next_state.replace(
            retained_events.unionByName(high_water_marks, allowMissingColumns=True)
        )
    finally:
        unacknowledged.unpersist()


def _downsample_receipts(receipts: DataFrame, grace_period: timedelta) -> DataFrame:
    """Keep each trade's first and last receipt per time bucket of length ``grace_period``.

    A trade's match window is twice that long, so if it contains any receipt from a bucket, it contains one of these two.
    This keeps the join input small no matter how often a record is resent.
    """
    time_bucket = floor_div(F.unix_micros("received_at"), to_micros(grace_period))
    first_and_last = F.array_distinct(
        F.array(F.min("received_at"), F.max("received_at"))
    )
    bucketed_receipts = receipts.groupBy("kind", "trade_id", time_bucket).agg(
        first_and_last.alias("ends")
    )
    return bucketed_receipts.select(
        "kind", "trade_id", F.explode("ends").alias("received_at")
    )
