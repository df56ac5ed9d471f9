"""Monitor the reject rate of the message stream over a one-day sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType

from tradelake.operators.feed_health import compute_sliding_reject_rates
from tradelake.plans.lake import Lake
from tradelake.schemas import DOUBLE, TIMESTAMP, LONG, schema
from tradelake.sources.keyed_table import KeyedTable


def reject_rates(lake: Lake) -> KeyedTable:
    """Return the table of reject metrics, with one row per window."""
    metrics_schema = schema(
        period_start=TIMESTAMP,
        row_count=LONG,
        rejected_count=LONG,
        reject_rate=DOUBLE,
        alert=BooleanType(),
    )
    return KeyedTable(lake, "reject_rates", metrics_schema, "period_start", buckets=1)


def monitor_stream(lake: Lake, messages: DataFrame) -> DataStreamWriter:
    """Build the streaming job that upserts the windows updated by each batch into ``reject_rates``.

    There is no watermark, so late messages are never dropped. The state grows by four rows a day.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        reject_rates(lake).upsert(batch_df)

    writer = compute_sliding_reject_rates(messages).writeStream.outputMode("update")
    return writer.option(
        "checkpointLocation", lake.path("checkpoints/reject_rates")
    ).foreachBatch(upsert_batch)
