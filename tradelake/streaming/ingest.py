"""Incremental ingestion of landing files."""

from pyspark.sql.streaming import DataStreamWriter

from tradelake.plans.lake import Lake
from tradelake.sources.catalog import conform_to_schema
from tradelake.sources.landing import stream_landing


def ingest_stream(
    lake: Lake, landing: str, max_files_per_batch: int | None = None
) -> DataStreamWriter:
    """Build the streaming job that appends each new landing file to bronze, with its file name and ingestion time.

    The file sink commits each batch together with its file list, which gives exactly-once semantics. The checkpoint is
    stored inside the table directory, so batch and streaming ingestion can alternate: a batch ingest overwrites both
    the data and the checkpoint, and a stream that starts from scratch lists only its own files.
    """
    messages = conform_to_schema(
        stream_landing(lake.spark, landing, max_files_per_batch), lake.bronze.schema
    )
    writer = messages.writeStream.format("parquet")
    return writer.options(
        path=lake.bronze.path, checkpointLocation=f"{lake.bronze.path}/_progress"
    )
