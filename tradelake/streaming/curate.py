"""Streaming upserts from the landing directory into the curated table.

An amendment may arrive at any time, so there is no watermark: the curated table itself is the state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tradelake import schemas
from tradelake.functions.labels import all_rules_pass, holds
from tradelake.operators.constraints import direct_merge_rules
from tradelake.operators.joins import pack_struct
from tradelake.operators.ordering import first_row_per_key
from tradelake.operators.quality import cast_trade_fields
from tradelake.operators.versions import VERSION_ORDER, with_notional
from tradelake.plans.lake import Lake
from tradelake.plans.quarantine import replace_stream_batch
from tradelake.sources.landing import stream_landing


def curate_stream(
    lake: Lake, landing: str, max_files_per_batch: int | None = None
) -> DataStreamWriter:
    """Build the streaming job that validates, quarantines and upserts each batch of new landing files."""
    messages = stream_landing(lake.spark, landing, max_files_per_batch)
    writer = messages.writeStream.option(
        "checkpointLocation", lake.path("checkpoints/curate")
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: curate_batch(lake, batch_df, batch_id)
    )


def curate_batch(lake: Lake, messages: DataFrame, batch_id: int) -> None:
    """Process one micro-batch idempotently: a replay overwrites its own quarantine partition and upserts nothing."""
    typed = cast_trade_fields(messages).persist()
    try:
        replace_stream_batch(lake, typed, batch_id)
        updates = _select_versions_to_upsert(
            typed.filter(all_rules_pass(direct_merge_rules())).drop("raw"),
            lake.curated.matching_few(typed),
        )
        lake.curated.upsert(
            with_notional(updates).withColumnRenamed("ingested_at", "updated_at")
        )
    finally:
        typed.unpersist()


def _select_versions_to_upsert(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming trade versions that are new or take precedence over the stored ones.

    Version ties go to a row written by the batch merge, then the earliest file by name, then the greatest trade terms.
    The stored row records its source file, so the result does not depend on micro-batch boundaries.
    """
    term_cols = schemas.TRADE_TERMS
    precedence = [F.desc("version"), F.asc("source_file"), *map(F.desc, term_cols)]
    stored_versions = pack_struct(
        stored, "trade_id", "stored", "source_file", *VERSION_ORDER
    )
    stored_row = F.col("stored")
    source_file = F.col("source_file")
    wins_tiebreak = (source_file < stored_row["source_file"]) | (
        (source_file == stored_row["source_file"])
        & (F.struct(*term_cols) > F.struct(*(stored_row[name] for name in term_cols)))
    )
    supersedes = (F.col("version") > stored_row["version"]) | (
        (F.col("version") == stored_row["version"]) & holds(wins_tiebreak)
    )
    deduplicated = first_row_per_key(incoming, ["trade_id"], precedence)
    return (
        deduplicated.join(stored_versions, "trade_id", "left")
        .filter(stored_row.isNull() | supersedes)
        .drop("stored")
    )
