"""Ingestion of external trade versions into curated, with constraint enforcement."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.labels import matching_labels
from tradelake.operators.constraints import CURATED_TRADES
from tradelake.operators.joins import pack_struct
from tradelake.operators.quality import check_rules
from tradelake.plans.errors import LoadCheckFailed
from tradelake.plans.lake import Lake
from tradelake.plans.trade_load import merge_staging
from tradelake.session import run_concurrently
from tradelake.sources.catalog import PartitionedTable
from tradelake.sources.scratch import materialize


def refused_versions(lake: Lake) -> PartitionedTable:
    """Return the table of rejected input rows, with their violations in ``reasons``, partitioned by ``batch``."""
    schema = schemas.schema(
        schemas.STAGED, reasons=schemas.STRING_ARRAY, batch=schemas.STRING
    )
    return PartitionedTable(lake, "refused_versions", schema, "batch", ["trade_id"])


def ingest_batch(
    lake: Lake, incoming: DataFrame, batch_id: str, merged_at: datetime | None = None
) -> DataFrame:
    """Stage and merge a batch of typed trade versions, and return one result row per input trade id.

    ``outcome`` is ``refused`` if all of a trade's rows were rejected, otherwise ``inserted``, ``updated`` or ``stale``.
    """
    checked = stage_versions(lake, incoming, batch_id)
    pre_merge_version = lake.curated.version()
    merge_staging(lake, merged_at)

    violation_flags = {
        column: F.bool_or(
            F.arrays_overlap("reasons", F.lit(CURATED_TRADES.reasons(column)))
        )
        for column in sorted(CURATED_TRADES.schema.names)
    }
    summary = checked.groupBy("trade_id").agg(
        F.count("*").alias("offered_count"),
        F.count_if(F.size("reasons") > 0).alias("held_count"),
        matching_labels(violation_flags).alias("held_columns"),
    )
    outcome = (
        F.when(F.col("held_count") == F.col("offered_count"), "refused")
        .when(F.col("old").isNull(), "inserted")
        .when(F.col("version") > F.col("old.version"), "updated")
        .otherwise("stale")
    )
    return (
        summary.join(
            pack_struct(
                lake.curated.read(pre_merge_version), "trade_id", "old", "version"
            ),
            "trade_id",
            "left",
        )
        .join(lake.curated.read(), "trade_id", "left")
        .select(*summary.columns, outcome.alias("outcome"), "version", "notional")
    )


def stage_versions(lake: Lake, incoming: DataFrame, batch_id: str) -> DataFrame:
    """Stage rows that meet curated constraints, store rejects under ``batch_id``, and return all with ``reasons``.

    This is the only validation, since the merge does not revalidate. Resubmitting a batch overwrites its rejects.
    Raises ``LoadCheckFailed`` if the staged and rejected row counts do not add up to the input count.
    """
    checked = materialize(
        check_rules(incoming.select(schemas.STAGED.names), CURATED_TRADES.rules())
    )
    is_valid = F.size("reasons") == 0
    rejects_table = refused_versions(lake)
    prior_staged_count = lake.staging.read().count()
    run_concurrently(
        lake.spark,
        lambda: lake.staging.append(checked.filter(is_valid)),
        lambda: rejects_table.replace_partitions(
            checked.filter(~is_valid).withColumn("batch", F.lit(batch_id)), [batch_id]
        ),
    )
    dfs = (
        checked,
        lake.staging.read(),
        rejects_table.read().filter(F.col("batch") == batch_id),
    )
    input_count, staged_count, rejected_count = run_concurrently(
        lake.spark, *(df.count for df in dfs)
    )
    if staged_count - prior_staged_count + rejected_count != input_count:
        raise LoadCheckFailed(
            f"{staged_count - prior_staged_count} staged and {rejected_count} held-back rows do not add up to {input_count}"
        )
    return checked
