"""Idempotent quarantining and replay of rejected messages.

All jobs write rejects to the same table, each with its own ``origin`` and partitions. Rerunning one job therefore
never affects another's rejects, and a single replay covers them all.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tradelake.functions.labels import all_rules_pass
from tradelake.functions.times import utc_date
from tradelake.operators.constraints import direct_merge_rules
from tradelake.operators.joins import join_lookup
from tradelake.operators.merge import filter_newer_versions
from tradelake.operators.quality import (
    is_valid,
    get_rejected_messages,
    repair_formatting,
    cast_trade_fields,
)
from tradelake.operators.versions import silver_trades
from tradelake.plans.errors import LoadCheckFailed
from tradelake.plans.lake import Lake
from tradelake.sources.scratch import materialize

BATCH = "batch"
BACKFILL = "backfill"
STREAM = "stream"


def add_rejects(lake: Lake, messages: DataFrame) -> None:
    """Append the rejects from deliveries that the daily load has not yet quarantined.

    Re-ingesting a landing directory adds no duplicates, even on a later day, while a new file that reuses a name keeps
    all its rejects. Raises ``LoadCheckFailed`` if the valid and quarantined counts do not add up to the input count.
    """
    rejects, metrics = _get_rejects_with_metrics(messages, BATCH)
    deliveries = rejects.select("delivery").distinct()

    def read_quarantined() -> DataFrame:
        daily_load_rejects = lake.quarantine.read().filter(
            F.col("batch").startswith(f"{BATCH}-")
        )
        return join_lookup(daily_load_rejects, deliveries, ["delivery"], "left_semi")

    if lake.quarantine.exists():
        rejects = materialize(
            join_lookup(
                rejects,
                read_quarantined().select("delivery").distinct(),
                ["delivery"],
                "left_anti",
            )
        )
    lake.quarantine.append(rejects)
    _check_counts(metrics, read_quarantined())


def replace_batches(lake: Lake, messages: DataFrame) -> list[date]:
    """Overwrite the backfill partitions, one per UTC ingestion date, with the rejects in ``messages``.

    Other partitions are unchanged. Raises ``LoadCheckFailed`` if the valid and quarantined counts do not add up
    to the input count. Returns the ingestion dates.
    """
    rejects, metrics = _get_rejects_with_metrics(messages, BACKFILL)
    batches = [f"{BACKFILL}-{day}" for day in metrics["dates"]]
    lake.quarantine.replace_partitions(rejects, batches)
    _check_counts(metrics, lake.quarantine.read().filter(F.col("batch").isin(batches)))
    return metrics["dates"]


def replace_stream_batch(lake: Lake, typed_messages: DataFrame, batch_id: int) -> None:
    """Overwrite a micro-batch's quarantine partition with the messages that fail the rules for merging into curated."""
    rejects = _to_quarantine_rows(
        get_rejected_messages(typed_messages, direct_merge_rules()),
        STREAM,
        F.lit(batch_id),
    )
    lake.quarantine.replace_partitions(rejects, [f"{STREAM}-{batch_id}"])


def read_unrecovered_rejects(lake: Lake) -> DataFrame:
    """Return the quarantined messages that have not been recovered by a replay."""
    return lake.quarantine.read().filter("NOT recovered")


def replay(lake: Lake) -> DataFrame:
    """Repair quarantined messages, upsert the recovered ones into silver, and return the changed trades.

    A message is recovered if, after repair, it passes the rules of the job that rejected it. It is flagged only after
    silver is published, so a failure in between loses no data. It remains in the quarantine table, which prevents a
    rerun of its load from quarantining it again and lets a replay restore it after silver is rebuilt.
    """
    quarantined = lake.quarantine.read()
    repaired = cast_trade_fields(
        repair_formatting(quarantined.withColumn("original", F.struct("*")))
    )
    passes_rules = F.when(
        F.col("origin") == STREAM, all_rules_pass(direct_merge_rules())
    ).otherwise(is_valid())
    checked = materialize(repaired.select("original.*", passes_rules.alias("passes")))
    recovered = checked.filter("passes")

    candidates = silver_trades(repair_formatting(recovered))
    changes = materialize(
        filter_newer_versions(candidates, lake.silver.matching(recovered))
    )
    lake.silver.upsert(changes)

    batches = recovered.filter("NOT recovered").agg(F.collect_set("batch")).first()[0]
    flagged = checked.filter(F.col("batch").isin(batches)).withColumn(
        "recovered", F.col("passes")
    )
    lake.quarantine.replace_partitions(flagged, batches)
    return changes


def _get_rejects_with_metrics(
    messages: DataFrame, origin: str
) -> tuple[DataFrame, dict]:
    """Return the rejects, batched by ingestion date, and the metrics observed over all messages."""
    observation = Observation()
    typed_messages = cast_trade_fields(messages).observe(
        observation,
        F.count("*").alias("rows"),
        F.count_if(is_valid()).alias("valid"),
        F.collect_set(utc_date("ingested_at")).alias("dates"),
    )
    return (
        materialize(
            _to_quarantine_rows(
                get_rejected_messages(typed_messages), origin, F.col("batch_date")
            )
        ),
        observation.get,
    )


def _to_quarantine_rows(rejects: DataFrame, origin: str, batch_id: Column) -> DataFrame:
    """Add the quarantine metadata columns. A missing ``delivery`` defaults to the source file and ingestion time."""
    default_delivery = F.concat_ws(" ", "source_file", F.unix_micros("ingested_at"))
    return rejects.withColumns(
        {
            "delivery": (
                F.coalesce("delivery", default_delivery)
                if "delivery" in rejects.columns
                else default_delivery
            ),
            "origin": F.lit(origin),
            "recovered": F.lit(False),
            "batch": F.concat_ws("-", F.lit(origin), batch_id),
        }
    )


def _check_counts(metrics: dict, quarantined: DataFrame) -> None:
    input_count = metrics["rows"]
    valid_count = metrics["valid"]
    rejected_count = quarantined.count()
    if valid_count + rejected_count != input_count:
        raise LoadCheckFailed(
            f"{valid_count} valid and {rejected_count} quarantined messages do not add up to {input_count}"
        )
