"""Versioned upsert: insert new trades, and update existing ones only with a strictly higher version."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.labels import is_distinct_from, null_safe_gt
from tradelake.functions.times import day_start, add_duration, utc_date
from tradelake.operators.joins import pack_struct
from tradelake.operators.ordering import max_row_per_key
from tradelake.operators.versions import (
    STAGED_ORDER,
    VERSION_ORDER,
    changed_field_names,
    with_notional,
)
from tradelake.schemas import TRADE_FIELDS

# Each day's data is loaded and first reported at 05:30 UTC the next morning.
MORNING_LOAD_OFFSET = timedelta(days=1, hours=5, minutes=30)


def filter_newer_versions(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Return the candidates that would change ``target``, adding ``change`` and ``previous_version``.

    Expects one candidate per trade. Only the id and version columns of the target table are read.
    """
    joined = candidates.join(
        pack_struct(target, "trade_id", "_stored", "version"), "trade_id", "left"
    )
    is_new = F.col("_stored").isNull()
    return joined.filter(
        is_new | null_safe_gt(F.col("version"), F.col("_stored.version"))
    ).select(
        *candidates.columns,
        F.when(is_new, "insert").otherwise("update").alias("change"),
        F.col("_stored.version").alias("previous_version"),
    )


def compute_merge_changes(
    staged: DataFrame, target: DataFrame, updated_at: datetime
) -> DataFrame:
    """Return the rows to upsert from ``staged``, with ``updated_at`` set. Repeating the merge yields no changes."""
    latest_staged = max_row_per_key(staged, ["trade_id"], STAGED_ORDER)
    return filter_newer_versions(latest_staged, target).select(
        *staged.columns, F.lit(updated_at).alias("updated_at")
    )


def merge_versions(
    staged: DataFrame, target: DataFrame, updated_at: datetime
) -> DataFrame:
    """Return the full merged table, for targets that only support overwrite."""
    changes = compute_merge_changes(staged, target, updated_at)
    return target.join(changes, "trade_id", "left_anti").unionByName(changes)


def classify_changes(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Classify each trade in either table by its merge outcome: insert, update, stale or untouched."""
    staged_summary = staged.groupBy("trade_id").agg(
        F.max("version").alias("staged_version"), F.count("*").alias("staged_count")
    )
    joined = target.select("trade_id", F.col("version").alias("stored_version")).join(
        staged_summary, "trade_id", "full"
    )
    change_type = (
        F.when(F.col("staged_count").isNull(), "untouched")
        .when(F.col("stored_version").isNull(), "insert")
        .when(F.col("staged_version") > F.col("stored_version"), "update")
        .otherwise("stale")
    )
    return joined.select(
        "trade_id",
        change_type.alias("change"),
        "stored_version",
        "staged_version",
        F.zeroifnull("staged_count").alias("staged_count"),
    )


def describe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return trades inserted or updated between ``before`` and ``after``, with changed fields and notional delta."""
    old, new = F.col("old"), F.col("new")
    joined = pack_struct(after, "trade_id", "new", *STAGED_ORDER).join(
        pack_struct(before, "trade_id", "old", *STAGED_ORDER), "trade_id", "left"
    )
    return joined.filter(is_distinct_from(old, new)).select(
        "trade_id",
        F.when(old.isNull(), "insert").otherwise("update").alias("change"),
        new["version"].alias("version"),
        old["version"].alias("previous_version"),
        changed_field_names(F.coalesce(old, new), new).alias("changed_fields"),
        (new["notional"] - F.zeroifnull(old["notional"])).alias("notional_change"),
    )


def get_daily_candidates(valid_trades: DataFrame) -> DataFrame:
    """Return the latest version of each trade per ``load_date``, as that day's load would have staged it."""
    with_load_date = valid_trades.select(
        *TRADE_FIELDS, "ingested_at", utc_date("ingested_at").alias("load_date")
    )
    return with_notional(
        max_row_per_key(with_load_date, ["trade_id", "load_date"], VERSION_ORDER)
    )


def compute_backfill_changes(candidates: DataFrame, target: DataFrame) -> DataFrame:
    """Compute, in a single pass, the net changes from merging the daily candidates in load order.

    Only a strictly higher version replaces a row, so each trade keeps its highest version from the earliest
    load that contained it. ``updated_at`` is set to that load's scheduled time.
    """
    with_tiebreaker = candidates.withColumn("_earliness", -F.unix_date("load_date"))
    latest_versions = max_row_per_key(
        with_tiebreaker, ["trade_id"], ["version", "_earliness"]
    ).drop("_earliness")
    return filter_newer_versions(latest_versions, target).withColumn(
        "updated_at", add_duration(day_start("load_date"), MORNING_LOAD_OFFSET)
    )
