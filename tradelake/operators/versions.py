"""Trade versioning: latest-version deduplication and version history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.labels import is_distinct_from, null_safe_gt, matching_labels
from tradelake.functions.times import cut_to_millis
from tradelake.operators.joins import join_lookup, pack_struct
from tradelake.operators.ordering import (
    MergeableAggregate,
    max_row_per_key,
    lowest,
    nearest,
    with_running_aggregates,
    total,
)
from tradelake.operators.quality import get_valid_trades
from tradelake.schemas import TRADE_FIELDS, TRADE_TERMS
from tradelake.sources.scratch import materialize

# The highest version wins. Trade terms break ties so that the result does not depend on arrival order.
VERSION_ORDER = ("version", *TRADE_TERMS)
STAGED_ORDER = (*VERSION_ORDER, "notional")


def with_notional(trades: DataFrame) -> DataFrame:
    """Set ``notional`` to quantity times price, unrounded and positive for both buys and sells."""
    return trades.withColumn("notional", F.col("quantity") * F.col("price"))


def get_latest_versions(trades: DataFrame) -> DataFrame:
    """Deduplicate typed trades, keeping the latest version of each."""
    return max_row_per_key(trades, ["trade_id"], VERSION_ORDER)


def silver_trades(messages: DataFrame) -> DataFrame:
    """Return each trade's latest valid version. Validation runs first, so an invalid amendment cannot mask it."""
    return with_notional(
        get_latest_versions(
            get_valid_trades(messages).select(*TRADE_FIELDS, "ingested_at")
        )
    )


def rank_versions(staged: DataFrame) -> DataFrame:
    """Add each staged row's ``version_rank`` within its trade, and the trade's ``staged_count``."""
    with_row_id = materialize(
        staged.withColumn("_row", F.monotonically_increasing_id())
    )
    ranked = with_running_aggregates(
        with_row_id,
        ["trade_id"],
        [*STAGED_ORDER, "_row"],
        after={"_above": total(F.lit(1))},
    )
    counts = with_row_id.groupBy("trade_id").agg(F.count("*").alias("staged_count"))
    return join_lookup(ranked, counts, ["trade_id"]).select(
        *staged.columns, (F.col("_above") + 1).alias("version_rank"), "staged_count"
    )


def changed_field_names(old: Column, new: Column) -> Column:
    """Return the names of the trade terms that differ between two structs."""
    return matching_labels(
        {name: is_distinct_from(old[name], new[name]) for name in TRADE_TERMS}
    )


def build_version_history(valid_trades: DataFrame) -> DataFrame:
    """Return one row per trade and version, with its first-seen time, superseded time and changed fields."""
    versions = materialize(
        valid_trades.filter(F.col("version").isNotNull())
        .groupBy("trade_id", "version")
        .agg(
            F.max(F.struct(*TRADE_TERMS)).alias("terms"),
            F.min("ingested_at").alias("known_from"),
        )
    )
    with_previous = _with_superseded_at(
        versions, previous=nearest(F.struct("version", "terms"))
    )
    return with_previous.select(
        "trade_id",
        "version",
        "terms.*",
        "known_from",
        "superseded_at",
        F.col("previous.version").alias("previous_version"),
        changed_field_names(
            F.coalesce("previous.terms", "terms"), F.col("terms")
        ).alias("changed_fields"),
    )


def find_version_anomalies(valid_trades: DataFrame) -> DataFrame:
    """Return trades with missing, conflicting or out-of-order versions."""
    terms = F.struct(*TRADE_TERMS)
    versions = materialize(
        valid_trades.filter(F.col("version") >= 1)
        .groupBy("trade_id", "version")
        .agg(
            (F.min(terms) != F.max(terms)).alias("conflicting"),
            F.min("ingested_at").alias("known_from"),
        )
    )
    return (
        _with_superseded_at(versions)
        .groupBy("trade_id")
        .agg(
            F.max("version").alias("max_version"),
            (F.max("version") - F.count("*")).alias("missing_versions"),
            F.count_if("conflicting").alias("conflicting_versions"),
            F.count_if(F.col("known_from") > F.col("superseded_at")).alias(
                "late_versions"
            ),
        )
        .filter("missing_versions + conflicting_versions + late_versions > 0")
    )


def _with_superseded_at(
    versions: DataFrame, **lower_version_aggs: MergeableAggregate
) -> DataFrame:
    """Add the earliest time at which a higher version of the trade was ingested."""
    higher_version_aggs = {"superseded_at": lowest(F.col("known_from"))}
    return with_running_aggregates(
        versions,
        ["trade_id"],
        ["version"],
        before=lower_version_aggs,
        after=higher_version_aggs,
    )


def get_versions_as_of(valid_trades: DataFrame, as_of: datetime) -> DataFrame:
    """Return each trade's latest version ingested at or before ``as_of``, flagging trades amended since."""
    known_version = F.when(F.col("ingested_at") <= as_of, F.struct(*VERSION_ORDER))
    trades = valid_trades.groupBy("trade_id").agg(
        F.max(known_version).alias("known"), F.max("version").alias("final_version")
    )
    is_amended = null_safe_gt(F.col("final_version"), F.col("known.version"))
    return trades.filter(F.col("known").isNotNull()).select(
        "trade_id", "known.*", "final_version", is_amended.alias("amended_since")
    )


def find_unrepairable_drift(silver: DataFrame, curated: DataFrame) -> DataFrame:
    """Return trades that differ between silver and curated where silver has no higher version to merge."""

    def pack_for_comparison(trades: DataFrame, struct_name: str) -> DataFrame:
        truncated = trades.withColumn("executed_at", cut_to_millis("executed_at"))
        return pack_struct(truncated, "trade_id", struct_name, *VERSION_ORDER)

    joined = pack_for_comparison(silver, "silver").join(
        pack_for_comparison(curated, "curated"), "trade_id"
    )
    silver_row = F.col("silver")
    curated_row = F.col("curated")
    drift = F.when(
        null_safe_gt(curated_row["version"], silver_row["version"]), "curated_ahead"
    ).when(
        (silver_row["version"] == curated_row["version"]) & (silver_row != curated_row),
        "same_version_differs",
    )
    return joined.filter(drift.isNotNull()).select(
        "trade_id",
        drift.alias("drift"),
        silver_row["version"].alias("silver_version"),
        curated_row["version"].alias("curated_version"),
        changed_field_names(silver_row, curated_row).alias("differing_fields"),
    )
