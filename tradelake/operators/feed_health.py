"""Volume, data quality and latency reports for the owners of the trade feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.casts import to_truncated_int
from tradelake.functions.json_text import parse_object_members, value_type
from tradelake.functions.labels import holds, null_safe_gt
from tradelake.functions.times import utc_date
from tradelake.operators.ordering import (
    min_row_per_key,
    lowest,
    with_running_aggregates,
)
from tradelake.operators.quality import TRADE_RULES, is_valid, cast_trade_fields
from tradelake.schemas import TRADE_FIELDS
from tradelake.sources.scratch import materialize

_PARSED_FIELDS = ("version", "quantity", "price", "executed_at")
# Sequential trade ids assigned by gateways: a date followed by a sequence number within that date.
_SEQUENCED_ID_PATTERN = r"\AT([0-9]{8})-([0-9]{1,18})\z"


def profile_schema(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types observed in landing lines, with first and last seen times."""
    members = F.col("members")
    # Reverse the members so that keeping the first occurrence of a duplicate key keeps its last value in the JSON.
    objects = lines.select(
        "file_name",
        "arrived_at",
        F.reverse(parse_object_members(F.col("line_text"))).alias("members"),
    )
    unique_members = F.filter(
        members,
        lambda member, i: F.array_position(F.col("names"), member["name"]) == i + 1,
    )
    return (
        objects.withColumn("names", members["name"])
        .select("file_name", "arrived_at", F.inline(unique_members))
        .groupBy(
            F.col("name").alias("field_name"),
            value_type(F.col("value")).alias("value_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn("is_expected", F.col("field_name").isin(*TRADE_FIELDS))
    )


def summarize_ingested_files(bronze: DataFrame) -> DataFrame:
    """Count rows, corrupt records, non-corrupt records without an id, and distinct trades per ingested file."""
    is_corrupt = F.col("corrupt_record").isNotNull()
    return bronze.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_corrupt).alias("corrupt_count"),
        F.count_if(~is_corrupt & F.col("trade_id").isNull()).alias("no_id_count"),
        F.count_distinct("trade_id").alias("trade_count"),
    )


def reject_aggregates() -> list[Column]:
    """Return the ``row_count``, ``rejected_count`` and ``reject_rate`` aggregate expressions for typed messages."""
    row_count = F.count("*")
    rejected_count = F.count_if(~is_valid())
    return [
        row_count.alias("row_count"),
        rejected_count.alias("rejected_count"),
        (rejected_count / row_count).alias("reject_rate"),
    ]


def summarize_file_quality(messages: DataFrame) -> DataFrame:
    """Count rejects by reason and duplicates of earlier rows for each source file."""
    failure_counts = [
        F.count_if(~holds(rule)).alias(reason) for reason, rule in TRADE_RULES.items()
    ]
    file_stats = (
        cast_trade_fields(messages)
        .groupBy("source_file")
        .agg(*reject_aggregates(), *failure_counts)
    )
    arrival_order = ["ingested_at", "source_file"]
    deduplicated = min_row_per_key(
        messages.select(*TRADE_FIELDS, *arrival_order), TRADE_FIELDS, arrival_order
    )
    original_counts = deduplicated.groupBy("source_file").agg(
        F.count("*").alias("original_count")
    )
    resent_count = F.col("row_count") - F.zeroifnull("original_count")
    return file_stats.join(original_counts, "source_file", "left").select(
        *file_stats.columns, resent_count.alias("resent_count")
    )


def profile_unparseable_values(messages: DataFrame) -> DataFrame:
    """Group raw values that cast to null by field and ``shape`` (the value with each digit replaced by 9)."""
    failed_casts = {
        name: F.when(F.col(name).isNull(), F.col("raw")[name])
        for name in _PARSED_FIELDS
    }
    return (
        cast_trade_fields(messages)
        .withColumns(failed_casts)
        .unpivot(
            ["source_file", "ingested_at"], list(failed_casts), "field_name", "text"
        )
        .filter(F.col("text").isNotNull())
        .groupBy("field_name", F.regexp_replace("text", "[0-9]", "9").alias("shape"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("text").alias("example"),
            F.min("ingested_at").alias("first_seen"),
        )
    )


def classify_reject_outcomes(messages: DataFrame) -> DataFrame:
    """Classify each trade with a rejected message as ``never_valid``, ``amendment_lost`` or ``superseded``."""
    valid = F.col("valid")
    trades = (
        cast_trade_fields(messages.filter(F.col("trade_id").isNotNull()))
        .withColumn("valid", is_valid())
        .groupBy("trade_id")
        .agg(
            F.count_if(~valid).alias("rejected_count"),
            F.min(F.when(~valid, F.col("ingested_at"))).alias("first_rejected_at"),
            F.max(F.when(~valid, F.col("version"))).alias("rejected_version"),
            F.max(F.when(valid, F.col("version"))).alias("current_version"),
            F.bool_or(valid).alias("accepted"),
        )
    )
    outcome = (
        F.when(~F.col("accepted"), "never_valid")
        .when(
            null_safe_gt(F.col("rejected_version"), F.col("current_version")),
            "amendment_lost",
        )
        .otherwise("superseded")
    )
    return (
        trades.filter("rejected_count > 0")
        .withColumn("outcome", outcome)
        .drop("accepted")
    )


def compute_arrival_lags(valid_messages: DataFrame) -> DataFrame:
    """Return the distribution of days from execution to first arrival, for originals and amendments."""
    versions = valid_messages.filter(F.col("version").isNotNull()).select(
        "trade_id", "version", "ingested_at", "executed_at"
    )
    lags = (
        min_row_per_key(
            versions, ["trade_id", "version"], ["ingested_at", "executed_at"]
        )
        .groupBy(
            F.when(F.col("version") > 1, "amendment")
            .otherwise("original")
            .alias("kind"),
            F.datediff(utc_date("ingested_at"), utc_date("executed_at")).alias(
                "lag_days"
            ),
        )
        .agg(F.count("*").alias("message_count"))
    )
    # Each window partition has one row per lag in days, so its size is bounded by the date range.
    window = Window.partitionBy("kind")
    message_sum = F.sum("message_count")
    return lags.withColumn(
        "cumulative_share",
        message_sum.over(window.orderBy("lag_days")) / message_sum.over(window),
    )


def compute_sliding_reject_rates(
    messages: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
    alert_percent: int = 5,
) -> DataFrame:
    """Compute the reject rate over sliding windows of ingestion time. Supports batch and streaming input."""
    windowed = (
        cast_trade_fields(messages)
        .groupBy(F.window("ingested_at", window_duration, slide_duration))
        .agg(*reject_aggregates())
    )
    alert = F.col("rejected_count") * 100 > F.col("row_count") * alert_percent
    return windowed.select(
        F.col("window.start").alias("period_start"),
        "row_count",
        "rejected_count",
        "reject_rate",
        alert.alias("alert"),
    )


def summarize_quarantine_recovery(
    quarantined: DataFrame, curated: DataFrame
) -> DataFrame:
    """Count rejected and recovered rows per origin and trade id, and add the curated version and notional."""
    rejects = quarantined.groupBy("origin", "trade_id").agg(
        F.count("*").alias("rejected_count"),
        F.count_if("recovered").alias("recovered_count"),
        F.max(F.when(F.col("recovered"), to_truncated_int(F.col("version")))).alias(
            "recovered_version"
        ),
    )
    curated_trades = curated.selectExpr(
        "trade_id", "version AS curated_version", "notional AS curated_notional"
    )
    return rejects.join(curated_trades, "trade_id", "left").select(
        *rejects.columns, "curated_version", "curated_notional"
    )


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Find gaps in each day's trade id sequence, and when a higher sequence number was first ingested."""
    id_day, sequence_number = (
        F.regexp_extract("trade_id", _SEQUENCED_ID_PATTERN, group) for group in (1, 2)
    )
    observed_ids = materialize(
        messages.filter(F.col("trade_id").rlike(_SEQUENCED_ID_PATTERN))
        .groupBy(
            id_day.alias("id_day"), sequence_number.try_cast("long").alias("number")
        )
        .agg(F.min("ingested_at").alias("first_seen"))
    )
    following_aggs = {
        "next": lowest(F.col("number")),
        "overtaken_at": lowest(F.col("first_seen")),
    }
    gaps = with_running_aggregates(
        observed_ids, ["id_day"], ["number"], after=following_aggs
    ).filter("next > number + 1")
    gap_exprs = (
        "number + 1 AS first_missing",
        "next - 1 AS last_missing",
        "next - number - 1 AS missing_count",
    )
    return gaps.selectExpr("id_day", *gap_exprs, "overtaken_at")
