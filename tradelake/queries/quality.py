"""Data quality: schema drift, rejected records and their causes, and constraint violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.labels import Rules
from tradelake.operators import feed_health
from tradelake.operators.constraints import CURATED_TRADES, violations
from tradelake.operators.instruments import with_current_instrument
from tradelake.operators.quality import (
    booking_rules,
    summarize_rule_failures,
    get_valid_trades,
)
from tradelake.operators.versions import silver_trades
from tradelake.session import repartition_small_scan
from tradelake.sources.tables import read_messages, read_table, read_tables


def landing_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types in the landing files to detect schema drift before parsing discards it.

    One row per top-level field name and JSON type, with its line and file counts and when it was first and last
    seen. ``is_expected`` flags the eight trade fields.
    """
    return feed_health.profile_schema(
        repartition_small_scan(read_table(spark, data_dir, "landing_lines"))
    )


def drop_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejects, reject reasons and resent rows for each source file.

    A message that fails several rules is counted under each. It counts as resent if a message with the same eight
    raw fields was ingested earlier from any file.
    """
    return feed_health.summarize_file_quality(read_messages(spark, data_dir))


def unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that fail to parse when the trade fields are cast to their types.

    Values are grouped by field and pattern, with every digit replaced by 9, so the feed owner gets one example per
    kind of format error.
    """
    return feed_health.profile_unparseable_values(read_messages(spark, data_dir))


def reject_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify trades with rejects to find those that were never accepted or whose latest version was rejected.

    One row per trade id with a rejected message. Its ``outcome`` is ``never_valid``, ``amendment_lost``, or
    ``superseded`` if a valid message with the same or a higher version has arrived.
    """
    return feed_health.classify_reject_outcomes(read_messages(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag from execution to arrival for trades and amendments, to estimate when a day is complete.

    One row per message type and lag in calendar days, with the cumulative share. Each version is counted once, at
    its first arrival.
    """
    return feed_health.compute_arrival_lags(
        get_valid_trades(read_messages(spark, data_dir))
    )


def trade_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each day's trade sequence numbers to check the feed for completeness.

    One row per gap between two received sequence numbers, whether or not their messages are valid.
    ``overtaken_at`` is when the first higher number arrived, which is when the gap became detectable.
    """
    return feed_health.find_sequence_gaps(read_table(spark, data_dir, "bronze_trades"))


def curated_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find silver and staging rows that would violate the curated table's null, length, range or key constraints.

    One row per candidate table, trade id, column and violation, with the number of affected rows. This is a dry
    run: no data is loaded.
    """
    messages = read_messages(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_trades")

    def find_violations(table_name: str, trades: DataFrame) -> DataFrame:
        return violations(trades, CURATED_TRADES).select(
            F.lit(table_name).alias("candidate"), "*"
        )

    return find_violations("silver", silver_trades(messages)).unionByName(
        find_violations("staged", staged)
    )


def custom_rule_checks(
    spark: SparkSession, data_dir: str, rules: Rules | None = None
) -> DataFrame:
    """Evaluate named rules on the staged trades and count failures per desk. Rules may use instrument columns.

    A rule is a SQL predicate or boolean column, and a null result counts as a failure. The default rules require a
    known symbol, a round lot, execution in trading hours and a desk. ``only_failure_count`` counts the rows that
    fail only that rule.
    """
    enriched = with_current_instrument(
        *read_tables(spark, data_dir, "staged_trades", "instruments")
    )
    return summarize_rule_failures(enriched, rules or booking_rules(), by=["desk"])
