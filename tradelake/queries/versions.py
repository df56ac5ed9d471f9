"""Trade version and amendment queries: merge previews, change history and restatements."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import versions
from tradelake.operators.merge import classify_changes
from tradelake.operators.quality import get_valid_trades
from tradelake.operators.rollups import compute_restatements
from tradelake.plans.lake import create_scratch_lake
from tradelake.plans.trade_load import curated_changes, merge_staging
from tradelake.queries.seeding import create_seeded_lake
from tradelake.sources.tables import read_messages, read_table, read_tables


def _read_valid_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_trades(read_messages(spark, data_dir))


def staged_version_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the staged rows within each trade. A merge uses rank 1 and ignores the rest.

    Rows are ordered by version and then by trade terms, descending. Identical rows get consecutive ranks.
    """
    return versions.rank_versions(read_table(spark, data_dir, "staged_trades"))


def merge_change_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge by classifying each trade as inserted, updated, stale or untouched.

    Returns one row per trade ID in either table, with its stored and highest staged versions. Nothing is written.
    """
    return classify_changes(
        *read_tables(spark, data_dir, "staged_trades", "curated_trades")
    )


def curated_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staging into curated and return the change feed for downstream replicas.

    Returns one row per inserted or updated trade, with its previous version, changed fields and notional delta.
    The feed is read from the table's change sets, so a consumer can resume from the last version it processed.
    """
    lake = create_seeded_lake(spark, data_dir, "curated_trades", "staged_trades")
    pre_merge_version = lake.curated.version()
    merge_staging(lake)
    return curated_changes(lake, since=pre_merge_version)


def amendment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the audit trail: each valid version, when it was current, and what it changed.

    Returns one row per trade and version. ``known_from`` is its first ingestion time. ``superseded_at`` is the first
    ingestion time of any higher version, and precedes ``known_from`` if the versions arrived out of order.
    """
    return create_scratch_lake(spark).publish(
        "trade_history",
        versions.build_version_history(_read_valid_trades(spark, data_dir)),
    )


def version_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades with missing, conflicting or out-of-order versions.

    Checks valid messages from version 1 onward. For each trade, counts versions that never arrived, were sent with
    different terms, or first arrived after a higher version. An identical resend is not an anomaly.
    """
    return versions.find_version_anomalies(_read_valid_trades(spark, data_dir))


def trades_as_known_at(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 7, 15, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time view of silver, flagging trades that were amended later.

    Returns one row per trade with a valid message ingested by ``as_of``. Use it to audit a report run at that time.
    """
    return versions.get_versions_as_of(_read_valid_trades(spark, data_dir), as_of)


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late trades and amendments changed daily desk totals after the next morning's report.

    Returns one row per trade date and desk, with the totals as of the next day's 05:30 UTC load, the final
    totals, and whether they differ.
    """
    return compute_restatements(_read_valid_trades(spark, data_dir))


def silver_curated_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that differ between silver and curated in a way that a merge cannot repair.

    Either curated has the higher version (``curated_ahead``), or the same version has different terms
    (``same_version_differs``). Timestamps are compared at curated's millisecond precision.
    """
    silver_df = versions.silver_trades(read_messages(spark, data_dir))
    return versions.find_unrepairable_drift(
        silver_df, read_table(spark, data_dir, "curated_trades")
    )
