"""Reconciliation of the curated trades with the clearing feed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators.pairing import find_unmatched, match_mutual_nearest
from tradelake.operators.reconciliation import (
    Tolerances,
    age_open_items,
    summarize_corrections,
    with_match_status,
)
from tradelake.plans import end_of_day
from tradelake.plans.lake import create_scratch_lake
from tradelake.sources.tables import read_tables


def _read_trades_and_clearing(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "curated_trades", "clearing_records")


def eod_reconciliation(
    spark: SparkSession, data_dir: str, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Reconcile trades against clearing records, and return the stored matches, breaks and unmatched items.

    Only the latest clearing correction for each trade is used. The status is ``matched``, ``break``,
    ``missing_in_clearing`` or ``missing_in_trades``. A break lists its ``differing_fields``, and differences are
    calculated as clearing minus trade.
    """
    lake = create_scratch_lake(spark)
    end_of_day.publish_reconciliation(
        lake, *_read_trades_and_clearing(spark, data_dir), tolerances
    )
    return end_of_day.reconciliation_table(lake).read()


def eod_desk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each desk's daily activity with counts of matches, breaks and uncleared trades.

    One row per date and desk. Each desk has its own partition, and a rerun overwrites the report.
    """
    lake = create_scratch_lake(spark)
    end_of_day.publish_desk_report(
        lake, with_match_status(*_read_trades_and_clearing(spark, data_dir))
    )
    return end_of_day.desk_report_table(lake).read().drop("loaded_count", "desk_folder")


def break_aging(
    spark: SparkSession, data_dir: str, report_date: date = date(2026, 7, 4)
) -> DataFrame:
    """Summarize each desk's open items by age, so that the oldest and largest can be prioritized.

    One row per desk, status and age bucket. An item's age is the number of calendar days from its execution to
    ``report_date``.
    """
    return age_open_items(
        with_match_status(*_read_trades_and_clearing(spark, data_dir)), report_date
    )


def unmatched_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the trades and clearing records that did not match by id, using trade terms and time.

    This finds records with a missing or mistyped id. Candidates have the same symbol, side and quantity, and are
    within one cent and one minute. A pair is reported only if the two are mutual nearest neighbors in time.
    """
    return match_mutual_nearest(
        *find_unmatched(*_read_trades_and_clearing(spark, data_dir))
    )


def clearing_corrections(
    spark: SparkSession, data_dir: str, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Report how many breaks the clearing house corrects itself, and how quickly, to help decide when to follow up.

    One row per month and desk. Compares each cleared trade with its first and last clearing records, and counts
    breaks resolved by corrections, breaks introduced by corrections, and breaks that are currently open.
    """
    return summarize_corrections(
        *_read_trades_and_clearing(spark, data_dir), tolerances
    )
