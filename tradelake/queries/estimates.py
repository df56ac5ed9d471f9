"""Approximate aggregations and ML models. Predictive models train before a cutoff and are compared with actuals."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.times import MICROS_PER_SECOND
from tradelake.models import volume_forecast
from tradelake.models.break_risk import BreakRisk, label_trades
from tradelake.models.run_duration import RunDurations
from tradelake.models.symbol_segments import hourly_profiles, segment_symbols
from tradelake.models.unusual_trades import score_trades
from tradelake.operators import sketches
from tradelake.operators.job_runs import get_successful_run_durations
from tradelake.operators.joins import join_lookup
from tradelake.plans.lake import create_scratch_lake
from tradelake.sources.scratch import materialize
from tradelake.sources.tables import read_table, read_tables


def approx_notional_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trade notional per desk, by month and overall.

    Intended for setting size limits. Each estimate is an observed notional with a rank error of at most 0.05% of
    the group size. A null month represents all months.
    """
    return sketches.estimate_notional_quantiles(
        read_table(spark, data_dir, "curated_trades")
    )


def approx_distinct_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct trade counts from stored daily sketches.

    Each ingestion date is stored as a HyperLogLog sketch of bounded size. Longer windows merge these sketches,
    which avoids rescanning the feed.
    """
    daily_sketches = sketches.daily_id_sketches(
        read_table(spark, data_dir, "bronze_trades")
    )
    return sketches.estimate_distinct_trades(
        create_scratch_lake(spark).publish("daily_id_sketches", daily_sketches)
    )


def approx_busiest_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent (desk, symbol) pairs in the raw feed without counting every pair.

    Every pair with at least 1% of the messages is reported, and none with under 0.5%.
    """
    return sketches.find_frequent_books(read_table(spark, data_dir, "bronze_trades"))


def break_risk_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 6, 15, tzinfo=UTC),
) -> DataFrame:
    """Return the predicted break probability and actual label for each cleared trade at or after the cutoff.

    A logistic regression is trained on the trades before the cutoff. It uses only features available at booking
    time, so the riskiest trades can be reviewed before they clear.
    """
    labelled = label_trades(
        *read_tables(spark, data_dir, "curated_trades", "clearing_records")
    )
    is_training = F.col("executed_at") < cutoff
    scored = BreakRisk.fit(labelled.filter(is_training)).score(
        labelled.filter(~is_training)
    )
    return scored.select("trade_id", "is_break", "break_probability")


def desk_volume_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2026, 6, 15)
) -> DataFrame:
    """Return each desk's forecast and actual daily trade counts for the two weeks from ``start``.

    The forecast uses the day-of-week seasonality and trend before ``start``. It helps with capacity planning and
    with detecting a missing file drop.
    """
    counts = materialize(
        volume_forecast.daily_counts(read_table(spark, data_dir, "curated_trades"))
    )
    actual = counts.withColumnRenamed("trade_date", "forecast_date")
    return join_lookup(
        volume_forecast.forecast_desk_volume(counts, start),
        actual,
        ["desk", "forecast_date"],
    ).select(
        "desk",
        "forecast_date",
        F.zeroifnull("trade_count").alias("actual_count"),
        "forecast_count",
    )


def symbol_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbols into four segments by their hourly trading profile.

    Runs k-means on the 24 hourly shares of each symbol with at least 20 trades. ``distance`` is the distance from a
    symbol to its cluster centroid.
    """
    return segment_symbols(
        hourly_profiles(read_table(spark, data_dir, "curated_trades"))
    )


def run_duration_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2026, 7, 6, tzinfo=UTC),
) -> DataFrame:
    """Return the predicted and actual duration in seconds of each successful run at or after the cutoff.

    Predictions are based on the job's earlier runs, its machine and the day of the week. A duration far above the
    prediction indicates a slow run.
    """
    runs, catalog = read_tables(spark, data_dir, "job_runs", "job_catalog")
    durations = get_successful_run_durations(runs)
    is_training = F.col("started_at") < cutoff
    predicted = RunDurations.fit(durations.filter(is_training), catalog).predict(
        durations.filter(~is_training)
    )
    actual = F.col("duration_micros") / MICROS_PER_SECOND
    return predicted.select(
        "run_id", "job_name", actual.alias("actual_seconds"), "predicted_seconds"
    )


def unusual_trade_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the valid trades within each desk by an anomaly score based on size, price, hour and instrument.

    The score is the sum of four surprisal terms. ``main_reason`` names the largest, so each rank can be explained.
    """
    return score_trades(*read_tables(spark, data_dir, "curated_trades", "instruments"))
