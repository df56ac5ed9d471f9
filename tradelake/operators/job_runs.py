"""Reports on job run history. Job names are case-insensitive and are upper-cased wherever runs are grouped.

A failed run with attempt 0 never started because it was blocked by a prerequisite.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.casts import to_seconds_of_day
from tradelake.functions.labels import holds
from tradelake.functions.times import (
    MICROS_PER_SECOND,
    to_micros,
    micros_between,
    micros_of_day,
    seconds_between,
    utc_date,
)
from tradelake.operators.ordering import (
    exact_quantiles,
    nearest,
    number_rows,
    with_running_aggregates,
    total,
)
from tradelake.sources.scratch import materialize

SUCCEEDED = "Succeeded"
FAILED = "Failed"


def normalize_job_names(jobs: DataFrame) -> DataFrame:
    """Convert ``job_name`` to upper case."""
    return jobs.withColumn("job_name", F.upper("job_name"))


def _is_succeeded() -> Column:
    return F.col("status") == SUCCEEDED


def _is_failed() -> Column:
    return F.col("status") == FAILED


def _is_blocked() -> Column:
    return holds(_is_failed() & (F.col("attempt") == 0))


def rank_runs_by_recency(runs: DataFrame) -> DataFrame:
    """Add each run's duration and its ``sort_order`` by descending start time. Runs that never started rank last."""
    ranked_runs = number_rows(
        runs, [F.desc_nulls_last("started_at"), "run_id"], "sort_order"
    )
    return ranked_runs.withColumn(
        "duration_seconds", seconds_between("started_at", "completed_at")
    )


def get_latest_runs(runs: DataFrame) -> DataFrame:
    """Return each job's most recently active run (``run_id``, ``status``, ``attempt``) and ``last_success_at``."""
    run = F.struct(
        F.coalesce("completed_at", "started_at").alias("active_at"),
        "run_id",
        "status",
        "attempt",
    )
    return (
        normalize_job_names(runs)
        .groupBy("job_name")
        .agg(
            F.max(run).alias("run"),
            F.max(F.when(_is_succeeded(), F.col("completed_at"))).alias(
                "last_success_at"
            ),
        )
        .select(
            "job_name", "run.run_id", "run.status", "run.attempt", "last_success_at"
        )
    )


def get_job_status(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the latest status of every job that has run or is registered."""
    registered_jobs = normalize_job_names(catalog).select(
        "job_name", F.lit(True).alias("registered")
    )
    return (
        get_latest_runs(runs)
        .join(registered_jobs, "job_name", "full")
        .select(
            "job_name",
            "run_id",
            "status",
            "attempt",
            _is_blocked().alias("blocked_by_upstream"),
            "last_success_at",
            holds(F.col("registered")).alias("registered"),
        )
    )


def get_successful_run_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs with their ``duration_micros``, excluding null or negative durations."""
    with_duration = normalize_job_names(runs).withColumn(
        "duration_micros", micros_between("started_at", "completed_at")
    )
    return with_duration.filter(_is_succeeded() & (F.col("duration_micros") >= 0))


def compute_reliability(runs: DataFrame) -> DataFrame:
    """Compute each job's outcome counts, success rate excluding blocked runs, and exact median and p95 duration."""
    succeeded_count = F.count_if(_is_succeeded())
    failed_count = F.count_if(_is_failed() & ~_is_blocked())
    outcomes = (
        normalize_job_names(runs)
        .groupBy("job_name")
        .agg(
            F.count("*").alias("run_count"),
            succeeded_count.alias("succeeded_count"),
            failed_count.alias("failed_count"),
            F.count_if(_is_blocked()).alias("blocked_count"),
            F.count_if(_is_succeeded() & (F.col("attempt") > 1)).alias(
                "recovered_count"
            ),
            F.try_divide(succeeded_count, succeeded_count + failed_count).alias(
                "success_rate"
            ),
        )
    )
    quantiles = {"median_seconds": Fraction(1, 2), "p95_seconds": Fraction(95, 100)}
    quantile_micros = exact_quantiles(
        get_successful_run_durations(runs), ["job_name"], "duration_micros", quantiles
    )
    quantile_seconds = quantile_micros.select(
        "job_name",
        *((F.col(name) / MICROS_PER_SECOND).alias(name) for name in quantiles)
    )
    return outcomes.join(quantile_seconds, "job_name", "left")


def find_outages(runs: DataFrame) -> DataFrame:
    """Find each job's streaks of consecutive failures by grouping failed runs on the next successful run."""
    completed_runs = normalize_job_names(runs).filter(
        F.col("completed_at").isNotNull() & (_is_succeeded() | _is_failed())
    )
    order_by = ["completed_at", "run_id"]
    run = F.struct(*order_by)
    with_recovery = with_running_aggregates(
        completed_runs,
        ["job_name"],
        order_by,
        after={"recovery": nearest(F.when(_is_succeeded(), run))},
    )
    return (
        with_recovery.filter(_is_failed())
        .groupBy("job_name", "recovery")
        .agg(
            F.min_by("run_id", run).alias("first_run_id"),
            F.min("completed_at").alias("began_at"),
            F.count("*").alias("failed_runs"),
            F.count_if(_is_blocked()).alias("blocked_runs"),
        )
        .withColumn("recovered_at", F.col("recovery.completed_at"))
        .withColumn("outage_seconds", seconds_between("began_at", "recovered_at"))
        .drop("recovery")
    )


def compute_machine_load(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute peak concurrency and busy time per machine, using a sweep line over start and end events."""
    machine_runs = normalize_job_names(runs.filter("started_at < completed_at")).join(
        normalize_job_names(catalog), "job_name", "left"
    )
    events = machine_runs.select(
        "machine",
        F.expr("stack(2, started_at, 1, completed_at, -1) AS (instant, step)"),
    )
    concurrency_deltas = materialize(
        events.groupBy("machine", "instant").agg(
            F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts")
        )
    )
    running_totals = with_running_aggregates(
        concurrency_deltas,
        ["machine"],
        ["instant"],
        before={"before": total(F.col("step"))},
    )
    active_after = F.col("before") + F.col("step")
    # Add each busy interval's end time and subtract its start time, so no row needs to look ahead.
    boundary_sign = (active_after == 0).cast("int") - (F.col("before") == 0).cast("int")
    busy_micros = F.sum(
        (F.unix_micros("instant") * boundary_sign).cast("decimal(20,0)")
    )
    return running_totals.groupBy("machine").agg(
        F.sum("starts").alias("run_count"),
        F.max(active_after).alias("peak_runs"),
        F.min_by("instant", F.struct(-active_after, "instant")).alias("first_peak_at"),
        (busy_micros.cast("double") / MICROS_PER_SECOND).alias("busy_seconds"),
    )


def find_premature_starts(runs: DataFrame, edges: DataFrame) -> DataFrame:
    """Find runs that started before a prerequisite had succeeded on the same UTC date.

    Starts and prerequisite successes are unioned into one sorted timeline to avoid joining them.
    """
    normalized_runs = normalize_job_names(runs)
    starts = (
        normalized_runs.filter(F.col("started_at").isNotNull())
        .join(edges, F.col("job_name") == F.col("node"))
        .select(
            F.col("source").alias("prerequisite"),
            F.col("started_at").alias("instant"),
            "run_id",
            "job_name",
        )
    )
    successes = normalized_runs.filter(
        _is_succeeded() & F.col("completed_at").isNotNull()
    ).select(
        F.col("job_name").alias("prerequisite"),
        F.col("completed_at").alias("instant"),
        "run_id",
    )
    timeline = materialize(starts.unionByName(successes, allowMissingColumns=True))

    # Success rows have a null job_name, so they sort before starts with the same timestamp.
    is_success = F.col("job_name").isNull()
    last_success = {"last_success_at": nearest(F.when(is_success, F.col("instant")))}
    with_last_success = with_running_aggregates(
        timeline,
        ["prerequisite"],
        ["instant", "job_name", "run_id"],
        before=last_success,
    )
    return with_last_success.filter(
        ~is_success & ~holds(utc_date("last_success_at") == utc_date("instant"))
    ).select(
        "run_id",
        "prerequisite",
        "job_name",
        F.col("instant").alias("started_at"),
        "last_success_at",
    )


def compute_start_delays(
    runs: DataFrame, catalog: DataFrame, grace_period: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Compare actual start times with the catalog's scheduled times, per day and priority."""
    scheduled_micros = to_seconds_of_day(F.col("start_time")) * MICROS_PER_SECOND
    schedule = (
        normalize_job_names(catalog)
        .select("job_name", "priority", scheduled_micros.alias("due"))
        .dropna(subset="due")
    )
    delay = micros_of_day("started_at") - F.col("due")
    return (
        normalize_job_names(runs.filter(F.col("started_at").isNotNull()))
        .join(schedule, "job_name")
        .groupBy(utc_date("started_at").alias("run_date"), "priority")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(delay > to_micros(grace_period)).alias("late_count"),
            F.count_if(delay < 0).alias("early_count"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
            F.min_by("job_name", F.struct(-delay, "job_name")).alias("worst_job"),
        )
    )
