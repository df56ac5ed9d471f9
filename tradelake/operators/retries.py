"""Retry cost analysis: applies the scheduler's backoff policy to the job catalog and run history."""

from dataclasses import dataclass
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from tradelake.operators.job_runs import FAILED, SUCCEEDED, normalize_job_names
from tradelake.operators.joins import join_lookup


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff doubling from ``base_seconds`` to ``cap_seconds``, plus at most a ``jitter`` fraction."""

    base_seconds: float = 5
    cap_seconds: float = 300
    jitter: float = 0.25

    def wait_after(self, attempt_no: Column) -> Column:
        """Return the wait in seconds between a failed attempt and its retry, excluding jitter."""
        return F.least(
            self.base_seconds * F.pow(2.0, attempt_no - 1.0),
            F.lit(float(self.cap_seconds)),
        )

    def least_wait(self, retries: Column) -> Column:
        """Return the total wait in seconds for the given number of retries, excluding jitter."""
        wait_count = F.greatest(retries, F.lit(0))
        uncapped_count = F.least(
            wait_count, F.lit(max(ceil(log2(self.cap_seconds / self.base_seconds)), 0))
        )
        return self.base_seconds * (F.pow(2.0, uncapped_count) - 1) + (
            wait_count - uncapped_count
        ) * float(self.cap_seconds)


def audit_retries(
    runs: DataFrame, catalog: DataFrame, backoff: Backoff = Backoff()
) -> DataFrame:
    """Compare each registered job's retries with ``max_retries`` and compute its backoff time.

    ``exhausted_runs`` failed on their last allowed attempt, ``gave_up_runs`` failed with retries remaining, and
    ``over_limit_runs`` made more attempts than allowed. ``waited_seconds`` is a lower bound on the total backoff
    so far, and ``worst_wait_seconds`` is the upper bound for a single run.
    """
    run_counts = (
        normalize_job_names(runs).groupBy("job_name", "status", "attempt").count()
    )
    retries = F.col("attempt") - 1
    max_retries = F.col("max_retries")
    is_failed = F.col("status") == FAILED

    def count_runs_where(condition: Column) -> Column:
        return F.sum(F.when(condition & (retries >= 0), F.col("count")).otherwise(0))

    return (
        normalize_job_names(catalog)
        .join(run_counts, "job_name", "left")
        .groupBy("job_name", "max_retries")
        .agg(
            count_runs_where(retries > 0).alias("retried_runs"),
            count_runs_where(is_failed & (retries == max_retries)).alias(
                "exhausted_runs"
            ),
            count_runs_where(is_failed & (retries < max_retries)).alias("gave_up_runs"),
            count_runs_where(retries > max_retries).alias("over_limit_runs"),
            F.zeroifnull(F.sum(backoff.least_wait(retries) * F.col("count"))).alias(
                "waited_seconds"
            ),
        )
        .withColumn(
            "worst_wait_seconds", backoff.least_wait(max_retries) * (1 + backoff.jitter)
        )
    )


def failure_causes(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Summarize failed attempts by ``cause``: the error's first line, lowercased, with numbers replaced by ``#``."""
    first_line = F.regexp_extract("error_message", r"\A[^\r\n]*", 0)
    duration_micros = F.greatest(
        micros_between("started_at", "completed_at"), F.lit(0)
    ).cast("decimal(28,0)")
    return (
        _get_failed_attempts(attempts, runs)
        .groupBy(
            F.trim(F.regexp_replace(F.lower(first_line), "[0-9]+", "#")).alias("cause")
        )
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("run_id").alias("run_count"),
            F.count_distinct("job_name").alias("job_count"),
            F.count("next").alias("retried_count"),
            F.count_if(F.col("next.status") == SUCCEEDED).alias("cured_count"),
            (F.sum(duration_micros).cast("double") / MICROS_PER_SECOND).alias(
                "lost_seconds"
            ),
            F.min("started_at").alias("first_seen_at"),
            F.max("started_at").alias("last_seen_at"),
        )
    )


def compute_retry_waits(
    attempts: DataFrame, runs: DataFrame, backoff: Backoff = Backoff()
) -> DataFrame:
    """Compare each job's waits between failed attempts and their retries against the backoff policy."""
    actual_wait = seconds_between("completed_at", "next.started_at")
    min_wait = backoff.wait_after(F.col("attempt_no"))
    excess_wait = actual_wait - min_wait * (1 + backoff.jitter)
    return (
        _get_failed_attempts(attempts, runs)
        .filter(actual_wait.isNotNull())
        .groupBy("job_name")
        .agg(
            F.count("*").alias("wait_count"),
            F.count_if(actual_wait < min_wait).alias("early_count"),
            F.count_if(excess_wait > 0).alias("late_count"),
            F.min(actual_wait).alias("shortest_seconds"),
            F.greatest(F.max(excess_wait), F.lit(0.0)).alias("worst_excess_seconds"),
        )
    )


def _get_failed_attempts(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts with their run's ``job_name`` and the ``next`` attempt, where available."""
    join_keys = ["run_id", "attempt_no"]
    previous_attempt_no = F.try_subtract("attempt_no", F.lit(1)).alias("attempt_no")
    next_attempts = attempts.select(
        "run_id", previous_attempt_no, F.struct("status", "started_at").alias("next")
    ).distinct()
    failures = (
        attempts.filter(F.col("status") == FAILED)
        .distinct()
        .join(next_attempts, join_keys, "left")
    )
    return join_lookup(
        failures, normalize_job_names(runs).select("run_id", "job_name"), ["run_id"]
    )
