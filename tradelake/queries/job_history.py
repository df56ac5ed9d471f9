"""Queries over the job run history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import job_runs, retries
from tradelake.operators.calendars import compute_calendar_adherence
from tradelake.operators.job_graph import build_dependency_edges
from tradelake.operators.retries import Backoff
from tradelake.plans.lake import create_scratch_lake
from tradelake.plans.run_log import persist_runs, run_log
from tradelake.sources.tables import read_table, read_tables


def run_log_persist(
    spark: SparkSession,
    data_dir: str,
    initial_load_cutoff: datetime = datetime(2026, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Upsert the runs before the cutoff and then all runs into the run log, and return it with one row per run.

    Reloading a run replaces its row. Timestamps are truncated to milliseconds and long error messages shortened.
    Runs with no start time, or a name or status over the length limit, are stored separately with the reject reason.
    """
    lake = create_scratch_lake(spark)
    runs = read_table(spark, data_dir, "job_runs")
    persist_runs(lake, runs.filter(F.col("started_at") < initial_load_cutoff))
    persist_runs(lake, runs)
    return run_log(lake).read()


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all runs from newest to oldest, with runs that never started ranked last.

    The rank is returned in ``sort_order``. ``duration_seconds`` covers a run's last attempt.
    """
    return job_runs.rank_runs_by_recency(read_table(spark, data_dir, "job_runs"))


def latest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest status and last success, including registered jobs that never ran.

    The latest run is determined by end time, falling back to start time. ``blocked_by_upstream`` flags a failed
    run with no attempts.
    """
    return job_runs.get_job_status(
        *read_tables(spark, data_dir, "job_runs", "job_catalog")
    )


def job_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's failures, retries and durations to identify flaky and slow jobs.

    Blocked runs are counted separately and do not lower the success rate. The median and 95th percentile are exact
    and computed over successful runs.
    """
    return job_runs.compute_reliability(read_table(spark, data_dir, "job_runs"))


def job_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each job's outages (streaks of consecutive failed runs) and their time to recovery.

    One row per outage, from the end of its first failed run to the end of the next successful run.
    ``recovered_at`` is null for an ongoing outage.
    """
    return job_runs.find_outages(read_table(spark, data_dir, "job_runs"))


def machine_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs and the total busy time per machine.

    Intended for capacity planning. A run that ends exactly when another starts does not overlap it, and runs of
    jobs with no known machine are grouped under null.
    """
    return job_runs.compute_machine_load(
        *read_tables(spark, data_dir, "job_runs", "job_catalog")
    )


def run_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started when a prerequisite had not yet succeeded that day.

    One row per run and unmet prerequisite, with the prerequisite's last success before the run started, if any.
    """
    runs, catalog = read_tables(spark, data_dir, "job_runs", "job_catalog")
    return job_runs.find_premature_starts(runs, build_dependency_edges(catalog))


def late_job_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual start times with the scheduled start times in the catalog, per day and priority.

    A start is late if delayed by more than 15 minutes. ``worst_job`` is the job with the longest delay.
    """
    return job_runs.compute_start_delays(
        *read_tables(spark, data_dir, "job_runs", "job_catalog")
    )


def calendar_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each job's run dates with its calendar to detect missed runs.

    A missed run produces no failure to alert on. One row per registered job, with its scheduled days, missed days
    and unscheduled run days. Jobs with a missing or misspelled calendar are included, with ``calendar_known`` set
    to false.
    """
    return compute_calendar_adherence(
        *read_tables(spark, data_dir, "job_runs", "job_catalog", "job_calendars")
    )


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed attempts by error to show which errors cost the most time and which are resolved by a retry.

    Messages that differ only in case, numbers or text after the first line are grouped as one cause.
    ``cured_count`` counts the failures whose next attempt succeeded.
    """
    return retries.failure_causes(
        *read_tables(spark, data_dir, "job_attempts", "job_runs")
    )


def retry_wait_audit(
    spark: SparkSession, data_dir: str, backoff: Backoff = Backoff()
) -> DataFrame:
    """Compare actual retry delays with the backoff policy to find jobs that retry too aggressively or too slowly.

    One row per job with a measured delay, counting the retries that started too early or later than jitter allows.
    """
    return retries.compute_retry_waits(
        *read_tables(spark, data_dir, "job_attempts", "job_runs"), backoff
    )


def retry_policy_audit(
    spark: SparkSession, data_dir: str, backoff: Backoff = Backoff()
) -> DataFrame:
    """Compare each job's retries with its limit and report actual and worst-case backoff time, to help tune limits.

    One row per registered job, counting the runs that exhausted their retries, stopped early or exceeded the limit.
    """
    return retries.audit_retries(
        *read_tables(spark, data_dir, "job_runs", "job_catalog"), backoff
    )
