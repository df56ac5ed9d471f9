"""Queries over the dependency graph of the registered jobs."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import job_graph, job_scripts
from tradelake.sources.tables import read_table, read_tables


def dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the topological order of all jobs. Jobs blocked by a cycle are not assigned a position.

    ``job_level`` is the length of the longest chain of prerequisites, so jobs at the same level can run in
    parallel. Unregistered prerequisites are ignored, and flagged in ``has_unknown``.
    """
    return job_graph.run_order(read_table(spark, data_dir, "job_catalog"))


def migrated_job_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the run order after the legacy scripts are migrated, to identify jobs that could never run.

    Returns the columns of ``dependency_levels``, plus the ``source_file`` of each job defined in a script.
    """
    catalog, scripts = read_tables(spark, data_dir, "job_catalog", "job_scripts")
    return job_graph.compute_post_migration_order(
        catalog, job_scripts.parse_job_definitions(job_scripts.split_jobs(scripts))
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all jobs in a dependency cycle, grouped by strongly connected component.

    Each component is named after its first job. Jobs that are only upstream or downstream of a cycle are excluded,
    so the result shows where a dependency must be removed.
    """
    return job_graph.find_dependency_cycles(read_table(spark, data_dir, "job_catalog"))


def dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each job's upstream and downstream jobs, and find the highest priority among its dependents.

    The counts are exact and include transitive dependencies. An ``effective_priority`` above the job's own
    indicates a low-priority job that blocks a critical one.
    """
    return job_graph.compute_reach_and_priority(
        read_table(spark, data_dir, "job_catalog")
    )


def failure_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs blocked by an upstream job whose latest run failed, each with its nearest root cause.

    A root cause is a job that was attempted and failed, not one that was itself blocked. One row per root cause
    and per job downstream of one, with the ``distance`` in edges.
    """
    return job_graph.find_blocked_jobs(
        *read_tables(spark, data_dir, "job_catalog", "job_runs")
    )


def restart_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the rerun of failed jobs and all their downstream jobs, in waves.

    Jobs in the same wave can run in parallel once the earlier waves complete. Jobs blocked by a cycle are not
    assigned a wave.
    """
    return job_graph.plan_rerun_waves(
        *read_tables(spark, data_dir, "job_catalog", "job_runs")
    )


def critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each job's earliest finish time and the prerequisite that determines it.

    A job's expected duration is the median of its successful runs. Start times, calendars and machine limits are
    ignored, and jobs blocked by a cycle are excluded.
    """
    return job_graph.compute_earliest_finishes(
        *read_tables(spark, data_dir, "job_catalog", "job_runs")
    )


def job_slack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how long each job can be delayed without delaying the batch, to help prioritize failures.

    Uses the same median durations as ``critical_path``, and returns each job's earliest and latest start in
    milliseconds from the start of the batch. Jobs with zero slack form the critical path.
    """
    return job_graph.compute_start_windows(
        *read_tables(spark, data_dir, "job_catalog", "job_runs")
    )
