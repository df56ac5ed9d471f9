"""Dependency graph analysis for registered jobs. All job names are returned in upper case."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.labels import holds
from tradelake.functions.times import floor_div
from tradelake.operators import graph
from tradelake.operators.job_runs import (
    FAILED,
    normalize_job_names,
    get_latest_runs,
    get_successful_run_durations,
)
from tradelake.operators.ordering import exact_quantiles, min_row_per_key, number_rows
from tradelake.sources.scratch import materialize

# Job priorities, lowest first.
PRIORITIES = ("Low", "Normal", "High", "Critical")


def _get_job_nodes(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.upper("job_name").alias("node"))


def _get_declared_edges(catalog: DataFrame) -> DataFrame:
    dependencies = F.array_distinct(F.transform("depends_on", F.upper))
    return catalog.select(
        F.upper("job_name").alias("node"), F.explode(dependencies).alias("source")
    ).dropna()


def build_dependency_edges(catalog: DataFrame) -> DataFrame:
    """Return distinct edges from each job (``node``) to its registered dependencies (``source``).

    Assumes ``catalog`` has one row per job.
    """
    return (
        _get_declared_edges(catalog)
        .join(_get_job_nodes(catalog).toDF("source"), "source", "left_semi")
        .select("node", "source")
    )


def _get_failed_jobs(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return registered jobs whose latest run failed, with that run's ``attempt``."""
    failed = (
        get_latest_runs(runs)
        .filter(F.col("status") == FAILED)
        .select(F.col("job_name").alias("node"), "attempt")
    )
    return failed.join(_get_job_nodes(catalog), "node", "left_semi")


def _compute_depths(jobs: DataFrame, edges: DataFrame, output_col: str) -> DataFrame:
    paths = graph.compute_longest_paths(jobs.withColumn("weight", F.lit(1)), edges)
    return paths.select("node", (F.col("total") - 1).cast("int").alias(output_col))


def run_order(catalog: DataFrame) -> DataFrame:
    """Return each job's level and position in topological order. Both are null on or downstream of a cycle."""
    levels = _compute_depths(
        _get_job_nodes(catalog), build_dependency_edges(catalog), "job_level"
    )
    ordered = number_rows(levels, [F.asc_nulls_last("job_level"), "node"], "place")
    position = F.when(F.col("job_level").isNotNull(), F.col("place")).alias("run_order")
    dangling_edges = _get_declared_edges(catalog).join(
        _get_job_nodes(catalog).toDF("source"), "source", "left_anti"
    )
    flagged = ordered.join(
        dangling_edges.select("node", F.lit(True).alias("dangling")).distinct(),
        "node",
        "left",
    )
    return flagged.select(
        F.col("node").alias("job_name"),
        "job_level",
        position,
        holds("dangling").alias("has_unknown"),
    )


def compute_post_migration_order(
    catalog: DataFrame, script_jobs: DataFrame
) -> DataFrame:
    """Return the ``run_order`` that results from registering ``script_jobs``, with each job's ``source_file``.

    On a name conflict, the registered job takes precedence, then the first definition by file name and position.
    """
    candidates = normalize_job_names(
        catalog.unionByName(script_jobs, allowMissingColumns=True)
    )
    order_cols = ["file_name", "job_no"]
    jobs = materialize(
        min_row_per_key(
            candidates.select("job_name", *order_cols, "depends_on"),
            ["job_name"],
            order_cols,
        )
    )
    return jobs.select("job_name", F.col("file_name").alias("source_file")).join(
        run_order(jobs), "job_name"
    )


def find_dependency_cycles(catalog: DataFrame) -> DataFrame:
    """Return the jobs on dependency cycles, grouped by strongly connected component."""
    return graph.find_cyclic_components(build_dependency_edges(catalog)).toDF(
        "job_name", "cycle_id", "group_size", "needs_itself"
    )


def find_blocked_jobs(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return root causes (jobs whose latest run executed and failed) and downstream jobs with their nearest cause."""
    root_causes = materialize(_get_failed_jobs(catalog, runs).filter("attempt > 0"))
    blocked = graph.find_nearest_origins(root_causes, build_dependency_edges(catalog))
    return root_causes.join(blocked, "node", "full").select(
        F.col("node").alias("job_name"),
        F.col("attempt").isNotNull().alias("is_cause"),
        F.col("origin").isNotNull().alias("blocked_by_upstream"),
        F.col("origin").alias("nearest_cause"),
        F.col("distance").cast("int").alias("distance"),
    )


def plan_rerun_waves(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Group failed jobs and all their downstream jobs into waves whose members can run in parallel."""
    failed = materialize(_get_failed_jobs(catalog, runs))
    edges = materialize(build_dependency_edges(catalog))
    reason = F.when(F.col("attempt").isNotNull(), "failed").otherwise("downstream")
    rerun_jobs = (
        graph.find_downstream_nodes(failed, edges)
        .join(failed, "node", "left")
        .select("node", reason.alias("reason"))
    )
    rerun_edges = edges.join(
        rerun_jobs.select(F.col("node").alias("source")), "source", "left_semi"
    )
    return rerun_jobs.join(
        _compute_depths(rerun_jobs, rerun_edges, "wave"), "node"
    ).withColumnRenamed("node", "job_name")


def compute_reach_and_priority(catalog: DataFrame) -> DataFrame:
    """Return each job's upstream and downstream counts, and the highest priority among it and its dependents."""
    flags = {name: 1 << index for index, name in enumerate(PRIORITIES)}
    priority_flag = F.coalesce(
        *(F.when(F.col("priority") == n, f) for n, f in flags.items()),
        F.lit(flags["Normal"])
    )
    jobs = catalog.select(
        F.upper("job_name").alias("node"), priority_flag.alias("flags")
    )
    max_priority = F.coalesce(
        *(
            F.when(F.col("downstream_flags") >= flags[name], name)
            for name in reversed(PRIORITIES)
        )
    )
    return graph.reach(jobs, build_dependency_edges(catalog)).select(
        F.col("node").alias("job_name"),
        "upstream_count",
        "downstream_count",
        max_priority.alias("effective_priority"),
    )


def compute_median_durations(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job (``node``) with its median successful run duration in milliseconds as ``weight`` (0 if none)."""
    durations = get_successful_run_durations(runs).select(
        F.col("job_name").alias("node"),
        floor_div(F.col("duration_micros"), 1000).alias("millis"),
    )
    medians = exact_quantiles(durations, ["node"], "millis", {"median": Fraction(1, 2)})
    return (
        _get_job_nodes(catalog)
        .join(medians, "node", "left")
        .select("node", F.zeroifnull("median").alias("weight"))
    )


def compute_earliest_finishes(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job's earliest finish time and last-finishing dependency, based on median durations."""
    jobs = materialize(compute_median_durations(catalog, runs))
    edges = materialize(build_dependency_edges(catalog))
    finish_times = materialize(graph.compute_longest_paths(jobs, edges).dropna())
    critical_dependencies = (
        edges.join(finish_times.withColumnRenamed("node", "source"), "source")
        .groupBy("node")
        .agg(F.min_by("source", F.struct(-F.col("total"), "source")).alias("held_by"))
    )
    schedule = jobs.join(finish_times, "node").join(
        critical_dependencies, "node", "left"
    )
    return schedule.withColumnsRenamed(
        {"node": "job_name", "weight": "usual_ms", "total": "finish_ms"}
    )


def compute_start_windows(catalog: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each job's earliest start and the latest start that does not delay the batch, based on median durations.

    Uses the critical path method, with a forward and a backward pass over the dependency graph.
    """
    jobs = materialize(compute_median_durations(catalog, runs))
    edges = materialize(build_dependency_edges(catalog))
    finish_times = materialize(
        graph.compute_longest_paths(jobs, edges).dropna()
    ).withColumnRenamed("total", "finish")
    runnable = jobs.join(finish_times, "node")
    reversed_edges = edges.join(finish_times, "node", "left_semi").selectExpr(
        "source AS node", "node AS source"
    )
    remaining_times = graph.compute_longest_paths(runnable, reversed_edges)

    earliest_start = F.col("finish") - F.col("weight")
    latest_start = finish_times.agg(F.max("finish")).scalar() - F.col("total")
    return runnable.join(remaining_times, "node").select(
        F.col("node").alias("job_name"),
        F.col("weight").alias("usual_ms"),
        earliest_start.alias("earliest_start_ms"),
        latest_start.alias("latest_start_ms"),
        (latest_start - earliest_start).alias("slack_ms"),
    )
