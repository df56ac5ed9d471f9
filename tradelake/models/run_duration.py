"""Predict job run durations.

Log duration is modelled as a per-job baseline plus a weekday effect. Jobs with few runs are shrunk towards their
machine's baseline, and jobs with no run history use the machine's baseline alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.times import MICROS_PER_SECOND, utc_date
from tradelake.operators.job_runs import normalize_job_names
from tradelake.operators.joins import join_lookup
from tradelake.sources.scratch import materialize

# Prior weights, as pseudocounts: runs for a job's baseline, and jobs for a machine's baseline.
_PRIOR_RUNS = 0.1
_PRIOR_JOBS = 10


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(28,9)")).cast("double")


def _weekday() -> Column:
    return F.weekday(utc_date("started_at"))


@dataclass(frozen=True)
class RunDurations:
    """Per-job log-duration baselines (``levels``), an ``overall`` one for unknown jobs, and seven weekday effects."""

    levels: DataFrame
    overall: float
    weekday_effects: list[float]

    @classmethod
    def fit(cls, durations: DataFrame, catalog: DataFrame) -> "RunDurations":
        """Fit on the output of ``get_successful_run_durations``. One pass aggregates each job to at most seven rows."""
        run_count = F.col("runs")
        log_sum = F.col("log_sum")
        job_weekday_stats = materialize(
            durations.groupBy("job_name", _weekday().alias("weekday")).agg(
                F.count("*").alias("runs"),
                _deterministic_sum(
                    F.log1p(F.col("duration_micros") / MICROS_PER_SECOND)
                ).alias("log_sum"),
            )
        )
        job_window = (
            Window.partitionBy("job_name").orderBy("weekday").rowsBetween(-6, 6)
        )
        residual = log_sum - run_count * F.sum(log_sum).over(job_window) / F.sum(
            run_count
        ).over(job_window)
        weekday_stats = sorted(
            job_weekday_stats.withColumn("residual", residual)
            .groupBy("weekday")
            .agg(
                F.sum(run_count).alias("runs"),
                _deterministic_sum(log_sum).alias("log_sum"),
                _deterministic_sum(F.col("residual")).alias("residual"),
            )
            .collect()
        )
        global_mean = sum(row.log_sum for row in weekday_stats) / max(
            sum(row.runs for row in weekday_stats), 1
        )
        observed_effects = {
            row.weekday: row.residual / row.runs for row in weekday_stats
        }
        effects = [observed_effects.get(weekday, 0.0) for weekday in range(7)]

        adjusted_sum = _deterministic_sum(
            log_sum - run_count * F.get(F.lit(effects), "weekday")
        )
        jobs = job_weekday_stats.groupBy("job_name").agg(
            F.sum(run_count).alias("runs"), adjusted_sum.alias("log_sum")
        )
        jobs = jobs.join(
            normalize_job_names(catalog).select("job_name", "machine"),
            "job_name",
            "full",
        )
        pooled_mean = (
            F.zeroifnull(_deterministic_sum(log_sum / run_count))
            + global_mean * _PRIOR_JOBS
        ) / (F.count(run_count) + _PRIOR_JOBS)
        machines = jobs.groupBy("machine").agg(pooled_mean.alias("machine_level"))
        baseline = (F.zeroifnull(log_sum) + F.col("machine_level") * _PRIOR_RUNS) / (
            F.zeroifnull(run_count) + _PRIOR_RUNS
        )
        return cls(
            join_lookup(jobs, machines, ["machine"]).select(
                "job_name", baseline.alias("level")
            ),
            global_mean,
            effects,
        )

    def predict(self, runs: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` using only each run's job name and start time."""
        weekday_effect = F.zeroifnull(F.get(F.lit(self.weekday_effects), _weekday()))
        log_duration = F.coalesce("level", F.lit(self.overall)) + weekday_effect
        return join_lookup(normalize_job_names(runs), self.levels, ["job_name"]).select(
            *runs.columns,
            F.greatest(F.expm1(log_duration), F.lit(0.0)).alias("predicted_seconds")
        )
