"""Compare job runs against their scheduling calendars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date
from tradelake.operators.job_runs import normalize_job_names
from tradelake.operators.joins import join_lookup


def compute_calendar_adherence(
    runs: DataFrame, catalog: DataFrame, calendars: DataFrame
) -> DataFrame:
    """Count ``due_days``, ``missed_days`` and ``off_calendar_days`` for each registered job.

    All three are null, and ``calendar_known`` is false, if ``calendars`` has no ``due_date`` under the exact name of
    the job's calendar. ``run_days`` is always populated. A run is dated by its start time, or by its completion time
    if it was blocked. The first and last days of the run history are excluded because they may be incomplete.
    """
    run_dates = normalize_job_names(runs).select(
        "job_name", utc_date(F.coalesce("started_at", "completed_at")).alias("day")
    )
    first_day, last_day = (
        F.lit(day).cast("date")
        for day in run_dates.agg(F.min("day"), F.max("day")).first()
    )
    in_range = (F.col("day") > first_day) & (F.col("day") < last_day)
    due_dates = (
        calendars.select(
            "calendar", F.col("due_date").alias("day"), F.lit(True).alias("due")
        )
        .dropna()
        .distinct()
    )

    job_days = normalize_job_names(catalog).join(
        run_dates.filter(in_range).distinct(), "job_name", "left"
    )
    adherence = join_lookup(job_days, due_dates, ["calendar", "day"]).groupBy(
        "job_name", "calendar"
    )
    adherence = adherence.agg(
        F.count("due").alias("kept_days"), F.count("day").alias("run_days")
    )
    calendar_known = F.col("due_days").isNotNull()
    return join_lookup(
        adherence,
        due_dates.groupBy("calendar").agg(F.count_if(in_range).alias("due_days")),
        ["calendar"],
    ).select(
        "job_name",
        "calendar",
        calendar_known.alias("calendar_known"),
        "run_days",
        "due_days",
        (F.col("due_days") - F.col("kept_days")).alias("missed_days"),
        F.when(calendar_known, F.col("run_days") - F.col("kept_days")).alias(
            "off_calendar_days"
        ),
    )
