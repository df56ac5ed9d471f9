"""The persistent log of job runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.times import utc_date
from tradelake.operators.constraints import RUN_LOG, conform
from tradelake.plans.lake import Lake
from tradelake.sources.keyed_table import KeyedTable


def run_log(lake: Lake) -> KeyedTable:
    """Return the run log table: one row per run, with its UTC start date as ``run_date``."""
    return KeyedTable(
        lake,
        "run_log",
        schemas.schema(schemas.JOB_RUNS, run_date=schemas.DATE),
        RUN_LOG.key,
    )


def refused_runs(lake: Lake) -> KeyedTable:
    """Return the table of runs whose latest submission violated the run log constraints, with the ``reasons``."""
    return KeyedTable(
        lake,
        "refused_runs",
        schemas.schema(schemas.JOB_RUNS, reasons=schemas.STRING_ARRAY),
        RUN_LOG.key,
    )


def persist_runs(lake: Lake, runs: DataFrame) -> None:
    """Upsert runs into the log by ``run_id``. A run rejected while pending is deleted from the rejects once valid."""
    valid, invalid = conform(runs, RUN_LOG)
    run_log(lake).upsert(valid.withColumn("run_date", utc_date("started_at")))

    rejects_table = refused_runs(lake)
    resolved = rejects_table.matching(valid).withColumn("reasons", F.lit(None))
    rejects_table.upsert(
        invalid.unionByName(resolved), removed=F.col("reasons").isNull()
    )
