"""The daily batch pipeline from ingestion to desk report, run as a single resumable job."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.times import utc_now
from tradelake.operators.job_runs import FAILED, SUCCEEDED
from tradelake.plans import end_of_day, trade_load
from tradelake.plans.lake import Lake
from tradelake.sources.catalog import Table

STEPS = ("ingest", "transform", "load", "reconcile", "report")


def step_log(lake: Lake) -> Table:
    """Return the log table with one row per step attempt. It extends the job run schema, so run reports work on it."""
    schema = schemas.schema(
        schemas.JOB_RUNS, chain_id=schemas.STRING, chain_began_at=schemas.TIMESTAMP
    )
    return Table(lake, "step_log", schema)


def run_daily_chain(
    lake: Lake,
    chain_id: str,
    landing_dir: str,
    clearing: DataFrame,
    last_step: str = STEPS[-1],
) -> list[str]:
    """Run the steps through ``last_step`` that have not yet succeeded for ``chain_id``, and return their names.

    A failure is logged and re-raised, so no later step runs. All steps use the chain's original start time,
    so a resumed chain writes the same rows as an uninterrupted one.
    """
    history = (
        step_log(lake)
        .read()
        .filter(F.col("chain_id") == chain_id)
        .groupBy("job_name")
        .agg(
            F.max("attempt").alias("attempts"),
            F.bool_or(F.col("status") == SUCCEEDED).alias("done"),
            F.unix_millis(F.min("chain_began_at")).alias("began_millis"),
        )
        .collect()
    )
    chain_start = (
        datetime.fromtimestamp(0, UTC) + timedelta(milliseconds=history[0].began_millis)
        if history
        else utc_now()
    )
    attempts = {step.job_name: step.attempts for step in history}
    succeeded = {step.job_name for step in history if step.done}

    actions = _build_step_actions(lake, landing_dir, clearing, chain_start)
    pending = [
        step for step in STEPS[: STEPS.index(last_step) + 1] if step not in succeeded
    ]
    for step in pending:
        log_entry = {
            "chain_id": chain_id,
            "chain_began_at": chain_start,
            "job_name": step,
            "attempt": attempts.get(step, 0) + 1,
        }
        _run_logged(lake, actions[step], log_entry)
    return pending


def _build_step_actions(
    lake: Lake, landing_dir: str, clearing: DataFrame, chain_start: datetime
) -> dict[str, Callable[[], object]]:
    def publish_report() -> None:
        statuses = (
            end_of_day.reconciliation_table(lake).read().select("trade_id", "status")
        )
        reconciled = lake.curated.read().join(statuses, "trade_id")
        end_of_day.publish_desk_report(
            lake, reconciled, loaded=F.col("updated_at") == chain_start
        )

    return {
        "ingest": lambda: trade_load.ingest_bronze(lake, landing_dir, chain_start),
        "transform": lambda: trade_load.transform_silver(lake),
        "load": lambda: trade_load.load_curated(lake, chain_start),
        "reconcile": lambda: end_of_day.publish_reconciliation(
            lake, lake.curated.read(), clearing
        ),
        "report": publish_report,
    }


def _run_logged(lake: Lake, action: Callable[[], object], log_entry: dict) -> None:
    log_entry = {**log_entry, "run_id": str(uuid4()), "started_at": utc_now()}

    def log_attempt(status: str, error_message: str | None) -> None:
        row = {
            **log_entry,
            "status": status,
            "completed_at": utc_now(),
            "error_message": error_message,
        }
        columns = [F.lit(value).alias(name) for name, value in row.items()]
        step_log(lake).append(lake.spark.range(1, numPartitions=1).select(columns))

    try:
        action()
    except Exception as error:
        log_attempt(FAILED, str(error))
        raise
    log_attempt(SUCCEEDED, None)
