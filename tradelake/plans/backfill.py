"""Backfill of missed daily loads into the curated table."""

from datetime import date

from pyspark.sql import DataFrame

from tradelake import schemas
from tradelake.functions.times import within_dates
from tradelake.operators.constraints import CURATED_TRADES, conform
from tradelake.operators.merge import compute_backfill_changes, get_daily_candidates
from tradelake.operators.quality import get_valid_trades
from tradelake.plans.lake import Lake, with_null_source
from tradelake.plans.quarantine import replace_batches
from tradelake.session import run_concurrently
from tradelake.sources.catalog import PartitionedTable
from tradelake.sources.scratch import materialize


def held_back_by_load(lake: Lake) -> PartitionedTable:
    """Return the table of backfill candidates that violate curated constraints, partitioned by ``load_date``."""
    schema = schemas.schema(schemas.STAGING_REJECTS, load_date=schemas.DATE)
    return PartitionedTable(
        lake, "held_back_by_load", schema, "load_date", ["trade_id"]
    )


def backfill_curated(
    lake: Lake, messages: DataFrame, first: date | None = None, last: date | None = None
) -> None:
    """Backfill curated as if the daily loads from ``first`` to ``last`` had been merged in order.

    A load consists of the messages ingested on one UTC date. Curated is joined and published once, regardless of
    the number of loads. Rejected and held-back rows overwrite their load date's partition, so reruns are idempotent.
    """
    loads = messages.filter(within_dates("ingested_at", first, last))
    load_dates, candidates = run_concurrently(
        lake.spark,
        lambda: replace_batches(lake, loads),
        lambda: materialize(get_daily_candidates(get_valid_trades(loads))),
    )
    valid, invalid = conform(candidates, CURATED_TRADES)
    held_back_by_load(lake).replace_partitions(invalid, load_dates)
    lake.curated.upsert(
        with_null_source(
            compute_backfill_changes(valid, lake.curated.matching(candidates))
        )
    )
