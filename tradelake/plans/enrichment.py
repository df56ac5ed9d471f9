"""Enrichment of silver trades with the instrument reference data effective on each trade date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.labels import is_distinct_from
from tradelake.functions.times import utc_date
from tradelake.operators.instruments import with_instrument_as_of
from tradelake.operators.joins import join_lookup
from tradelake.plans.lake import Lake
from tradelake.sources.keyed_table import KeyedTable

_DAY = ["symbol", "trade_date"]


def enriched_silver(lake: Lake) -> KeyedTable:
    """Return the table of enriched silver trades. All instrument columns are null where no revision applies."""
    return KeyedTable(
        lake, "enriched_silver_trades", schemas.ENRICHED_SILVER, "trade_id"
    )


def enrich_silver(lake: Lake, instruments: DataFrame) -> None:
    """Overwrite the enriched trades. Revisions are looked up once per symbol and date rather than per trade."""
    trades = _with_trade_date(lake.silver.read())
    effective_revisions = with_instrument_as_of(
        trades.select(_DAY).distinct(), instruments
    )
    enriched_silver(lake).replace(
        join_lookup(trades, effective_revisions, _DAY).withColumn(
            "restated", F.lit(False)
        )
    )


def restate(lake: Lake, instruments: DataFrame) -> DataFrame:
    """Re-enrich and return the stored trades whose effective instrument revision has changed.

    Only those trades are upserted, flagged as ``restated``. The job is idempotent and does not read bronze.
    """
    table = enriched_silver(lake)
    trades = _with_trade_date(table.read()).select(
        *schemas.SILVER.names, "trade_date", F.col("instrument_from").alias("stored")
    )
    effective_revisions = with_instrument_as_of(
        trades.select(*_DAY, "stored").distinct(), instruments
    )
    changed_revisions = effective_revisions.filter(
        is_distinct_from(F.col("stored"), F.col("instrument_from"))
    )
    return table.upsert(
        join_lookup(trades, changed_revisions, [*_DAY, "stored"], "inner").withColumn(
            "restated", F.lit(True)
        )
    )


def _with_trade_date(trades: DataFrame) -> DataFrame:
    return trades.withColumn("trade_date", utc_date("executed_at"))
