"""Reconciliation of trades against clearing house records by trade id."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.labels import holds, matching_labels
from tradelake.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    utc_month,
)
from tradelake.operators.joins import pack_struct
from tradelake.operators.rollups import count_and_notional, mean_price

MATCHED = "matched"
BREAK = "break"
MISSING_IN_CLEARING = "missing_in_clearing"
MISSING_IN_TRADES = "missing_in_trades"

COMPARED_FIELDS = ("symbol", "side", "quantity", "price")
# Inclusive upper bound of each age bucket, in days. Anything older is "31+".
AGE_BUCKETS = {"0-2": 2, "3-7": 7, "8-30": 30}


@dataclass(frozen=True)
class Tolerances:
    """Maximum absolute differences that count as a match. The default allows for prices rounded to cents."""

    price: Decimal = Decimal("0.01")
    quantity: Decimal = Decimal(0)


def clearing_record_struct() -> Column:
    """Pack a clearing record into a struct. It sorts by ``record_id``, so a trade's max is its latest correction."""
    return F.struct("record_id", *COMPARED_FIELDS)


def _field_mismatches(
    trade: Column, record: Column, tolerances: Tolerances
) -> dict[str, Column]:
    field_matches = {
        "symbol": trade["symbol"] == record["symbol"],
        "side": F.upper(trade["side"]) == F.upper(record["side"]),
        "quantity": F.abs(record["quantity"] - trade["quantity"])
        <= tolerances.quantity,
        "price": F.abs(record["price"] - trade["price"]) <= tolerances.price,
    }
    return {name: ~holds(is_match) for name, is_match in field_matches.items()}


def match_status(
    trade: Column, record: Column, tolerances: Tolerances = Tolerances()
) -> Column:
    """Return the reconciliation status of two structs, either of which may be null. Null fields never match."""
    return (
        F.when(trade.isNull(), MISSING_IN_TRADES)
        .when(record.isNull(), MISSING_IN_CLEARING)
        .when(reduce(or_, _field_mismatches(trade, record, tolerances).values()), BREAK)
        .otherwise(MATCHED)
    )


def _get_latest_records(clearing: DataFrame) -> DataFrame:
    keyed_records = clearing.filter(F.col("trade_id").isNotNull())
    return keyed_records.groupBy("trade_id").agg(
        F.max(clearing_record_struct()).alias("record")
    )


def reconcile(
    trades: DataFrame, clearing: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Return one row per trade and per orphan clearing record, with its status and field differences.

    Records with a null trade id bypass the join to avoid skew, since they would all shuffle to one task.
    """
    pairs = pack_struct(trades, "trade_id", "trade", *COMPARED_FIELDS).join(
        _get_latest_records(clearing), "trade_id", "full"
    )
    null_key_records = (
        clearing.filter(F.col("trade_id").isNull())
        .select(clearing_record_struct().alias("record"))
        .distinct()
    )
    trade, record = F.col("trade"), F.col("record")
    is_paired = trade.isNotNull() & record.isNotNull()
    mismatches = {
        name: is_paired & is_mismatch
        for name, is_mismatch in _field_mismatches(trade, record, tolerances).items()
    }
    return pairs.unionByName(null_key_records, allowMissingColumns=True).select(
        "trade_id",
        "record.record_id",
        match_status(trade, record, tolerances).alias("status"),
        matching_labels(mismatches).alias("differing_fields"),
        (record["quantity"] - trade["quantity"]).alias("quantity_diff"),
        (record["price"] - trade["price"]).alias("price_diff"),
    )


def with_match_status(
    trades: DataFrame, clearing: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Add the reconciliation ``status`` to each trade."""
    status = match_status(F.struct(*COMPARED_FIELDS), F.col("record"), tolerances)
    return trades.join(_get_latest_records(clearing), "trade_id", "left").select(
        *trades.columns, status.alias("status")
    )


def summarize_by_desk(reconciled: DataFrame, *extra_measures: Column) -> DataFrame:
    """Aggregate trading activity, counts by ``status`` and open notional per date and desk."""
    status = F.col("status")
    return reconciled.groupBy(utc_date("executed_at").alias("trade_date"), "desk").agg(
        *count_and_notional(),
        mean_price(F.sum("price"), F.count("*")),
        F.count_if(status == MATCHED).alias("matched_count"),
        F.count_if(status == BREAK).alias("break_count"),
        F.count_if(status == MISSING_IN_CLEARING).alias("missing_count"),
        F.sum(F.when(status != MATCHED, F.col("notional")).otherwise(0)).alias(
            "open_notional"
        ),
        *extra_measures,
    )


def age_open_items(reconciled: DataFrame, report_date: date) -> DataFrame:
    """Summarize unmatched trades per desk, status and age bucket, with the maximum age and the largest trade."""
    age_days = F.datediff(F.lit(report_date), utc_date("executed_at"))
    bucket = F.coalesce(
        *(F.when(age_days <= max_days, name) for name, max_days in AGE_BUCKETS.items()),
        F.lit("31+"),
    )
    return (
        reconciled.filter(F.col("status") != MATCHED)
        .groupBy("desk", "status", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("open_count"),
            F.sum("notional").alias("open_notional"),
            F.max(age_days).alias("oldest_days"),
            F.min_by("trade_id", F.struct(-F.col("notional"), "trade_id")).alias(
                "largest_trade_id"
            ),
        )
    )


def summarize_corrections(
    trades: DataFrame, clearing: DataFrame, tolerances: Tolerances = Tolerances()
) -> DataFrame:
    """Summarize clearing corrections per month and desk by comparing each trade with its first and last record.

    ``fixed_count`` counts trades that went from break to matched, and ``spoiled_count`` the reverse.
    ``slowest_fix_seconds`` is the longest time between the first and last record of a fixed trade.
    """
    record = F.struct("record_id", *COMPARED_FIELDS, "received_at")
    first_and_last = clearing.groupBy("trade_id").agg(
        F.min(record).alias("first"), F.max(record).alias("last")
    )
    was_break, is_break = (
        match_status(F.struct(*COMPARED_FIELDS), F.col(record_col), tolerances) == BREAK
        for record_col in ("first", "last")
    )
    is_fixed = was_break & ~is_break
    delay_micros = micros_between("first.received_at", "last.received_at")
    return (
        trades.join(first_and_last, "trade_id")
        .groupBy(utc_month("executed_at").alias("trade_month"), "desk")
        .agg(
            F.count("*").alias("cleared_count"),
            F.count_if(F.col("first.record_id") != F.col("last.record_id")).alias(
                "corrected_count"
            ),
            F.count_if(is_fixed).alias("fixed_count"),
            F.count_if(is_break & ~was_break).alias("spoiled_count"),
            F.count_if(is_break).alias("break_count"),
            (F.max(F.when(is_fixed, delay_micros)) / MICROS_PER_SECOND).alias(
                "slowest_fix_seconds"
            ),
        )
    )
