"""Type casting and validation of raw trade messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.casts import to_decimal, to_instant, to_truncated_int
from tradelake.functions.columns import evaluate_once
from tradelake.functions.labels import Rules, all_rules_pass, failed_rules
from tradelake.functions.times import utc_date, utc_hour
from tradelake.schemas import PRICE, QUANTITY

# Conditions that a typed message must satisfy, keyed by rejection reason.
TRADE_RULES = {
    "missing_trade_id": "trade_id IS NOT NULL",
    "bad_executed_at": "executed_at IS NOT NULL",
    "bad_quantity": "quantity > 0",
    "bad_price": "price > 0",
    "bad_side": "side IN ('BUY', 'SELL')",
}


def cast_trade_fields(messages: DataFrame) -> DataFrame:
    """Cast numeric and timestamp fields and uppercase ``side``, keeping the originals in the ``raw`` struct."""
    casts = {
        "version": to_truncated_int(F.col("version")),
        "side": F.upper("side"),
        "quantity": to_decimal(F.col("quantity"), QUANTITY),
        "price": to_decimal(F.col("price"), PRICE),
        "executed_at": to_instant(F.col("executed_at")),
    }
    passthrough_cols = [name for name in messages.columns if name not in casts]
    parsed = messages.select(
        *passthrough_cols, F.struct(*casts).alias("raw"), evaluate_once(**casts)
    )
    return parsed.select(*messages.columns, "raw")


def is_valid() -> Column:
    """Return whether a typed message passes every trade rule."""
    return all_rules_pass(TRADE_RULES)


def check_rules(df: DataFrame, rules: Rules) -> DataFrame:
    """Add a ``reasons`` column listing the rules each row fails. A null result counts as a failure."""
    return df.withColumn("reasons", failed_rules(rules))


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and rejected rows with their ``reasons``. Every row is in exactly one output."""
    passes = all_rules_pass(rules)
    return df.filter(passes), check_rules(df.filter(~passes), rules)


def get_valid_trades(messages: DataFrame, rules: Rules = TRADE_RULES) -> DataFrame:
    """Cast raw messages and return those that pass every rule."""
    return cast_trade_fields(messages).filter(all_rules_pass(rules)).drop("raw")


def get_rejected_messages(
    typed_messages: DataFrame, rules: Rules = TRADE_RULES
) -> DataFrame:
    """Return invalid messages with their raw values restored, adding ``reasons`` and the ingestion ``batch_date``."""
    raw_cols = {
        name: F.col("raw")[name] for name in typed_messages.schema["raw"].dataType.names
    }
    if "corrupt_record" not in typed_messages.columns:
        raw_cols["corrupt_record"] = F.lit(None).cast("string")
    _, rejected = split_by_rules(typed_messages, rules)
    return rejected.withColumns(
        {**raw_cols, "batch_date": utc_date("ingested_at")}
    ).drop("raw")


def repair_formatting(messages: DataFrame) -> DataFrame:
    """Fix unambiguous formatting errors: padded or one-letter sides, and thousands separators in quantities."""
    side = F.upper(F.trim("side"))
    return messages.withColumns(
        {
            "side": F.when(side == "B", "BUY")
            .when(side == "S", "SELL")
            .otherwise(side),
            "quantity": F.replace(F.col("quantity"), F.lit(",")),
        }
    )


def booking_rules() -> Rules:
    """Return the business rules for typed trades enriched with instrument reference data."""
    return {
        "known_symbol": "instrument_known",
        "round_lot": "lot_size > 0 AND try_mod(quantity, lot_size) = 0",
        "trading_hours": utc_hour("executed_at").between(9, 16),
        "desk_present": "desk <> ''",
    }


def summarize_rule_failures(
    df: DataFrame, rules: Rules, by: Sequence[str]
) -> DataFrame:
    """Count, per group and rule, the rows checked, the rows failing the rule, and the rows failing only that rule."""
    reason_counts = (
        check_rules(df, rules)
        .groupBy(*by, "reasons")
        .agg(F.count("*").alias("row_count"))
    )
    fails_rule = F.array_contains("reasons", F.col("rule_name"))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    return (
        reason_counts.withColumn("rule_name", F.explode(F.lit(list(rules))))
        .groupBy(*by, "rule_name")
        .agg(
            F.sum("row_count").alias("checked_count"),
            count_rows_where(fails_rule).alias("failed_count"),
            count_rows_where(fails_rule & (F.size("reasons") == 1)).alias(
                "only_failure_count"
            ),
        )
    )
