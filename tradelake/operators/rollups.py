"""The gold rollup and the reports built on it.

Gold stores ``sum_price`` alongside ``avg_price``, so coarser averages are exact rather than averages of averages.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.times import (
    cut_to_hour,
    add_duration,
    utc_date,
    utc_month,
    within_dates,
)
from tradelake.operators.joins import join_lookup
from tradelake.operators.merge import MORNING_LOAD_OFFSET
from tradelake.operators.ordering import number_rows, with_running_aggregates, total
from tradelake.operators.versions import VERSION_ORDER
from tradelake.sources.scratch import materialize

DIMENSION_COLUMNS = ("symbol", "desk", "side")


def count_and_notional() -> list[Column]:
    """Return the ``trade_count`` and ``total_notional`` aggregate expressions over trades."""
    return [
        F.count("*").alias("trade_count"),
        F.sum("notional").alias("total_notional"),
    ]


def mean_price(sum_price: Column, trade_count: Column) -> Column:
    """Compute the unweighted mean price from an exact sum, so the result is independent of row order."""
    return (sum_price.cast("double") / trade_count).alias("avg_price")


def daily_rollup(trades: DataFrame, by: Sequence[str] = DIMENSION_COLUMNS) -> DataFrame:
    """Build the gold rollup: count, quantity, notional and mean price per UTC date and ``by`` columns."""
    return _rollup(trades, utc_date("executed_at").alias("trade_date"), by)


def monthly_rollup(
    trades: DataFrame, by: Sequence[str] = DIMENSION_COLUMNS
) -> DataFrame:
    """Compute the gold measures per ``trade_month`` and ``by`` columns."""
    return _rollup(trades, utc_month("executed_at").alias("trade_month"), by)


def _rollup(trades: DataFrame, period: Column, by: Sequence[str]) -> DataFrame:
    return trades.groupBy(period, *by).agg(
        F.count("*").alias("trade_count"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("notional").alias("total_notional"),
        F.sum("price").alias("sum_price"),
        mean_price(F.sum("price"), F.count("*")),
    )


def summarize_day(trades: DataFrame, day: date) -> DataFrame:
    """Return one day's rollup, with ``sort_order`` numbering the rows by descending notional."""
    rollup = daily_rollup(trades.filter(within_dates("executed_at", day, day))).drop(
        "trade_date", "sum_price"
    )
    return number_rows(
        rollup, [F.desc("total_notional"), *DIMENSION_COLUMNS], "sort_order"
    )


def compute_hourly_notional(trades: DataFrame) -> DataFrame:
    """Compute trade count and notional per symbol and UTC hour."""
    return trades.groupBy("symbol", cut_to_hour("executed_at").alias("hour_start")).agg(
        *count_and_notional()
    )


def slice_gold(gold: DataFrame, **filters: Sequence[str | None]) -> DataFrame:
    """Filter to rows where each named column has one of the given values. ``None`` matches null."""
    for name, values in filters.items():
        condition = F.col(name).isin([value for value in values if value is not None])
        gold = gold.filter(
            condition | F.col(name).isNull() if None in values else condition
        )
    return gold


def _gold_measures() -> list[Column]:
    return [
        F.sum("trade_count").alias("trade_count"),
        F.sum("total_notional").alias("total_notional"),
        mean_price(F.sum("sum_price"), F.sum("trade_count")),
    ]


def aggregate_measures(gold: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate gold's trade count, notional and mean price to a coarser grain."""
    return gold.groupBy(*by).agg(*_gold_measures())


def aggregate_with_subtotals(gold: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate the measures for every subset of ``by``. ``rolled_up`` is a bitmask of the dimensions summed over."""
    # Pre-aggregate to minimize the cube's input, since it copies each row once per grouping set.
    sums = [
        F.sum(name).alias(name)
        for name in ("trade_count", "total_notional", "sum_price")
    ]
    cube = gold.groupBy(*by).agg(*sums).cube(*by)
    return cube.agg(
        F.grouping_id().cast("int").alias("rolled_up"), *_gold_measures()
    ).select("rolled_up", *by, "trade_count", "total_notional", "avg_price")


def compute_period_measures(
    gold: DataFrame, by: Sequence[str], trailing_days: int = 7
) -> DataFrame:
    """Compute daily notional with month-to-date, year-to-date, trailing and previous-trading-day measures.

    The windows run over daily totals, so a group has at most one row per calendar day.
    """
    sums = [
        F.sum(name).alias(name)
        for name in ("trade_count", "total_notional", "sum_price")
    ]
    daily_totals = gold.groupBy(*by, "trade_date").agg(*sums)
    date_window = Window.partitionBy(*by).orderBy(F.unix_date("trade_date"))
    ytd_window = Window.partitionBy(*by, F.year("trade_date")).orderBy("trade_date")
    mtd_window = Window.partitionBy(*by, F.trunc("trade_date", "month")).orderBy(
        "trade_date"
    )
    notional = F.sum("total_notional")
    return daily_totals.repartition(*by).select(
        *by,
        "trade_date",
        "trade_count",
        "total_notional",
        notional.over(mtd_window).alias("mtd_notional"),
        notional.over(ytd_window).alias("ytd_notional"),
        notional.over(date_window.rangeBetween(1 - trailing_days, 0)).alias(
            "trailing_notional"
        ),
        mean_price(
            F.sum("sum_price").over(ytd_window), F.sum("trade_count").over(ytd_window)
        ).alias("ytd_avg_price"),
        F.lag("trade_date").over(date_window).alias("previous_date"),
        (F.col("total_notional") - F.lag("total_notional").over(date_window)).alias(
            "notional_change"
        ),
    )


def rank_top_symbols(trades: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top symbols by notional per desk and month, with their share and prior-month rank (even outside the top N)."""
    group_keys = ["trade_month", "desk"]
    monthly_totals = materialize(
        monthly_rollup(trades, ["desk", "symbol"]).select(
            *group_keys, "symbol", "trade_count", "total_notional"
        )
    )
    ranked = with_running_aggregates(
        monthly_totals.withColumn("_shortfall", -F.col("total_notional")),
        group_keys,
        ["_shortfall", "symbol"],
        before={"_ahead": total(F.lit(1))},
    ).withColumn("symbol_rank", (F.col("_ahead") + 1).cast("int"))
    previous_ranks = ranked.select(
        F.add_months("trade_month", 1).alias("trade_month"),
        "desk",
        "symbol",
        F.col("symbol_rank").alias("previous_rank"),
    )
    desk_totals = monthly_totals.groupBy(*group_keys).agg(
        F.sum("total_notional").cast("double").alias("_desk_notional")
    )
    top_symbols = join_lookup(
        ranked.filter(F.col("symbol_rank") <= top_n), desk_totals, group_keys
    )
    return join_lookup(top_symbols, previous_ranks, [*group_keys, "symbol"]).select(
        *group_keys,
        "symbol",
        "symbol_rank",
        "trade_count",
        "total_notional",
        F.try_divide("total_notional", "_desk_notional").alias("desk_share"),
        "previous_rank",
    )


def compute_restatements(
    valid_trades: DataFrame, report_delay: timedelta = MORNING_LOAD_OFFSET
) -> DataFrame:
    """Compare first-reported totals (``report_delay`` after the start of the day) with final totals per date and desk.

    Each trade is deduplicated to its latest version per earliest eligible report date, leaving at most one row
    per day. The running latest version is effective from that report until the trade's next row, and counts
    toward the first-reported totals if its execution date falls in that interval.
    """
    first_report_date = F.date_add(
        utc_date(add_duration("ingested_at", -report_delay)), 1
    ).alias("report_date")
    latest_per_report = valid_trades.groupBy("trade_id", first_report_date).agg(
        F.max(F.struct(*VERSION_ORDER)).alias("best")
    )
    report_window = Window.partitionBy("trade_id").orderBy("report_date")
    version_intervals = latest_per_report.select(
        "report_date",
        F.lead("report_date").over(report_window).alias("next_report_date"),
        F.max("best").over(report_window).alias("best"),
    ).select("*", "best.desk", utc_date("best.executed_at").alias("trade_date"))

    is_final = F.col("next_report_date").isNull()
    is_first = F.expr("trade_date >= report_date") & (
        is_final | F.expr("trade_date < next_report_date")
    )
    notional = F.col("best.quantity") * F.col("best.price")
    return (
        version_intervals.filter(is_first | is_final)
        .groupBy("trade_date", "desk")
        .agg(
            F.count_if(is_first).alias("first_count"),
            F.count_if(is_final).alias("final_count"),
            F.sum(F.when(is_first, notional).otherwise(0)).alias("first_notional"),
            F.sum(F.when(is_final, notional).otherwise(0)).alias("final_notional"),
        )
        .withColumn(
            "restated",
            F.expr("first_count <> final_count OR first_notional <> final_notional"),
        )
    )
