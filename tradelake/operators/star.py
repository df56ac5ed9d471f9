"""The reporting star schema: gold as the fact table, with symbol, desk, side and date dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.joins import join_lookup
from tradelake.operators.rollups import DIMENSION_COLUMNS

# Dimension tables by join key, which has the same column name in the fact table and the dimension.
Dimensions = Mapping[str, DataFrame]


def build_dimensions(fact: DataFrame) -> Dimensions:
    """Build dimensions of distinct symbols, desks and sides (including null), and a calendar spanning the trade dates."""
    date_range = fact.agg(
        F.sequence(F.min("trade_date"), F.max("trade_date")).alias("days")
    )
    calendar = date_range.select(F.explode("days").alias("trade_date")).withColumns(
        {
            "year_no": F.year("trade_date"),
            "quarter_no": F.quarter("trade_date"),
            "month_no": F.month("trade_date"),
            "weekday_no": F.weekday("trade_date") + 1,
        }
    )
    return {
        "trade_date": calendar,
        **{name: fact.select(name).distinct() for name in DIMENSION_COLUMNS},
    }


def find_integrity_violations(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find duplicate dimension keys (``duplicate_key``) and fact keys with no dimension row (``missing_member``)."""

    def build_member_struct(key: str, in_dimension: int):
        member_str = F.col(key).cast("string")
        return F.struct(
            F.lit(key).alias("dimension"),
            member_str.alias("member"),
            F.lit(in_dimension).alias("listed"),
        )

    fact_members = fact.select(
        F.inline(F.array(*(build_member_struct(key, 0) for key in dimensions)))
    )
    dimension_members = (
        df.select(F.inline(F.array(build_member_struct(key, 1))))
        for key, df in dimensions.items()
    )
    by_member = reduce(DataFrame.unionByName, dimension_members, fact_members).groupBy(
        "dimension", "member"
    )
    violation = F.when(F.sum("listed") == 0, "missing_member").when(
        F.sum("listed") > 1, "duplicate_key"
    )
    return by_member.agg(violation.alias("fault")).filter(F.col("fault").isNotNull())


def summarize_calendar_activity(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Summarize activity for every calendar day and side, with zeros where nothing was traded."""
    sides = dimensions["side"].agg(F.collect_list(F.struct("side"))).scalar()
    date_side_grid = (
        dimensions["trade_date"]
        .withColumn("_sides", sides)
        .select("*", F.inline("_sides"))
    )
    measures = {
        "trade_count": F.sum("trade_count"),
        "total_notional": F.sum("total_notional"),
        # Wrap in a struct so that count_distinct counts null as a value.
        "symbol_count": F.count_distinct(F.struct("symbol")),
        "desk_count": F.count_distinct(F.struct("desk")),
    }
    activity = fact.groupBy("trade_date", "side").agg(
        *(value.alias(name) for name, value in measures.items())
    )
    return join_lookup(date_side_grid, activity, ["trade_date", "side"]).select(
        F.col("trade_date").alias("calendar_date"),
        "side",
        "year_no",
        "quarter_no",
        "month_no",
        "weekday_no",
        *(F.zeroifnull(name).alias(name) for name in measures),
    )
