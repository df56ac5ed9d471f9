"""Score trades as outliers relative to their desk's trading history.

Uses the histogram-based outlier score (HBOS; Goldstein and Dengel, 2012). Each feature of a trade is binned, and
its surprisal is the log ratio of the desk's largest bin count to that bin's count. The score is the sum of the
surprisals, so a reviewer can see exactly how much each feature contributed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date, utc_hour
from tradelake.operators.instruments import with_current_instrument
from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import exact_quantiles, with_running_aggregates, total
from tradelake.operators.quality import is_valid
from tradelake.sources.scratch import materialize

FEATURES = ("size", "price", "hour", "instrument")
# Prices within this log deviation of the reference price fall in the first bin. The upper bound doubles with each bin.
_TYPICAL_PRICE_DEVIATION = 0.02
# A symbol's price level is the rolling median of its daily medians, over this many of its trading days on each side.
_PRICE_LEVEL_DAYS = 3


def _feature_bins() -> dict[str, Column]:
    log_deviations = (
        F.abs(F.log("price") - F.log(reference_col))
        for reference_col in ("day_price", "price_level")
    )
    scaled_deviation = F.greatest(*log_deviations) / _TYPICAL_PRICE_DEVIATION
    return {
        "size": F.floor(F.log2(F.col("quantity") * F.col("price"))),
        "price": F.ceil(F.log2(F.greatest(scaled_deviation, F.lit(1.0)))),
        "hour": utc_hour("executed_at").cast("long"),
        "instrument": F.xxhash64(
            F.to_json(F.struct("instrument_known", "asset_class", "sector"))
        ),
    }


def score_trades(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return valid trades with per-feature surprisal, ``score``, ``main_reason`` and per-desk ``review_rank``."""
    join_keys = ["symbol", "trade_date"]
    valid = trades.filter(is_valid()).withColumn("trade_date", utc_date("executed_at"))
    output_cols = ["trade_id", "desk", "symbol", "executed_at", "quantity", "price"]
    enriched = with_current_instrument(
        join_lookup(valid, _compute_reference_prices(valid), join_keys), instruments
    )
    bins = F.struct(
        *(value.alias(feature) for feature, value in _feature_bins().items())
    )
    scored = binned = materialize(enriched.select(*output_cols, bins.alias("bins")))

    histograms = materialize(_compute_surprisal(binned))
    for feature in FEATURES:
        surprisal = F.col("surprise").alias(f"{feature}_surprise")
        histogram = histograms.filter(F.col("aspect") == feature).select(
            "desk", "bin", surprisal
        )
        scored = join_lookup(
            scored.withColumn("bin", F.col("bins")[feature]), histogram, ["desk", "bin"]
        )

    surprisals = {feature: F.col(f"{feature}_surprise") for feature in FEATURES}
    reasons = [
        F.struct(value.alias("surprise"), F.lit(name).alias("aspect"))
        for name, value in surprisals.items()
    ]
    score_cols = {
        "score": sum(surprisals.values()),
        "main_reason": F.greatest(*reasons)["aspect"],
    }
    trade_scores = materialize(scored.withColumns(score_cols).drop("bins", "bin"))
    with_sort_key = trade_scores.withColumn("calm", -F.col("score"))
    ranked = with_running_aggregates(
        with_sort_key, ["desk"], ["calm", "trade_id"], before={"ahead": total(F.lit(1))}
    )
    return ranked.select(
        *trade_scores.columns, (F.col("ahead") + 1).alias("review_rank")
    )


def _compute_reference_prices(trades: DataFrame) -> DataFrame:
    """Return the rolling median ``price_level`` and daily median ``day_price`` per symbol and day.

    ``day_price`` is null when there are too few trades for the median to be robust to one bad price. If a day has
    a single trade, its price is the median, so it can only be detected as an outlier against neighbouring days.
    """
    medians = exact_quantiles(
        trades, ["symbol", "trade_date"], "price", {"median": Fraction(1, 2)}
    )
    window = (
        Window.partitionBy("symbol")
        .orderBy("trade_date")
        .rowsBetween(-_PRICE_LEVEL_DAYS, _PRICE_LEVEL_DAYS)
    )
    windowed_medians = medians.withColumn(
        "nearby", F.sort_array(F.collect_list("median").over(window))
    )
    return windowed_medians.select(
        "symbol",
        "trade_date",
        F.when(F.col("group_size") >= 3, F.col("median")).alias("day_price"),
        F.get("nearby", F.shiftright(F.size("nearby") - 1, 1)).alias("price_level"),
    )


def _compute_surprisal(binned: DataFrame) -> DataFrame:
    unpivoted = binned.select("desk", "bins.*").unpivot(
        "desk", list(FEATURES), "aspect", "bin"
    )
    counts = unpivoted.groupBy("desk", "aspect", "bin").count()
    max_counts = counts.groupBy("desk", "aspect").agg(F.max("count").alias("commonest"))
    return join_lookup(counts, max_counts, ["desk", "aspect"]).withColumn(
        "surprise", F.log(F.expr("commonest / count"))
    )
