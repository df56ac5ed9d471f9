"""Forecast daily trade counts per desk.

This is a top-down forecast. Firm-wide volume is modelled as day-of-week seasonality times an exponential trend,
both estimated with medians for robustness to holidays and spikes. It is then allocated to desks by their share
of each weekday. Every estimate uses the full history with exponentially decaying weights.
"""

from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import utc_date

# Half-life multiplier for the growth estimate, since growth changes more slowly than the level.
_GROWTH_MEMORY = 4
# Prior strength, in firm-wide trades, for shrinking a desk's weekday share towards its overall share.
_PRIOR_TRADES = 2_000


def daily_counts(trades: DataFrame) -> DataFrame:
    """Return ``trade_count`` per desk and UTC ``trade_date``."""
    return trades.groupBy("desk", utc_date("executed_at").alias("trade_date")).agg(
        F.count("*").alias("trade_count")
    )


def forecast_desk_volume(
    counts: DataFrame, start_date: date, days: int = 14, half_life_days: float = 21
) -> DataFrame:
    """Return ``forecast_count`` for ``days`` dates from ``start_date``, for every desk that traded before it.

    The weight of a historical observation halves every ``half_life_days`` days.
    """
    offset = F.datediff("trade_date", F.lit(start_date))
    history = counts.filter(offset < 0).withColumn("offset", offset)
    firm_counts = dict(history.groupBy("offset").sum("trade_count").collect())
    # Decay from the latest day with a trade, so that a long inactive period cannot drive all weights to zero.
    latest = max(firm_counts, default=0)
    weighted_counts = {
        day: count * 2 ** ((day - latest) / half_life_days)
        for day, count in sorted(firm_counts.items())
    }

    def sum_weighted_trades(condition):
        weighted = F.col("trade_count") * F.pow(
            2.0, (F.col("offset") - latest) / half_life_days
        )
        # Decimal sums are independent of row order, which makes reruns exactly reproducible.
        return F.sum(
            F.when(condition, weighted).otherwise(0).cast("decimal(28,12)")
        ).cast("double")

    overall_share = sum_weighted_trades(F.lit(True)) / max(
        sum(weighted_counts.values()), 1
    )
    weekday_shares = [
        (
            sum_weighted_trades(F.pmod("offset", 7) == weekday)
            + overall_share * _PRIOR_TRADES
        )
        / (
            sum(count for day, count in weighted_counts.items() if day % 7 == weekday)
            + _PRIOR_TRADES
        )
        for weekday in range(7)
    ]
    firm_forecast = F.lit(forecast_firm_volume(firm_counts, days, half_life_days))
    desk_shares = history.groupBy("desk").agg(F.array(*weekday_shares).alias("shares"))
    return desk_shares.select(
        "*", F.posexplode(firm_forecast).alias("ahead", "firm_count")
    ).select(
        "desk",
        F.date_add(F.lit(start_date), "ahead").alias("forecast_date"),
        (F.col("firm_count") * F.get("shares", F.col("ahead") % 7)).alias(
            "forecast_count"
        ),
    )


def forecast_firm_volume(
    counts: Mapping[int, int], days: int, half_life_days: float
) -> list[float]:
    """Forecast firm-wide counts for day offsets 0, 1, ... from those at -1, -2, ... Missing days count as zero."""
    paired_days = [day for day in counts if day - 7 in counts]
    weekly_ratios = [counts[day] / counts[day - 7] for day in paired_days]
    growth = (
        np.log(
            _decay_weighted_median(
                weekly_ratios, paired_days, _GROWTH_MEMORY * half_life_days
            )
        )
        / 7
        if paired_days
        else 0.0
    )
    offsets = np.arange(min([*counts, -7]), 0)
    detrended = np.array(
        [
            np.log(counts[day]) - growth * day if day in counts else -np.inf
            for day in offsets
        ]
    )
    weekday_masks = [offsets % 7 == weekday for weekday in range(7)]
    levels = [
        _decay_weighted_median(detrended[mask], offsets[mask], half_life_days)
        for mask in weekday_masks
    ]
    return [float(np.exp(levels[day % 7] + growth * day)) for day in range(days)]


def _decay_weighted_median(
    values: Sequence[float], days: Sequence[int], half_life_days: float
) -> float:
    weights = np.exp2((np.array(days) - max(days)) / half_life_days)
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
