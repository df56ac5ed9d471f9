"""Segments of symbols that trade at similar hours."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import utc_hour
from tradelake.session import run_concurrently
from tradelake.sources.scratch import materialize

HOURS = range(24)
# Seeding samples each partition, so their number follows the profiles alone and not the cluster.
_PROFILES_PER_PARTITION = 20_000


def hourly_profiles(trades: DataFrame, min_trades: int = 20) -> DataFrame:
    """Per symbol with enough trades: its ``trade_count``, ``peak_hour`` and ``profile`` of 24 hourly shares."""
    hours = trades.groupBy("symbol", utc_hour("executed_at").alias("hour")).count()
    symbols = hours.groupBy("symbol").agg(
        F.sum("count").alias("trade_count"),
        F.min_by("hour", F.struct(-F.col("count"), "hour")).alias("peak_hour"),
        F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias("by_hour"),
    )
    profile = F.transform(
        F.lit(list(HOURS)),
        lambda hour: F.zeroifnull(F.col("by_hour")[hour]) / F.col("trade_count"),
    )
    return (
        symbols.filter(F.col("trade_count") >= min_trades)
        .withColumn("profile", profile)
        .drop("by_hour")
    )


def segment_symbols(
    profiles: DataFrame, segments: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Replace each ``profile`` by its ``segment`` and its ``distance`` from the segment's mean profile.

    k-means is run from several seeds and the tightest result kept.
    """
    stored = materialize(profiles)
    symbols, distinct_profiles = stored.agg(
        F.count("*"), F.count_distinct("profile")
    ).first()
    k = min(segments, distinct_profiles)
    if k < 2:
        return stored.drop("profile").withColumns(
            {"segment": F.lit(0), "distance": F.lit(0.0)}
        )

    laid_out = stored.repartition(
        symbols // _PROFILES_PER_PARTITION + 1, "symbol"
    ).sortWithinPartitions("symbol")
    points = laid_out.withColumn("features", array_to_vector(F.col("profile")))
    searches = [
        KMeans(k=k, initSteps=k, seed=seed + n, predictionCol="segment")
        for n in range(restarts)
    ]
    fits = run_concurrently(
        profiles.sparkSession, *(partial(search.fit, points) for search in searches)
    )
    best = min(fits, key=lambda fit: round(fit.summary.trainingCost, 6))
    assigned = materialize(best.transform(points).drop("features"))

    # Decimal sums do not depend on the order of the rows. There is one mean per segment to broadcast.
    mean = F.array(
        *(
            F.avg(F.col("profile")[hour].cast("decimal(18,17)")).cast("double")
            for hour in HOURS
        )
    )
    means = assigned.groupBy("segment").agg(mean.alias("mean"))
    squares = F.zip_with("profile", "mean", lambda share, usual: (share - usual) ** 2)
    distance = F.sqrt(
        F.aggregate(squares, F.lit(0.0), lambda so_far, square: so_far + square)
    )
    return assigned.join(F.broadcast(means), "segment").select(
        *stored.drop("profile").columns, "segment", distance.alias("distance")
    )
