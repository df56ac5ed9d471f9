"""Predict the probability of a reconciliation break for each trade."""

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.times import utc_hour
from tradelake.operators.reconciliation import (
    BREAK,
    MISSING_IN_CLEARING,
    with_match_status,
)
from tradelake.sources.scratch import materialize

# Cardinality of each categorical feature. Desks are hashed, so an unseen desk has zero weight, barring collisions.
_CATEGORIES = {"desk": 1024, "size": 12, "is_block": 2, "hours": 3, "is_amended": 2}
_BLOCK_QUANTITY = 1_000
# Round scores to hide floating-point noise from the order in which task gradients are summed.
_DECIMAL_PLACES = 6


def label_trades(trades: DataFrame, clearing: DataFrame) -> DataFrame:
    """Return the trades that have a clearing record, labelled with ``is_break``."""
    cleared = with_match_status(trades, clearing).filter(
        F.col("status") != MISSING_IN_CLEARING
    )
    return cleared.withColumn("is_break", F.col("status") == BREAK).drop("status")


def _categorical_features() -> dict[str, Column]:
    """Return the features available before a trade clears, each encoded as a category index."""
    hour = utc_hour("executed_at")
    magnitude = F.ceil(F.log10(F.greatest("quantity", F.lit(1))))
    features = {
        "desk": F.pmod(F.xxhash64("desk"), _CATEGORIES["desk"]),
        "size": F.least(magnitude, F.lit(_CATEGORIES["size"] - 1)),
        "is_block": F.col("quantity") > _BLOCK_QUANTITY,
        "hours": F.when(hour.between(9, 15), 0).when(hour == 16, 1).otherwise(2),
        "is_amended": F.col("version") > 1,
    }
    return {name: feature.cast("int") for name, feature in features.items()}


@dataclass(frozen=True)
class BreakRisk:
    """A logistic regression on desk, size, time of day and whether the trade was amended."""

    intercept: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, labelled: DataFrame, reg_param: float = 0.01) -> "BreakRisk":
        """Fit the model on trades labelled with ``is_break``.

        Trades with the same features and label are aggregated into one weighted row. This yields the same model
        while scanning the trades once instead of once per iteration.
        """
        features = [
            feature.alias(name) for name, feature in _categorical_features().items()
        ]
        counts = labelled.groupBy(
            *features, F.col("is_break").cast("long").alias("label")
        ).count()
        # A pseudocount of 0.5 per class keeps the odds finite when the training data has only one class or is empty.
        prior = (
            labelled.sparkSession.range(2, numPartitions=1)
            .toDF("label")
            .withColumn("count", F.lit(0.5))
        )
        one_hot = [
            F.array_insert(
                F.array_repeat(F.lit(0.0), size - 1), F.zeroifnull(name) + 1, 1.0
            )
            for name, size in _CATEGORIES.items()
        ]
        training_data = materialize(counts.unionByName(prior, allowMissingColumns=True))
        model = LogisticRegression(
            weightCol="count", regParam=reg_param, family="binomial"
        ).fit(training_data.withColumn("features", array_to_vector(F.concat(*one_hot))))
        coefficients = model.coefficients.toArray().tolist()
        starts = accumulate(_CATEGORIES.values(), initial=0)
        weights = {
            name: coefficients[start : start + size]
            for (name, size), start in zip(_CATEGORIES.items(), starts)
        }
        return cls(model.intercept, weights)

    def score(self, trades: DataFrame) -> DataFrame:
        """Add ``break_probability``, computed as a native column expression."""
        log_odds = F.lit(self.intercept)
        for name, feature in _categorical_features().items():
            log_odds += F.get(
                F.from_json(F.lit(json.dumps(self.weights[name])), "array<double>"),
                feature,
            )
        return trades.withColumn(
            "break_probability", F.round(1 / (1 + F.exp(-log_odds)), _DECIMAL_PLACES)
        )
