"""Per-language text likelihoods from a naive Bayes model on hashed byte trigrams, trained on labelled documents."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradelake.llm.arrays import GOLDEN_GAMMA, Ragged, slice_batches, mix64
from tradelake.llm.frames import stored, text_or_empty

FEATURE_BITS = 16
# Together with FEATURE_BITS, this caps the collected and broadcast model at 64 MB of weights.
MAX_LANGUAGES = 256
SMOOTHING = 0.1

# Translation table that preserves ASCII letters and non-ASCII bytes and maps all other bytes to 0 (a separator).
_LETTERS = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0 for byte in range(256)
)
_SCORES_SCHEMA = "n_trigrams long, familiarity double, log_likelihoods array<double>"
_COUNTS_SCHEMA = "lang string, feature long, count long, least long, greatest long"
_FEATURE_HASHES = mix64(np.arange(1 << FEATURE_BITS)).view(np.int64)


class TextModel(NamedTuple):
    """Per-language log probabilities of trigram features, with a mask of the features seen in training.

    ``sole_holders`` maps each feature unique to one training text to that text's signature, and all others to 0.
    Texts that share no label with another text are not recorded there, as they are their language's only example.
    """

    languages: list[str]
    log_probabilities: np.ndarray
    seen: np.ndarray
    sole_holders: np.ndarray


def train_text_model(
    documents: DataFrame, rows_per_language: int = 20_000, seed: int = 0
) -> TextModel:
    """Train on full-text trigram counts from a hash-based sample of about ``rows_per_language`` rows per ``lang``.

    Rows with no label or no letters are ignored. If no usable rows remain, the model has no languages.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select("lang", _valid_text())
    sizes = dict(labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    size_map = F.map_from_arrays(
        F.lit(list(sizes)).cast("array<string>"),
        F.lit(list(sizes.values())).cast("array<long>"),
    )
    sample = labelled.filter(
        F.pmod(F.xxhash64(F.lit(seed), "text"), size_map[F.col("lang")])
        < rows_per_language
    )
    partial_counts = sample.mapInArrow(_count_features, _COUNTS_SCHEMA)
    signature_aggs = F.min("least").alias("least"), F.max("greatest").alias("greatest")
    totals = stored(
        partial_counts.groupBy("lang", "feature").agg(
            F.sum("count").alias("count"), *signature_aggs
        )
    )
    counts_agg = F.collect_list(F.struct("feature", "count")).alias("found")
    language_stats = (
        totals.groupBy("lang")
        .agg(counts_agg, *signature_aggs)
        .toArrow()
        .sort_by("lang")
    )
    singleton_features = (
        totals.groupBy("feature")
        .agg(*signature_aggs)
        .filter("least = greatest")
        .toArrow()
    )

    counts = np.zeros((len(language_stats), 1 << FEATURE_BITS))
    for row, entries in zip(counts, language_stats["found"]):
        row[entries.values.field("feature").to_numpy()] = entries.values.field(
            "count"
        ).to_numpy()
    smoothed = counts + SMOOTHING
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True)).astype(
        np.float32
    )
    singleton_signatures = np.zeros(1 << FEATURE_BITS, np.int64)
    singleton_signatures[singleton_features["feature"].to_numpy()] = singleton_features[
        "least"
    ].to_numpy()
    has_multiple_texts = (
        language_stats["least"].to_numpy() != language_stats["greatest"].to_numpy()
    )
    singleton_signatures[~counts.any(axis=0, where=has_multiple_texts[:, None])] = 0
    return TextModel(
        language_stats["lang"].to_pylist(),
        log_probabilities,
        counts.any(axis=0),
        singleton_signatures,
    )


def score_texts(df: DataFrame, model: TextModel) -> DataFrame:
    """Replace ``text`` with ``n_trigrams``, ``familiarity`` and ``log_likelihoods``.

    Familiarity is the fraction of trigrams seen in any other training text (leave-one-out), so it does not depend on
    whether the text was in the training set. Texts with identical trigrams count as one, so duplicates do not inflate
    the score. The exception is a language's only training text, whose own trigrams count as seen.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (model.log_probabilities, model.seen, model.sole_holders)
    )

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_probabilities, seen, singleton_signatures = broadcast_model.value
        for batch, _ in slice_batches(batches):
            features, bounds = _extract_features(batch["text"])
            totals = np.array(
                [
                    Ragged(weights.take(features), bounds).sums()
                    for weights in log_probabilities
                ],
                float,
            )
            likelihoods = Ragged.sized(
                totals.T.ravel(), np.full(len(batch), len(totals))
            ).to_lists()
            is_known = seen.take(features) & (
                singleton_signatures.take(features)
                != _text_signatures(features, bounds)
            )
            familiarity = Ragged(is_known, bounds).sums() / np.maximum(
                np.diff(bounds), 1
            )
            scores = {
                "n_trigrams": np.diff(bounds),
                "familiarity": familiarity,
                "log_likelihoods": likelihoods,
            }
            yield pa.record_batch(
                {
                    **{
                        name: batch[name]
                        for name in batch.column_names
                        if name != "text"
                    },
                    **scores,
                }
            )

    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(_SCORES_SCHEMA)])
    return df.withColumn("text", _valid_text()).mapInArrow(score_batches, schema)


def _valid_text():
    return F.make_valid_utf8(text_or_empty()).alias("text")


def _extract_features(column: pa.Array) -> Ragged:
    """Return one hashed trigram feature centred on each letter byte."""
    texts = Ragged.of_bytes(pc.utf8_lower(column))
    letters = np.frombuffer(texts.values.tobytes().translate(_LETTERS), np.uint8)
    padded = np.insert(letters, texts.bounds, 0).astype(np.uint32)
    hashed = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        GOLDEN_GAMMA >> 32
    ) >> (32 - FEATURE_BITS)
    centres = np.flatnonzero(padded[1:-1] != 0)
    bounds = np.searchsorted(centres, texts.bounds + np.arange(len(texts.bounds)))
    return Ragged(hashed.take(centres).astype(np.intp), bounds)


def _text_signatures(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a non-zero hash of each text's features, repeated once per feature."""
    return np.repeat(
        Ragged(_FEATURE_HASHES.take(features), bounds).sums() | 1, np.diff(bounds)
    )


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the count and the minimum and maximum text signature for each language and feature."""
    limits = np.iinfo(np.int64)
    stats = defaultdict(
        lambda: [
            np.full(1 << FEATURE_BITS, initial)
            for initial in (0, limits.max, limits.min)
        ]
    )
    for batch, _ in slice_batches(batches):
        for language in batch["lang"].unique():
            features, bounds = _extract_features(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            counts, min_sigs, max_sigs = stats[language.as_py()]
            counts += np.bincount(features, minlength=1 << FEATURE_BITS)
            signatures = _text_signatures(features, bounds)
            np.minimum.at(min_sigs, features, signatures)
            np.maximum.at(max_sigs, features, signatures)
    for language, (counts, min_sigs, max_sigs) in stats.items():
        features = np.flatnonzero(counts)
        columns = {
            "count": counts[features],
            "least": min_sigs[features],
            "greatest": max_sigs[features],
        }
        yield pa.record_batch(
            {"lang": pa.repeat(language, len(features)), "feature": features, **columns}
        )
