"""Licence detection using an exact set-similarity join between text blocks and licence notices.

A token is a word bigram. A block matches a notice if the fraction of the notice's tokens that it contains meets the
threshold. Tokens are ordered by ascending corpus frequency, and the join prunes candidates with
prefix, length and positional filters (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
The filters produce no false negatives. Texts are read once and never shuffled.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm.arrays import Ragged, slice_batches, run_bounds, split_words
from tradelake.llm.frames import stored, text_or_empty
from tradelake.llm.license_notices import NOTICES, PHRASES

# All ASCII characters except digits and lower-case letters are word separators.
SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

LabelledTexts = Sequence[tuple[str, str]]

_SCAN_SCHEMA = """doc_id long, n_words long, phrases array<struct<word: long, label: string>>,
    blocks array<struct<word: long, tokens: array<int>>>"""
_PREFIXES_SCHEMA = "token int, notice_place int, notice_no int, label string, notice array<int>, needed int"


def scan_licenses(
    documents: DataFrame,
    notices: LabelledTexts = NOTICES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Find licence phrases and notices in documents with ``doc_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, the sorted distinct ``labels`` of all matches, and the matches in text order:

    - ``phrases``: ``word`` (0-based start offset) and ``label`` for every exact match of a phrase's word sequence;
    - ``notices``: ``word`` (block start offset), ``label``, ``notice_no`` and ``containment`` for every block and
      notice pair at or above the threshold.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lower-cased, so line breaks and
    comment markers inside a notice are ignored. Blocks are twice the length of the longest notice and overlap by half,
    so any notice-length passage fits within one block, regardless of text length.

    Null and empty texts have no words and no matches. Each row is scanned independently, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    reader = _Reader(notices, phrases)
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    parsed = stored(
        texts.mapInArrow(reader.read, _SCAN_SCHEMA).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    matches = _containment_join(
        parsed.select("row_no", F.inline("blocks")), reader, threshold
    )
    match_struct = F.struct("word", "label", "notice_no", "containment")
    matches_by_row = matches.groupBy("row_no").agg(
        F.sort_array(F.collect_list(match_struct)).alias("notices")
    )
    scanned = parsed.join(matches_by_row, "row_no", "left").withColumn(
        "notices", F.coalesce("notices", F.array())
    )
    labels = distinct_labels(F.concat("phrases.label", "notices.label"))
    return scanned.select(
        "doc_id", "n_words", labels.alias("labels"), "phrases", "notices"
    )


def distinct_labels(labels: Column) -> Column:
    """Deduplicate and sort an array of labels."""
    return F.sort_array(F.array_distinct(labels))


def _containment_join(
    blocks: DataFrame, reader: "_Reader", threshold: float
) -> DataFrame:
    """Join blocks to notices where containment is at least ``threshold``.

    Only notice tokens can contribute to an overlap, so the notices bound the size of the collected and broadcast data.
    """
    frequency = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    rank = np.argsort(
        np.argsort(
            [frequency.get(token, 0) for token in range(len(reader.pairs))],
            kind="stable",
        )
    )
    prefixes = []
    for notice_no, (label, tokens) in enumerate(reader.notices):
        notice = sorted(rank[tokens].tolist())
        min_overlap = math.ceil(
            Fraction(threshold).limit_denominator(10_000) * len(notice)
        )
        fields = {
            "notice_no": notice_no,
            "label": label,
            "notice": notice,
            "needed": min_overlap,
        }
        prefixes += [
            {"token": notice[i], "notice_place": i, **fields}
            for i in range(len(notice) - min_overlap + 1)
        ]
    index = blocks.sparkSession.createDataFrame(
        pa.Table.from_pylist(prefixes), _PREFIXES_SCHEMA
    )
    min_tokens = min(prefix["needed"] for prefix in prefixes)

    ranks, size, min_overlap = (
        F.lit(rank.astype(np.int32)),
        F.size("block"),
        F.col("needed"),
    )
    sorted_ranks = F.sort_array(F.transform("tokens", lambda token: ranks[token]))
    prefix = F.posexplode(F.slice("block", 1, size - min_tokens + 1)).alias(
        "block_place", "token"
    )
    probes = blocks.filter(F.size("tokens") >= min_tokens).select(
        "row_no", "word", evaluate_once(block=sorted_ranks)
    )
    length_filter = size >= min_overlap
    positional_filter = (
        F.least(size - F.col("block_place"), F.size("notice") - F.col("notice_place"))
        >= min_overlap
    )
    candidates = (
        probes.select("*", prefix)
        .join(F.broadcast(index), "token")
        .filter(length_filter & positional_filter)
    )
    # A pair can join on several tokens; deduplicate by keeping the row for its rarest shared token.
    return (
        candidates.select(
            "*", evaluate_once(shared=F.array_intersect("notice", "block"))
        )
        .filter(
            (F.size("shared") >= min_overlap)
            & (F.array_min("shared") == F.col("token"))
        )
        .withColumn("containment", F.size("shared") / F.size("notice"))
    )


class _Reader:
    """Extracts the word count, phrase matches and per-block notice tokens from each text."""

    def __init__(self, notices: LabelledTexts, phrases: LabelledTexts):
        word_pattern = re.compile(b"[^" + re.escape(SEPARATORS) + b"]+")
        word_to_id: dict[bytes, int] = {}

        def encode_words(text: str) -> list[int]:
            return [
                word_to_id.setdefault(word, len(word_to_id))
                for word in word_pattern.findall(text.encode().lower())
            ]

        self.phrases = [(label, encode_words(text)) for label, text in phrases]
        encoded = [(label, encode_words(text)) for label, text in notices]
        if min((len(words) for _, words in encoded), default=0) < 2 or not all(
            words for _, words in self.phrases
        ):
            raise ValueError(
                "there must be notices, each of two words or more, and every phrase needs a word"
            )
        self.vocabulary = pa.array(list(word_to_id), pa.binary())
        self.stride = max(len(words) for _, words in encoded)
        bigrams = [
            np.unique([first << 32 | second for first, second in pairwise(words)])
            for _, words in encoded
        ]
        self.pairs = np.unique(np.concatenate(bigrams))
        self.notices = [
            (label, np.searchsorted(self.pairs, codes))
            for (label, _), codes in zip(encoded, bigrams)
        ]

    def read(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            words, bounds = split_words(texts, SEPARATORS)
            word_ids = (
                pc.index_in(words.to_binary(), self.vocabulary).fill_null(-1).to_numpy()
            )
            encoded = Ragged(word_ids.astype(np.int64), bounds)
            columns = {
                "phrases": self._phrases(encoded),
                "blocks": self._blocks(encoded),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": encoded.sizes, **columns}
            )

    def _phrases(self, words: Ragged) -> pa.Array:
        matches = [[] for _ in words.sizes]
        for label, phrase in self.phrases:
            starts = np.flatnonzero(words.values == phrase[0])
            for offset, word_id in enumerate(phrase):
                starts = starts[
                    words.values.take(starts + offset, mode="clip") == word_id
                ]
            for start, row in zip(
                starts, np.searchsorted(words.bounds, starts, "right") - 1
            ):
                if start + len(phrase) <= words.bounds[row + 1]:
                    matches[row].append((start - words.bounds[row], label))
        return pa.array(
            map(sorted, matches),
            pa.list_(pa.struct({"word": pa.int64(), "label": pa.string()})),
        )

    def _blocks(self, words: Ragged) -> pa.Array:
        bigrams = words.values[:-1] << 32 | words.values[1:]
        starts = np.flatnonzero(bigrams >= 0)
        tokens = np.searchsorted(self.pairs, bigrams[starts])
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        is_valid = (self.pairs.take(tokens, mode="clip") == bigrams[starts]) & (
            starts + 1 < words.bounds[rows + 1]
        )
        starts = starts[is_valid]
        tokens = tokens[is_valid]
        text_starts = words.bounds[rows[is_valid]]
        aligned_starts = starts - (starts - text_starts) % self.stride
        offsets = np.concatenate(
            [np.maximum(aligned_starts - self.stride, text_starts), aligned_starts]
        )
        block_starts, tokens = np.divmod(
            np.unique(offsets * len(self.pairs) + np.tile(tokens, 2)), len(self.pairs)
        )
        blocks = Ragged(tokens.astype(np.int32), run_bounds(block_starts))
        block_starts = block_starts[blocks.bounds[:-1]]
        starts_by_text = Ragged(
            block_starts, np.searchsorted(block_starts, words.bounds)
        )
        fields = [block_starts - words.bounds[starts_by_text.owners], blocks.to_lists()]
        return Ragged(
            pa.StructArray.from_arrays(fields, ["word", "tokens"]),
            starts_by_text.bounds,
        ).to_lists()
