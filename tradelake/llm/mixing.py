"""Weighted source mixing with a low-discrepancy schedule. Uses only built-in Spark functions.

Each source's documents are shuffled, concatenated, repeated until its target is met and split into fixed-size blocks.
The mix is a sequence of slots. Slot i maps to the i-th van der Corput point, which is assigned to a source by
cumulative weight. A source's r-th slot holds its r-th block. Any contiguous range of slots therefore closely matches
the target proportions, whereas random sampling would deviate by the square root of the range's length.

No step collects a whole source, or the list of sources, on a single node.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import (
    document_key,
    with_cumulative_offset,
    stored,
    materialize_with_metric,
    text_or_empty,
)
from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import number_rows

WORD = r"[^\x20\x09-\x0D]+"
# Points are binned into cells of 2 ** _CELL_BITS so they can be matched to sources with an equi-join.
_CELL_BITS = 10
_DOCUMENT_COLUMNS = ["doc_id", "variant", "source"]

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


class Mix(NamedTuple):
    """A source mixing plan.

    ``documents`` has ``doc_id``, ``variant`` (a hash of the text), ``source``, ``size``, ``source_size`` and
    ``target``. ``spans`` defines the mix, with its order given by ``slot`` and ``slot_offset``. Each span selects
    ``words`` words of a document, starting at ``first_word``, for a given ``epoch``. Slot numbers are not contiguous.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return ``documents`` with each document's sampled word count (``taken``) and its ``first_slot``."""
        usage = self.spans.groupBy(*_DOCUMENT_COLUMNS).agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return join_lookup(self.documents, usage, _DOCUMENT_COLUMNS).fillna(
            {"taken": 0}
        )

    def rows(self, documents: DataFrame) -> DataFrame:
        """Return each input row once per epoch in which it is sampled, adding or overwriting ``epoch`` and ``slot``.

        Texts are never truncated: the document that crosses a source's target is included if at least half is sampled.
        """
        by_epoch = self.spans.groupBy(*_DOCUMENT_COLUMNS, "size", "epoch")
        usage = by_epoch.agg(F.sum("words").alias("n"), F.min("slot").alias("slot"))
        keyed_rows = documents.select(
            "doc_id", document_key()[1], "source", F.struct("*").alias("row")
        )
        sampled = join_lookup(
            keyed_rows, usage.filter("2 * n >= size"), _DOCUMENT_COLUMNS, "inner"
        )
        row = (
            F.col("row")
            .withField("epoch", F.col("epoch"))
            .withField("slot", F.col("slot"))
        )
        return sampled.select(row.alias("row")).select("row.*")


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name. Unlisted sources, including null, get the ``default`` weight."""
    lookup = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit([*map(float, weights.values())]),
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(F.try_element_at(lookup, "source"), F.lit(default))
    )


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [F.asc_nulls_last("source")], "number")
        return numbered.withColumn(
            "weight", F.lit(list(weights))[(F.col("number") - 1) % len(weights)]
        ).drop("number")

    return add_weights


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``share`` times the total word count of documents with ``doc_id``, ``text`` and ``source``.

    Targets are proportional to the weights and capped at ``max_epochs`` times a source's size, with any excess
    redistributed to the other sources by weight. Each source meets its target to the nearest word. The plan depends
    only on the rows and the seed, not on row order or partitioning.

    Words are split on ASCII whitespace. Null and empty texts have size 0 and are never sampled; long texts span
    several blocks. Null is a valid source and a valid id. Duplicate rows count as one document with their combined
    size. Other columns are ignored, and empty input produces an empty mix.
    """
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share may not be negative, and max_epochs and block_words must be positive"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD))
    row_sizes = documents.select(
        "doc_id", document_key()[1], "source", word_count.alias("size")
    )
    sizes = stored(
        row_sizes.groupBy(*_DOCUMENT_COLUMNS).agg(F.sum("size").alias("size"))
    )
    sources = stored(
        weighting(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    quota = F.round("target").cast("long")
    targets = _with_targets(sources, share, max_epochs)
    targets = targets.withColumns(
        {"quota": quota, "blocks": F.ceil(quota / block_words)}
    )
    targets_with_offsets = with_cumulative_offset(
        targets, [], F.col("blocks"), F.xxhash64("source"), "first_block"
    )
    targets, block_count = materialize_with_metric(
        targets_with_offsets, F.sum("blocks")
    )

    shuffled = with_cumulative_offset(
        sizes,
        ["source"],
        F.col("size"),
        F.xxhash64(F.lit(seed), *_DOCUMENT_COLUMNS),
        "offset",
    )
    blocks = _split_into_blocks(
        join_lookup(shuffled, targets, ["source"]), max_epochs, block_words
    )
    spans = blocks.join(schedule_blocks(targets, block_count), "block").drop("block")
    return Mix(
        join_lookup(
            sizes, targets.select("source", "source_size", "target"), ["source"]
        ),
        spans,
    )


def schedule_blocks(sources: DataFrame, block_count: int) -> DataFrame:
    """Assign a ``slot`` to each ``block``, where each source has ``blocks`` blocks starting at ``first_block``.

    Points are scaled to the integers below the next power of two, so the sequence is a permutation of that range.
    Each source therefore gets exactly one slot per block, and points beyond the last source are unused.
    """
    bits = max(block_count - 1, 1).bit_length()
    slot = F.col("slot")
    point = F.col("point")
    low = F.col("first_block")
    high = low + F.col("blocks")
    bit_reversed = sum(
        F.shiftleft(F.getbit(slot, F.lit(bit)).cast("long"), bits - 1 - bit)
        for bit in range(bits)
    )
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )
    cells = F.sequence(
        F.shiftright(low, _CELL_BITS), F.shiftright(high - 1, _CELL_BITS)
    )
    ranges = sources.filter("blocks > 0").select(
        low, "blocks", F.explode(cells).alias("cell")
    )
    assigned = points.join(
        ranges,
        (F.shiftright(point, _CELL_BITS) == F.col("cell"))
        & (low <= point)
        & (point < high),
    )

    def count_earlier_points(bit: int) -> Column:
        """Count the source's earlier points whose lowest differing bit is ``bit`` (an arithmetic progression)."""
        offset = point % (1 << bit) + 1
        return F.getbit(point, F.lit(bit)) * (
            F.shiftright(high - offset, bit + 1) - F.shiftright(low - offset, bit + 1)
        )

    # Compute each slot's rank within its source arithmetically instead of sorting, so skewed sources add no cost.
    return assigned.select(
        slot, (low + sum(map(count_earlier_points, range(bits)))).alias("block")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add a ``target`` word count to each source by water-filling.

    Increases the words per unit of weight until the budget is allocated or every weighted source is capped.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    limit = F.col("source_size") * max_epochs
    level = 0.0
    while True:
        capped = weight * level > limit
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(capped, limit)),
            F.sum(F.when(~capped, weight)),
        ).first()
        total_words, capped_words, uncapped_weight = (value or 0 for value in totals)
        next_level = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level < level or math.isclose(next_level, level, rel_tol=1e-14):
            return sources.withColumn(
                "target", F.least(weight * level, limit.cast("double"))
            )
        level = next_level


def _split_into_blocks(
    documents: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split the first ``quota`` words of each source's repeated stream at document and block boundaries."""
    doc_start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(doc_start + F.col("size"), "quota")
    block_start = F.col("number") * block_words
    span_start = F.greatest(doc_start, block_start)
    return (
        documents.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(doc_start < end)
        .withColumn(
            "number",
            F.explode(
                F.sequence(
                    F.floor(doc_start / block_words), F.floor((end - 1) / block_words)
                )
            ),
        )
        .select(
            *_DOCUMENT_COLUMNS,
            "size",
            "epoch",
            (span_start - doc_start).alias("first_word"),
            (F.least(end, block_start + block_words) - span_start).alias("words"),
            (span_start - block_start).alias("slot_offset"),
            (F.col("first_block") + F.col("number")).alias("block"),
        )
    )
