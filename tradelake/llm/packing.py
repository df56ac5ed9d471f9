"""Pack tokenized documents into training sequences with little padding and no unnecessary splits.

Only the length histogram is collected to the driver. The fitted packing patterns are broadcast as a slot table, and
each piece is joined to its slot by its rank among pieces of the same length, so no task has to track open sequences.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.arrays import Ragged, slice_batches, concat_ranges
from tradelake.llm.frames import with_cumulative_offset, stored, text_or_empty
from tradelake.llm.patterns import PackingPattern, choose_patterns
from tradelake.llm.tokenizing import TOKEN_ID, Encoder

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "times",
    "first_sequence",
    "first_offset",
]


def tokenize_into_pieces(
    documents: DataFrame, vocabulary_file: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only the documents longer than ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Only the first piece of a document can be shorter than ``capacity``. The
    vocabulary is read on the driver and broadcast.

    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are still tokenized. Other columns are
    ignored, and empty input produces empty output.
    """
    encoder_broadcast = documents.sparkSession.sparkContext.broadcast(
        tuple(Encoder.from_file(vocabulary_file))
    )
    end_token = np.array([end_id], TOKEN_ID)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*encoder_broadcast.value)
        for batch, _ in slice_batches(batches):
            encoded = [
                np.concatenate([encoder.encode(text), end_token])
                for text in batch["text"].to_pylist()
            ]
            sizes = np.array([len(ids) for ids in encoded])
            counts = -(-sizes // capacity)
            rows = np.repeat(np.arange(len(sizes)), counts)
            piece_index = concat_ranges(np.zeros_like(counts), counts)
            stop = sizes[rows] - (counts[rows] - 1 - piece_index) * capacity
            start = np.maximum(stop - capacity, 0)
            ids = Ragged.sized(np.concatenate(encoded, dtype=TOKEN_ID), stop - start)
            metadata = {
                "doc_id": batch["doc_id"].take(rows),
                "piece": piece_index.astype(np.int32),
                "start": start,
            }
            yield pa.record_batch(
                {**metadata, "length": ids.sizes, "ids": ids.to_binary()}
            )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024, seed: int = 0) -> DataFrame:
    """Assign each (``doc_id``, ``piece``, ``length``) row a ``sequence_id`` and an ``offset`` in that sequence.

    Sequences are numbered from 0, hold at most ``capacity`` tokens and have no gaps. Pieces of equal length are
    assigned in a pseudorandom order set by ``seed``, and duplicate rows each get their own slot. All input columns are
    preserved, except that existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input produces empty
    output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    pieces = stored(pieces)
    length = F.col("length")
    histogram = dict(
        pieces.groupBy(F.when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(choose_patterns(histogram, capacity))
    )

    hashed = pieces.select(
        F.struct("*").alias("row"),
        length,
        F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw"),
    )
    ranked = with_cumulative_offset(hashed, ["length"], F.lit(1), F.col("draw"), "rank")
    # Safe to broadcast: capacity bounds the slot table to a few patterns per length, each with a few distinct lengths.
    assigned = ranked.join(F.broadcast(slots), "length").filter(
        "first_rank <= rank AND rank < end_rank"
    )
    row = (
        F.col("row")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div times")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % times * length")
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus piece ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup table with the range of piece ranks assigned to each length in each pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for parts, repeats in patterns:
        offset = 0
        for length, count in parts:
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * repeats,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * repeats
            offset += count * length
        sequence_id += repeats
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
