"""Exact substring deduplication using longest-previous-factor arrays (Crochemore and Ilie, 2008).

In suffix order, the best earlier match of a suffix is its nearest neighbour on either side with a smaller position.
Only matches of ``min_length`` bytes matter, so the suffix array can be built in independent partitions:

1. Key each suffix by its anchor (minimizer): the minimum hash of the short substrings in its first ``min_length``
   bytes. Matching suffixes share an anchor. Consecutive ones usually do too, so they are shuffled as one text segment.
2. Drop suffixes whose anchor occurs only once in the corpus, since they cannot match.
3. Sort the suffixes in each bucket of anchors and compute their longest previous factors.
4. Salt skewed anchors across several buckets. Their unmatched suffixes get a second pass, partitioned by content.

Hashes are used only for partitioning. Every match is verified on the actual bytes.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sliding_uint64,
    slice_batches,
    concat_ranges,
    run_bounds,
)
from tradelake.llm.fingerprints import (
    choose_bucket_count,
    is_repeated,
    with_repeated_positions,
)
from tradelake.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    span_gaps,
    merged,
    span,
    stored,
    materialize_with_metric,
    bind_once,
    text_or_empty,
)

CHUNK_BYTES = 1 << 16
_SAMPLES_PER_SHARD = 32
_MIN_SHARD_SIZE = 1024
_SEGMENT_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start", "bytes"]
_SEGMENTS_SCHEMA = "place long, variant int, start int, anchor long, bytes binary"
_SEARCH_RESULT_SCHEMA = "place long, variant int, start int, end int, undecided binary"


def remove_repeated_passages(
    documents: DataFrame, min_length: int = 50, bucket_suffixes: int = 150_000
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Returns ``doc_id``, ``n_bytes``, ``removed_spans`` (maximal, zero-based, half-open ``start``/``end`` ranges) and
    ``kept``, the remaining bytes of the UTF-8 ``text``. A span boundary may split a multibyte character. Matches never
    cross document boundaries, may overlap, and are computed on the original input. Text repeated only within one
    document is retained. ``bucket_suffixes`` is the approximate number of suffixes a task sorts at once; it does not
    affect the result.

    Null text is treated as empty, and long texts are processed in overlapping chunks. Null ids sort last. Rows with the
    same id are not deduplicated against each other. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    texts = documents.select(
        "doc_id", *document_key(), text_or_empty().cast("binary").alias("text")
    )
    chunks = with_repeated_positions(
        _split_into_chunks(texts, min_length),
        lambda batch: _find_anchor_runs(batch, min_length)[0],
    )
    segments = chunks.mapInArrow(
        partial(_extract_repeated_segments, depth=min_length), _SEGMENTS_SCHEMA
    )
    matches = _find_matched_spans(segments, min_length, bucket_suffixes)
    doc_spans = matches.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list(span(F.col("start"), F.col("end")))).alias("found")
    )
    removals = stored(
        doc_spans.select(*DOCUMENT_KEY_COLUMNS, merged(F.col("found")).alias("spans"))
    )

    spans = F.coalesce("spans", F.array())

    def remove_spans(text: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return F.substr(text, gap["start"] + 1, gap["end"] - gap["start"]).cast(
                "string"
            )

        # array_join only accepts strings. The casts preserve the bytes even if they are not valid UTF-8.
        return F.array_join(
            F.transform(span_gaps(spans, F.length(text)), extract_gap), ""
        ).cast("binary")

    return texts.join(removals.hint("merge"), DOCUMENT_KEY_COLUMNS, "left").select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        evaluate_once(removed_spans=spans, kept=bind_once(F.col("text"), remove_spans)),
    )


def longest_previous_factors(
    suffixes: np.ndarray, positions: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each byte-matrix row's longest common prefix (LCP) length with any row at a strictly smaller position.

    Factors shorter than ``min_length`` are skipped and reported as 0.
    """
    depth = suffixes.shape[1]
    suffix_array = np.argsort(suffixes.view(f"S{depth}").ravel(), kind="stable")
    sorted_suffixes = suffixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    mismatches = np.ones((len(sorted_suffixes) + 1, depth + 1), bool)
    np.not_equal(sorted_suffixes[1:], sorted_suffixes[:-1], out=mismatches[1:-1, :-1])
    lcp = mismatches.argmax(axis=1)
    previous_lcp = _lcp_with_previous_smaller(positions, lcp[:-1], min_length)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], lcp[:0:-1], min_length)[::-1]
    factors = np.empty_like(previous_lcp)
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _lcp_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the range minimum of ``lcp`` back to each row's previous smaller position, using pointer jumping."""
    previous = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while (
        active := active[
            (min_lcp[active] >= min_length)
            & (positions[previous[active]] >= positions[active])
        ]
    ).size:
        skipped = previous[active]
        min_lcp[active], previous[active] = (
            np.minimum(min_lcp[active], min_lcp[skipped]),
            previous[skipped],
        )
    return np.where(min_lcp >= min_length, min_lcp, 0)


def _split_into_chunks(texts: DataFrame, depth: int) -> DataFrame:
    """Split texts into overlapping chunks so that each ``depth``-byte substring is fully contained in exactly one."""
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("text") - depth, F.lit(0)), F.lit(CHUNK_BYTES)
    )
    return texts.withColumn("offset", F.explode(offsets)).select(
        *DOCUMENT_KEY_COLUMNS,
        "offset",
        F.when(F.col("offset") == 0, F.col("place"))
        .otherwise(F.xxhash64("place", "offset"))
        .alias("owner"),
        F.substr("text", F.col("offset") + 1, F.lit(CHUNK_BYTES + depth - 1)).alias(
            "text"
        ),
    )


def _find_anchor_runs(
    texts: Ragged, depth: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Find runs of consecutive suffixes sharing an anchor. Returns per-text anchors, run starts and run lengths."""
    anchor_bytes = 8 * max(depth // 16, 1)
    word_hashes = sliding_uint64(texts.values) * GOLDEN_GAMMA
    hashes = word_hashes = word_hashes ^ (word_hashes >> 32)
    for offset in range(8, anchor_bytes, 8):
        hashes = hashes[:-8] * GOLDEN_GAMMA + word_hashes[offset:]
    covered, window_size = 1, depth - anchor_bytes + 1
    while step := min(covered, window_size - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    tail_starts = np.maximum(texts.bounds[1:] - depth + 1, texts.bounds[:-1])
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[1 : len(hashes)] = hashes[1:] != hashes[:-1]
    is_boundary[texts.bounds] = is_boundary[tail_starts] = True
    bounds = np.flatnonzero(is_boundary)
    first_runs = np.searchsorted(bounds, texts.bounds[:-1])
    run_counts = np.searchsorted(bounds, tail_starts) - first_runs
    runs = concat_ranges(first_runs, run_counts)
    return (
        Ragged.sized(hashes[bounds[runs]], run_counts),
        bounds[runs],
        bounds[runs + 1] - bounds[runs],
    )


def _extract_repeated_segments(
    batches: Iterable[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    for batch, texts in slice_batches(
        batch.filter(batch["repeated"].is_valid()) for batch in batches
    ):
        anchors, starts, counts = _find_anchor_runs(texts, depth)
        repeated_mask = is_repeated(anchors, batch["repeated"])
        rows, starts = anchors.owners[repeated_mask], starts[repeated_mask]
        yield pa.record_batch(
            {
                **{name: batch[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
                "start": (
                    starts - texts.bounds[rows] + batch["offset"].to_numpy()[rows]
                ).astype(np.int32),
                "anchor": anchors.values[repeated_mask].view(np.int64),
                "bytes": texts.cut(
                    starts, counts[repeated_mask] + depth - 1
                ).to_binary(),
            }
        )


def _find_matched_spans(
    segments: DataFrame, depth: int, bucket_suffixes: int
) -> DataFrame:
    """Return the spans covered by consecutive suffixes whose longest previous factor is ``depth`` bytes."""

    def search(
        df: DataFrame, split_skewed: Callable[[DataFrame, int], DataFrame]
    ) -> DataFrame:
        df, num_suffixes = materialize_with_metric(
            df.withColumn("suffixes", F.length("bytes") - depth + 1), F.sum("suffixes")
        )
        num_buckets = choose_bucket_count(df, num_suffixes / bucket_suffixes)
        sharded = split_skewed(
            df,
            min(
                num_suffixes // num_buckets + _MIN_SHARD_SIZE, bucket_suffixes // 4 + 1
            ),
        )
        bucket = F.pmod(F.xxhash64("anchor", "share"), F.lit(num_buckets)).alias(
            "bucket"
        )
        bucketed = sharded.select(
            *_SEGMENT_COLUMNS, F.col("share").isNotNull().alias("crowded"), bucket
        )
        return stored(
            bucketed.groupBy("bucket").applyInArrow(
                lambda table: _search_bucket(table, depth), _SEARCH_RESULT_SCHEMA
            )
        )

    results = search(segments, _split_skewed_anchors)
    unresolved = results.filter("undecided IS NOT NULL")
    by_content = unresolved.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "xxhash64(undecided) AS anchor",
        "undecided AS bytes",
    )
    if not by_content.isEmpty():
        results = results.unionByName(search(by_content, _split_duplicate_suffixes))
    return results.filter("undecided IS NULL")


def _split_skewed_anchors(segments: DataFrame, shard_size: int) -> DataFrame:
    """Split skewed anchors into shards. This only balances load, so a size-weighted sample is enough to detect them."""
    stride = F.lit(shard_size // _SAMPLES_PER_SHARD + 1)
    sampled = segments.filter(
        F.pmod(F.xxhash64("start", *DOCUMENT_KEY_COLUMNS), stride) < F.col("suffixes")
    )
    num_shards = F.ceil(F.sum(F.greatest("suffixes", stride)) / shard_size).alias(
        "shares"
    )
    return _with_shard(
        segments, stored(sampled.groupBy("anchor").agg(num_shards).filter("shares > 1"))
    )


def _split_duplicate_suffixes(suffixes: DataFrame, shard_size: int) -> DataFrame:
    """Shard large groups of equal suffixes, replicating the earliest so each shard can be resolved independently."""
    num_shards = F.ceil(F.count("*") / shard_size)
    earliest = F.min(F.struct(*_SEGMENT_COLUMNS))
    skewed_anchors = stored(
        suffixes.groupBy("anchor")
        .agg(num_shards.alias("shares"), earliest.alias("first"))
        .filter("shares > 1")
    )
    shard_ids = F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias(
        "share"
    )
    return _with_shard(suffixes, skewed_anchors).unionByName(
        skewed_anchors.select("anchor", "first.*", shard_ids)
    )


def _with_shard(segments: DataFrame, skewed_anchors: DataFrame) -> DataFrame:
    shard_id = F.pmod(F.xxhash64(*DOCUMENT_KEY_COLUMNS, "start"), "shares").alias(
        "share"
    )
    return segments.join(skewed_anchors, "anchor", "left").select(
        "anchor", *_SEGMENT_COLUMNS, shard_id
    )


def _search_bucket(table: pa.Table, depth: int) -> pa.Table:
    """Return a bucket's matched spans, plus the unmatched suffixes of skewed anchors with their bytes."""
    segments = Ragged.of_bytes(table["bytes"])
    counts = segments.sizes - depth + 1
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(table["start"].to_numpy(), counts)
    suffixes = sliding_window_view(segments.values, depth)[
        concat_ranges(segments.bounds[:-1], counts)
    ]
    matched = (
        longest_previous_factors(suffixes, table["place"].to_numpy()[rows], depth)
        >= depth
    )

    def build_result(
        first_indices: np.ndarray, last_indices: np.ndarray, suffix_bytes: pa.Array
    ) -> pa.Table:
        offsets = {
            "start": starts[first_indices].astype(np.int32),
            "end": (starts[last_indices] + depth).astype(np.int32),
        }
        return pa.table(
            {
                **{
                    name: table[name].take(rows[first_indices])
                    for name in DOCUMENT_KEY_COLUMNS
                },
                **offsets,
                "undecided": suffix_bytes,
            }
        )

    bounds = run_bounds(rows, matched)
    matched_runs = matched[bounds[:-1]]
    unresolved = np.flatnonzero(table["crowded"].to_numpy()[rows] & ~matched)
    unresolved_bytes = Ragged.sized(
        suffixes[unresolved].ravel(), np.full(len(unresolved), depth)
    ).to_binary()
    spans = build_result(
        bounds[:-1][matched_runs],
        bounds[1:][matched_runs] - 1,
        pa.nulls(matched_runs.sum(), pa.binary()),
    )
    return pa.concat_tables(
        [spans, build_result(unresolved, unresolved, unresolved_bytes)]
    )
