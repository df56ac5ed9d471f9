"""Shingle sets and parity sketches: the per-batch NumPy routines used by the Jaccard join.

Each shingle flips the bit indexed by its hash. Shingles shared by two sets flip the same bits, so the Hamming distance
between two sketches is at most the size of the sets' symmetric difference. The sketch is used at two widths: the full
2^64 bits, split into segments that are each reduced to a signature, and XOR-folded to a few bits per shingle.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tradelake.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    hash_rows,
    is_run_start,
    concat_ranges,
    mix64,
    split_words,
)

WHITE_SPACE = b" \t\n\v\f\r"
FOLDED_BITS_PER_SHINGLE = 8
# Use more segments than the pigeonhole principle requires, so that empty and frequent ones can be skipped.
SEGMENT_SURPLUS = Fraction(5, 4)
EXTRA_SEGMENTS = 16


class BandedSignatures(NamedTuple):
    """Segment signatures, with one row per set and size band it is assigned to.

    If the set at index ``owner`` has a match in the band, at most ``allowance`` of its ``signatures`` differ from
    those of the matching set. Every row has more than ``allowance`` signatures.
    """

    owner: np.ndarray
    allowance: np.ndarray
    signatures: Ragged

    def per_set(self, num_sets: int) -> Ragged:
        """Return the signatures of each of the ``num_sets`` sets, concatenated across its bands."""
        first_rows = np.searchsorted(self.owner, np.arange(num_sets + 1))
        return Ragged(self.signatures.values, self.signatures.bounds[first_rows])


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, or none if it has no words.
    """
    words, bounds = split_words(texts, WHITE_SPACE)
    word_counts = np.diff(bounds)
    starts = bounds[:-1] + width * np.arange(len(word_counts))
    padded = np.zeros(bounds[-1] + width * len(word_counts), np.uint64)
    padded[concat_ranges(starts, word_counts)] = hash_rows(words)
    rolling_hashes = padded
    for offset in range(1, width):
        rolling_hashes = (rolling_hashes ^ (rolling_hashes >> 29))[
            :-1
        ] * GOLDEN_GAMMA + padded[offset:]
    shingles = Ragged(rolling_hashes, bounds).cut(
        starts, np.maximum(word_counts - width + 1, word_counts > 0)
    )
    for row in range(len(word_counts)):
        shingles.row(row).sort()
    distinct_mask = is_run_start(shingles.values, shingles.owners)
    return Ragged.sized(
        shingles.values[distinct_mask], Ragged(distinct_mask, shingles.bounds).sums()
    )


def banded_signatures(sets: Ragged, threshold: Fraction) -> BandedSignatures:
    """Compute each set's segment signatures for every size band that could hold a match of equal or larger size.

    Band b covers sizes with bit length b. Empty segments have very low selectivity, so a set is padded with its first
    empty segments only in the rare case that its non-empty ones do not exceed its mismatch allowance.
    """
    numer, denom = threshold.as_integer_ratio()
    min_band, max_band = (
        np.frexp(size)[1].astype(np.int64)
        for size in (sets.sizes, sets.sizes * denom // numer)
    )
    band_counts = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
    set_index = np.repeat(np.arange(len(band_counts)), band_counts)
    band = concat_ranges(min_band, band_counts)
    size = sets.sizes[set_index]
    band_max_mismatches = (2 << band) * (denom - numer) // (denom + numer)
    max_mismatches = np.minimum(size * (denom - numer) // numer, band_max_mismatches)
    segment_count = ((1 << band) * float(SEGMENT_SURPLUS * (1 / threshold - 1))).astype(
        np.int64
    ) + EXTRA_SEGMENTS

    shingles = sets.cut(sets.bounds[set_index], size)
    segment = (shingles.values >> 32) * np.repeat(segment_count, size).astype(
        np.uint64
    ) >> 32
    is_segment_start = is_run_start(segment)
    is_segment_start[shingles.bounds[:-1]] = True
    segment_starts = np.flatnonzero(is_segment_start)
    nonempty = Ragged(
        segment[segment_starts], np.searchsorted(segment_starts, shingles.bounds)
    )
    segment_ids = nonempty.values
    parities = np.bitwise_xor.reduceat(shingles.values, segment_starts)

    padding = np.maximum(max_mismatches + 1 - nonempty.sizes, 0)
    if padding.any():
        rows_to_pad = np.flatnonzero(padding)
        empty = [
            np.setdiff1d(np.arange(segment_count[row]), nonempty.row(row))[
                : padding[row]
            ]
            for row in rows_to_pad
        ]
        ends = np.repeat(nonempty.bounds[1:], padding)
        segment_ids = np.insert(segment_ids, ends, np.concatenate(empty))
        parities = np.insert(parities, ends, 0)
    salts = mix64(
        segment_ids << 8 | np.repeat(band, nonempty.sizes + padding).astype(np.uint64)
    )
    return BandedSignatures(
        set_index,
        max_mismatches,
        Ragged.sized((parities ^ salts).view(np.int64), nonempty.sizes + padding),
    )


def folded_sketches(sets: Ragged) -> np.ndarray:
    """Return the sets' sketches, XOR-folded to a common width, as rows of 64-bit words."""
    num_words = int(sets.sizes.mean()) * FOLDED_BITS_PER_SHINGLE // 64 + 1
    sketches = np.zeros(len(sets.sizes) * num_words, np.uint64)
    word_index = sets.owners * num_words + ((sets.values >> 6) % num_words).astype(
        np.int64
    )
    np.bitwise_xor.at(sketches, word_index, np.uint64(1) << (sets.values & 63))
    return sketches.reshape(-1, num_words)


def similar_sets(
    sets: Ragged,
    sketches: np.ndarray,
    query_index: int,
    candidates: np.ndarray,
    threshold: Fraction,
) -> list[tuple[int, float]]:
    """Return (index, Jaccard similarity) for each candidate whose similarity to the query set meets the threshold.

    Candidates are pruned by sketch distance, then verified against the full shingle sets.
    """
    numer, denom = threshold.as_integer_ratio()
    query = sets.row(query_index)
    sizes = sets.bounds[candidates + 1] - sets.bounds[candidates]
    distance = np.bitwise_count(sketches[candidates] ^ sketches[query_index]).sum(
        axis=1, dtype=np.int64
    )
    may_match = np.maximum(distance, abs(sizes - len(query))) * (denom + numer) <= (
        sizes + len(query)
    ) * (denom - numer)
    candidates = candidates[may_match]
    sizes = sizes[may_match]
    if not candidates.size:
        return []
    shingles = sets.cut(sets.bounds[candidates], sizes)
    overlap = Ragged(
        query.take(np.searchsorted(query, shingles.values), mode="clip")
        == shingles.values,
        shingles.bounds,
    ).sums()
    union = sizes + len(query) - overlap
    is_match = overlap * denom >= union * numer
    return list(zip(candidates[is_match], (overlap / union)[is_match]))
