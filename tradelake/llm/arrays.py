"""Flat numpy views of Arrow batches, for vectorized text processing instead of row-by-row loops."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text per slice, sized so that intermediate arrays (eight bytes per position) fit in the CPU cache.
SLICE_BYTES = 1 << 18

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    """Variable-length rows stored contiguously: row i is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def sized(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row sizes."""
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray, dtype=np.uint8) -> "Ragged":
        """Create a view of a binary or string column, which must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(self.bounds[-1]) - np.repeat(self.bounds[:-1], self.sizes)

    def row(self, index: int) -> np.ndarray:
        """Return a view of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def cut(self, starts: np.ndarray, sizes: np.ndarray) -> "Ragged":
        """Gather the slices of ``values`` with the given starts and sizes into a new ragged array."""
        return self.sized(self.values[concat_ranges(starts, sizes)], sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or zero for an empty row."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        totals = np.zeros(len(non_empty), non_empty_sums.dtype)
        totals[non_empty] = non_empty_sums
        return totals

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array with one value per row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any column differs from its previous value."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    return np.append(np.flatnonzero(is_run_start(*columns)), len(columns[0]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Split batches at row boundaries about every ``SLICE_BYTES`` of text, yielding each slice and its texts."""
    for batch in batches:
        starts = Ragged.of_bytes(batch[column]).bounds[:-1]
        bounds = run_bounds(starts // SLICE_BYTES)
        for start, end in zip(bounds, bounds[1:]):
            batch_slice = batch.slice(start, end - start)
            yield batch_slice, Ragged.of_bytes(batch_slice[column])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight-byte window at each position as a little-endian integer, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def split_words(texts: Ragged, separators: bytes) -> tuple[Ragged, np.ndarray]:
    """Split texts into ASCII-lowercased words. Return all words and the word offsets that delimit each text."""
    lowercased = texts.values.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    words = Ragged.sized(
        np.frombuffer(lowercased.translate(None, separators), np.uint8),
        ends - starts + 1,
    )
    return words, np.searchsorted(starts, texts.bounds)


def hash_rows(rows: Ragged) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes."""
    chunk_counts = (rows.sizes + 7) >> 3
    chunk_offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
    remaining_bytes = np.repeat(rows.sizes, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(rows.values)[
        np.repeat(rows.bounds[:-1], chunk_counts) + chunk_offsets
    ]
    trimmed_chunks = chunks << (np.maximum(8 - remaining_bytes, 0) << 3).astype(
        np.uint64
    )
    prefix_sums = np.cumsum(
        mix64(mix64(trimmed_chunks) + remaining_bytes.astype(np.uint64))
    )[np.cumsum(chunk_counts) - 1]
    return np.diff(prefix_sums, prepend=np.uint64(0))
