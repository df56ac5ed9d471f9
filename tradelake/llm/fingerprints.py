"""Detect fingerprints that occur more than once in a corpus.

The exact joins compute about one fingerprint per dozen bytes of text, and nearly all are unique. One row each would
be larger than the corpus, so they are shuffled in packed binary blocks, at about seven bytes per fingerprint, and only
duplicates are returned. When there are so many buckets that blocks would be tiny, the shuffle runs in multiple stages.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tradelake.llm.arrays import Ragged, slice_batches, is_run_start, run_bounds, mix64
from tradelake.llm.frames import stored
from tradelake.session import get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 8 << 20
BUCKETS_PER_PARTITION = 4
ENTRIES_PER_FLUSH = 1 << 19
PARCELS_PER_DEAL = 1 << 13
# A fingerprint that occurs more often than this within one owner counts as repeated, to prevent bucket skew.
MAX_REPEATS_PER_OWNER = 64

_ENTRY_DTYPE = np.dtype(
    [("bucket", "<u4"), ("key", "<u4"), ("owner", "<i8"), ("place", "<i4")]
)
_PACKED_ENTRIES_SCHEMA = "address long, entries binary"
_DUPLICATE_MARKER = -1


def with_repeated_positions(
    texts: DataFrame, fingerprints: Callable[[Ragged], Ragged]
) -> DataFrame:
    """Add ``repeated``: the positions of the fingerprints of each ``text`` that also occur under another ``owner``.

    There are no false negatives. Hash collisions and rows sharing the same integer ``owner`` can cause a few false
    positives, so use the result only as a candidate filter. The column is null for texts without repeats.
    """
    min_buckets = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // TEXT_BYTES_PER_BUCKET + 1
    buckets = choose_bucket_count(texts, min_buckets)
    widths = [1]
    while buckets > widths[0] * PARCELS_PER_DEAL:
        widths.insert(0, widths[0] * PARCELS_PER_DEAL)

    def group_by_bucket(blocks: DataFrame) -> GroupedData:
        for width, next_width in pairwise(widths):
            blocks = _refine_buckets(blocks, width, next_width)
        return blocks.groupBy("address")

    # An entry's bucket depends on the batch it is flushed in, so a retried task must see its texts in the same order.
    sorted_texts = texts.select("owner", "text").sortWithinPartitions("owner", "text")
    packed = sorted_texts.mapInArrow(
        partial(
            _emit_packed_entries,
            fingerprints=fingerprints,
            buckets=buckets,
            width=widths[0],
        ),
        _PACKED_ENTRIES_SCHEMA,
    )
    repeats = group_by_bucket(packed).applyInArrow(
        lambda group: pa.table(
            _pack_entries(_route_repeats_to_owners(group, min_buckets), widths[0])
        ),
        _PACKED_ENTRIES_SCHEMA,
    )
    per_owner = group_by_bucket(repeats).applyInArrow(
        _group_by_owner, "owner long, repeated array<int>"
    )
    return texts.join(stored(per_owner).hint("merge"), "owner", "left")


def is_repeated(fingerprints: Ragged, repeated: pa.Array) -> np.ndarray:
    """Convert the ``repeated`` column to a boolean mask over the fingerprints of the same texts."""
    rows = np.repeat(
        np.arange(len(repeated)), pc.list_value_length(repeated).fill_null(0)
    )
    positions = repeated.flatten().to_numpy()
    mask = np.zeros(len(fingerprints.values), bool)
    mask[
        (fingerprints.bounds[rows] + positions)[positions < fingerprints.sizes[rows]]
    ] = True
    return mask


def choose_bucket_count(df: DataFrame, needed: float) -> int:
    """Return a bucket count of at least ``needed`` that is large enough to balance the shuffle partitions."""
    return max(
        int(needed) + 1, BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )


def _emit_packed_entries(
    batches: Iterable[pa.RecordBatch],
    fingerprints: Callable[[Ragged], Ragged],
    buckets: int,
    width: int,
) -> Iterator[pa.RecordBatch]:
    buffer, count = [], 0
    for batch, texts in slice_batches(batches):
        batch_fingerprints = fingerprints(texts)
        hashes = mix64(batch_fingerprints.values)
        entries = np.empty(len(batch_fingerprints.values), _ENTRY_DTYPE)
        entries["key"], entries["place"] = hashes, batch_fingerprints.places
        entries["owner"] = np.repeat(
            batch["owner"].to_numpy(), batch_fingerprints.sizes
        )
        buffer.append((hashes, entries))
        if (count := count + len(hashes)) >= ENTRIES_PER_FLUSH:
            yield _pack_entries(
                _assign_buckets(*map(np.concatenate, zip(*buffer)), buckets), width
            )
            buffer, count = [], 0
    if count:
        yield _pack_entries(
            _assign_buckets(*map(np.concatenate, zip(*buffer)), buckets), width
        )


def _assign_buckets(
    hashes: np.ndarray, entries: np.ndarray, buckets: int
) -> np.ndarray:
    """Assign each entry to a bucket, salting repeated fingerprints to avoid skew.

    Entries that repeat within this flush are known duplicates, so they go to a salted bucket together, and only one
    marker goes to the fingerprint's own bucket. Even a hot fingerprint adds only one entry per flush to that bucket.
    """
    repeat_indices, marker_indices = _find_repeats(hashes, entries["owner"])
    markers = entries[marker_indices]
    markers["place"], markers["owner"] = _DUPLICATE_MARKER, mix64(markers["owner"])
    routing_hashes = np.concatenate([hashes, hashes[marker_indices]])
    entries = np.concatenate([entries, markers])
    routing_hashes[repeat_indices] = mix64(
        routing_hashes[repeat_indices] ^ hashes.sum()
    )
    entries["bucket"] = (routing_hashes >> 32) % buckets
    return entries


def _refine_buckets(blocks: DataFrame, width: int, next_width: int) -> DataFrame:
    """Repack blocks spanning ``width`` buckets into narrower ranges, about one bucket's worth of data at a time."""
    groups = blocks.withColumn(
        "heap", F.pmod(F.xxhash64("entries"), F.lit(width))
    ).groupBy("address", "heap")
    return groups.applyInArrow(
        lambda group: pa.table(_pack_entries(_unpack_entries(group), next_width)),
        _PACKED_ENTRIES_SCHEMA,
    )


def _pack_entries(entries: np.ndarray, width: int) -> pa.RecordBatch:
    """Serialize entries into one binary block per range of ``width`` adjacent buckets."""
    addresses = entries["bucket"] // width
    # Addresses within a batch fall in a narrow range, so their low bits are enough to distinguish them.
    order = np.argsort(addresses.astype(np.uint16), kind="stable")
    addresses = addresses[order]
    entries = entries.take(order)
    bounds = run_bounds(addresses)
    # A byte-plane layout makes the bucket ids and the high bytes of owners and positions highly compressible.
    planes = entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T
    blocks = pa.array(
        [planes[:, start:end].tobytes() for start, end in pairwise(bounds)], pa.binary()
    )
    return pa.record_batch(
        {"address": addresses[bounds[:-1]].astype(np.int64), "entries": blocks}
    )


def _unpack_entries(blocks: pa.Table) -> np.ndarray:
    sorted_blocks = sorted(blocks["entries"].to_pylist())
    planes = [
        np.frombuffer(block, np.uint8).reshape(_ENTRY_DTYPE.itemsize, -1)
        for block in sorted_blocks
    ]
    return np.concatenate(planes, axis=1).T.ravel().view(_ENTRY_DTYPE)


def _route_repeats_to_owners(blocks: pa.Table, buckets: int) -> np.ndarray:
    """Return a bucket's repeated entries, rebucketed by owner."""
    entries = _unpack_entries(blocks)
    entries = entries[np.sort(_find_repeats(entries["key"], entries["owner"])[0])]
    entries["bucket"], entries["key"] = mix64(entries["owner"]) % buckets, 0
    return entries[entries["place"] != _DUPLICATE_MARKER]


def _group_by_owner(blocks: pa.Table) -> pa.Table:
    entries = _unpack_entries(blocks)
    entries = entries[np.argsort(entries["owner"])]
    positions = Ragged(entries["place"].copy(), run_bounds(entries["owner"]))
    return pa.table(
        {
            "owner": entries["owner"][positions.bounds[:-1]],
            "repeated": positions.to_lists(),
        }
    )


def _find_repeats(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all keys that count as repeated, and one representative index per repeated key."""
    order = np.argsort(keys)
    groups = Ragged(owners[order], run_bounds(keys[order]))
    has_multiple_owners = (
        Ragged(is_run_start(keys[order], groups.values), groups.bounds).sums() > 1
    )
    repeated = has_multiple_owners | (groups.sizes > MAX_REPEATS_PER_OWNER)
    return order[np.repeat(repeated, groups.sizes)], order[groups.bounds[:-1][repeated]]
