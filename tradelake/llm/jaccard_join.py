"""Near-duplicate detection with an exact Jaccard self-join on word shingles, using parity sketches.

Two sets that meet the threshold differ in few shingles, so their sketches differ in few segments. By the pigeonhole
principle they share one of their rarest segments, so joining on those within a size band misses no pair.

1. Filter out documents with too many unique segments to have a match, and deduplicate identical sets.
2. Assign the remaining sets to buckets, one for each of their rarest segments.
3. Compare each set with its buckets' leader (the most typical set), which links large clusters in linear time.
4. In buckets that are not yet fully connected, compare the remaining pairs: by Hamming distance first, then exactly.

Comparisons run in tiles of bounded size, which emit only the links that merge two groups rather than all pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.llm.arrays import Ragged, slice_batches
from tradelake.llm.fingerprints import is_repeated, with_repeated_positions
from tradelake.llm.frames import stored, text_or_empty
from tradelake.llm.parity_sketches import (
    banded_signatures,
    folded_sketches,
    shingle_sets,
    similar_sets,
)
from tradelake.operators.graph import find_connected_components
from tradelake.operators.joins import join_lookup

# Each side of a tile holds about ``tile_sets`` sets, or fewer if they have more than this many shingles each.
TYPICAL_SET_SIZE = 2048
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shingles binary"
_LINKS_SCHEMA = "probe long, found long, source long, node long, similarity double"


def find_near_duplicate_groups(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Two documents are linked if the Jaccard similarity of their ``text`` shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``shingle_words`` words forms
    one shingle. Shingles are compared by 64-bit hash. Results are exact at any threshold, but the sketches prune little
    below about 0.7. ``tile_sets`` bounds task memory and does not affect the result.

    Null, empty and blank texts have no shingles and no links. Rows with a null id have no links and a null component.
    Rows that share an id share a component. Other columns are ignored, and empty input produces empty output.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets, distinct, members = _build_candidate_buckets(documents, ratio, shingle_words)
    find_links = partial(
        _find_links, sets=distinct, threshold=ratio, tile_sets=tile_sets
    )
    leader_links = stored(find_links(_build_leader_cells(members)))
    links = leader_links.unionByName(
        stored(find_links(_build_unresolved_cells(members, leader_links)))
    )

    components = find_connected_components(links.select("node", "source")).toDF(
        "doc_id", "lowest"
    )
    groups = distinct.join(components, "doc_id", "left").select(
        "digest", F.coalesce("lowest", "doc_id").alias("group")
    )
    candidates = sets.select("doc_id", "digest").dropna()
    doc_groups = (
        candidates.join(groups, "digest")
        .groupBy("doc_id")
        .agg(F.min("group").alias("group"))
    )
    component = F.coalesce("group", "doc_id").alias("component_id")
    return sets.join(doc_groups, "doc_id", "left").select(
        "doc_id", "n_shingles", component
    )


def find_similar_pairs(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = 256,
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, with the same matching rules and edge cases as ``find_near_duplicate_groups``.

    Returns the membership (``doc_id``, ``n_shingles`` and ``representative``, the smallest id with an identical set)
    and the pairs of representatives (``low_id``, ``high_id`` and ``similarity``). Exact duplicates add only one row
    each, but the number of pairs can grow quadratically within a cluster of near-duplicates.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    sets, distinct, members = _build_candidate_buckets(documents, ratio, shingle_words)
    cells = (
        members.drop("signature")
        .distinct()
        .withColumns({"label": F.col("set_no"), "probing": F.lit(True)})
    )
    links = stored(_find_links(cells, distinct, ratio, tile_sets, spanning=False))
    pairs = links.selectExpr(
        "least(node, source) AS low_id",
        "greatest(node, source) AS high_id",
        "similarity",
    )
    membership = sets.join(
        distinct.selectExpr("digest", "doc_id AS first"), "digest", "left"
    )
    representative = F.when(
        F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")
    ).alias("representative")
    return membership.select("doc_id", "n_shingles", representative), pairs.distinct()


def drop_near_copies(documents: DataFrame, **options) -> DataFrame:
    """Keep, unchanged, the rows with a null id or the smallest id of their group in ``find_near_duplicate_groups``."""
    duplicate_ids = (
        find_near_duplicate_groups(documents, **options)
        .filter("component_id <> doc_id")
        .select("doc_id")
    )
    return documents.join(stored(duplicate_ids), "doc_id", "left_anti").to(
        documents.schema
    )


def _build_candidate_buckets(
    documents: DataFrame, threshold: Fraction, width: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-document sets, the distinct candidate sets keyed by ``set_no``, and their bucket memberships."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    sets = stored(_build_candidate_sets(documents, threshold, width))
    first = F.min(F.struct("doc_id", "n_shingles", "shingles")).alias("first")
    distinct = sets.dropna().groupBy("digest").agg(first).select("digest", "first.*")
    distinct = stored(distinct.withColumn("set_no", F.monotonically_increasing_id()))
    return sets, distinct, stored(_bucket_members(distinct, threshold))


def _build_candidate_sets(
    documents: DataFrame, threshold: Fraction, width: int
) -> DataFrame:
    """Return each document's shingle count, plus its set and digest unless it has too many unique segments to match."""

    def compute_signatures(texts: Ragged) -> Ragged:
        return banded_signatures(shingle_sets(texts, width), threshold).per_set(
            len(texts.sizes)
        )

    def prune_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slice_batches(batches):
            sets = shingle_sets(texts, width)
            banded = banded_signatures(sets, threshold)
            unique = Ragged(
                ~is_repeated(banded.per_set(len(batch)), batch["repeated"]),
                banded.signatures.bounds,
            )
            candidate_rows = set(
                banded.owner[unique.sums() <= banded.allowance].tolist()
            )
            shingles = [
                sets.row(row).tobytes() if row in candidate_rows else None
                for row in range(len(batch))
            ]
            digests = [packed and xxhash.xxh3_128_digest(packed) for packed in shingles]
            binary_cols = {
                "digest": pa.array(digests, pa.binary()),
                "shingles": pa.array(shingles, pa.binary()),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_shingles": sets.sizes, **binary_cols}
            )

    doc_id = F.col("doc_id").cast("long")
    text = text_or_empty().cast("binary")
    texts = documents.select(
        doc_id, F.coalesce(doc_id, F.xxhash64(text)).alias("owner"), text.alias("text")
    )
    return with_repeated_positions(texts, compute_signatures).mapInArrow(
        prune_sets, _SETS_SCHEMA
    )


def _bucket_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket sets by their rarest signatures (prefix filtering), keeping buckets with more than one member.

    A bucket's ``leader`` is the set with the most common signatures, which is the most likely to match the others.
    """

    def emit_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _ in slice_batches(batches, "shingles"):
            banded = banded_signatures(
                Ragged.of_bytes(batch["shingles"], np.uint64), threshold
            )
            set_cols = {
                name: batch[name].take(banded.owner)
                for name in ("set_no", "n_shingles")
            }
            band = np.arange(len(banded.owner)) - np.searchsorted(
                banded.owner, banded.owner
            )
            band_cols = {
                "band": band,
                "allowance": banded.allowance,
                "signatures": banded.signatures.to_lists(),
            }
            yield pa.record_batch({**set_cols, **band_cols})

    group_keys = ["set_no", "n_shingles", "band", "allowance"]
    schema = "set_no long, n_shingles long, band long, allowance long, signatures array<long>"
    signatures = stored(
        sets.select("set_no", "n_shingles", "shingles").mapInArrow(
            emit_signatures, schema
        )
    )
    signatures = signatures.select(
        *group_keys, F.explode("signatures").alias("signature")
    )
    with_counts = join_lookup(
        signatures,
        signatures.groupBy("signature").count().filter("count > 1"),
        ["signature"],
    ).fillna(1, "count")
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "signature")))
    ranked = with_counts.groupBy(*group_keys).agg(
        by_frequency.alias("ranked"), F.avg(F.log("count")).alias("typical")
    )
    prefix = F.inline(F.slice("ranked", 1, F.col("allowance").cast("int") + 1))
    probes = stored(
        ranked.select("set_no", "n_shingles", "typical", prefix)
        .filter("count > 1")
        .drop("count")
    )
    leader = F.max(F.struct("typical", "set_no"))["set_no"].alias("leader")
    buckets = (
        probes.groupBy("signature")
        .agg(leader, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return join_lookup(probes, buckets, ["signature"], "inner").select(
        "signature", "leader", "set_no", "n_shingles"
    )


def _build_leader_cells(members: DataFrame) -> DataFrame:
    """Build comparison groups (cells) that pair each set with the most frequent leader among its buckets."""
    assignments = members.groupBy("set_no", "n_shingles").agg(
        F.mode("leader", True).alias("leader")
    )
    set_and_leader = F.explode(F.array("set_no", "leader")).alias("set_no")
    cells = (
        assignments.filter("set_no <> leader")
        .select("leader", "n_shingles", set_and_leader)
        .groupBy("leader", "set_no")
    )
    role_cols = {
        "label": F.col("set_no"),
        "probing": F.col("set_no") == F.col("leader"),
    }
    return cells.agg(F.max("n_shingles").alias("n_shingles")).withColumns(role_cols)


def _build_unresolved_cells(members: DataFrame, leader_links: DataFrame) -> DataFrame:
    """Build cells for buckets that are not yet fully connected. Buckets with the same leader form one cell.

    Sets with the same ``label`` are already linked, so those with a cell's most common label are not used as probes.
    """
    labels = leader_links.selectExpr("found AS set_no", "probe AS label")
    labelled = members.join(labels, "set_no", "left").withColumn(
        "label", F.coalesce("label", "set_no")
    )
    unresolved = (
        labelled.groupBy("signature")
        .agg((F.min("label") < F.max("label")).alias("mixed"))
        .filter("mixed")
    )
    cells = stored(
        join_lookup(labelled, unresolved, ["signature"], "left_semi")
        .drop("signature")
        .distinct()
    )
    label_counts = cells.groupBy("leader", "label").count()
    top_labels = label_counts.groupBy("leader").agg(
        F.max(F.struct("count", "label"))["label"].alias("commonest")
    )
    return join_lookup(cells, top_labels, ["leader"]).withColumn(
        "probing", F.col("label") != F.col("commonest")
    )


def _find_links(
    cells: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    tile_sets: int,
    spanning: bool = True,
) -> DataFrame:
    """Compare each cell's ``probing`` sets with all its sets. Return every link, or a spanning forest per tile.

    Each cell is split into blocks, probe blocks first. A tile pairs a probe block with itself or a later block.
    """
    cells, is_probe = stored(cells), F.col("probing")
    block_fraction = (
        F.greatest(F.col("n_shingles") / TYPICAL_SET_SIZE, F.lit(1.0)) / tile_sets
    )
    block_counts = cells.groupBy("leader").agg(
        F.ceil(F.sum(F.when(is_probe, block_fraction))).alias("probing_blocks"),
        F.ceil(F.sum(F.when(~is_probe, block_fraction).otherwise(0))).alias(
            "other_blocks"
        ),
    )
    set_hash = F.xxhash64("set_no")
    probe_blocks = F.col("probing_blocks")
    block = F.col("block")
    last_partner = (
        F.when(is_probe, probe_blocks + F.col("other_blocks")).otherwise(probe_blocks)
        - 1
    )
    tiled = (
        cells.join(stored(block_counts), "leader")
        .withColumn(
            "block",
            F.when(is_probe, F.pmod(set_hash, probe_blocks)).otherwise(
                probe_blocks + F.pmod(set_hash, "other_blocks")
            ),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), last_partner)))
        .withColumns(
            {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
        )
        .select("leader", "low", "high", "block", "set_no", "label")
    )
    tiles = tiled.join(sets.select("set_no", "doc_id", "shingles"), "set_no").groupBy(
        "leader", "low", "high"
    )
    return tiles.applyInArrow(
        lambda tile: _find_links_in_tile(tile, threshold, spanning), _LINKS_SCHEMA
    )


def _find_links_in_tile(
    tile: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    block = tile["block"].to_numpy()
    labels = tile["label"].to_numpy().copy()
    links = []
    similarities = []
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if labels.min() < labels.max():
        sets = Ragged.of_bytes(tile["shingles"], np.uint64)
        sketches = folded_sketches(sets)
        candidates = np.flatnonzero(block == high)
        for probe in np.flatnonzero(block == low):
            candidates = candidates[candidates != probe]
            unlinked = candidates[labels[candidates] != labels[probe]]
            for match, similarity in similar_sets(
                sets, sketches, probe, unlinked, threshold
            ):
                if labels[match] != labels[probe]:
                    links.append((probe, match))
                    similarities.append(similarity)
                    if spanning:
                        labels[labels == labels[match]] = labels[probe]
    endpoints = np.array(links, np.int64).reshape(-1, 2).T
    columns = [
        tile[name].take(rows) for name in ("set_no", "doc_id") for rows in endpoints
    ]
    return pa.table(
        [*columns, np.array(similarities, float)],
        ["probe", "found", "source", "node", "similarity"],
    )
