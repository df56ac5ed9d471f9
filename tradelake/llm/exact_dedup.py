"""Exact deduplication by a tree-merge of sorted digest runs, using only built-in Spark functions.

Each input partition sorts its digests into a run with one entry per distinct text. Each round of a binomial tree
shuffles and merges ``fan_in`` adjacent runs, again keeping one entry per text: the preferred id so far and the
duplicate count. Merged runs are partitioned by digest, so even the root is distributed across tasks, and a text
contributes at most ``fan_in`` entries to a merge however often it occurs. The merge never shuffles the text itself.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.frames import stored, materialize_with_metric, text_or_empty
from tradelake.operators.joins import join_lookup

# Entries with the same digest are merged only if an independent checksum (length and a second hash) also matches.
_DEDUP_KEY = ["digest", "witness"]


class DigestCollision(Exception):
    """Raised when different texts have the same digest, length and secondary hash."""


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text."""
    return F.unhex(F.sha2(text, 256))


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 16,
    compare_texts: bool = True,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group rows with identical ``text`` and report, for each row, which ``doc_id`` to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. Every merge verifies matching digests
    against the text length and a secondary hash. ``compare_texts`` adds a final byte-for-byte comparison and raises
    ``DigestCollision`` on a mismatch. This costs one shuffle of the texts; disable it to rely on SHA-256.

    Null text is treated as empty, and texts are always hashed in full. Null ids rank last. Repeated rows are each
    counted and get the same result. Other columns are ignored, and empty input produces empty output.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text, doc_id = text_or_empty(), F.col("doc_id")
    checksum = F.struct(
        F.octet_length(text).alias("bytes"), F.xxhash64(text).alias("hash")
    ).alias("witness")
    digests = documents.select(
        doc_id,
        digest(text).alias("digest"),
        checksum,
        F.spark_partition_id().alias("run"),
    )
    leaves, max_run_id = materialize_with_metric(digests, F.max("run"))

    # The merge always keeps the minimum sort key; bitwise NOT reverses the order to keep the largest id.
    id_order = doc_id if keep == "smallest" else F.bitwise_not(doc_id)
    sort_key = F.struct(doc_id.isNull(), id_order.alias("preference"), doc_id)
    runs = _merge_round(
        leaves.withColumns({"best": sort_key, "group_size": F.lit(1)}), fan_in
    )
    while max_run_id := max_run_id // fan_in:
        runs = _merge_round(runs, fan_in)

    groups = runs.filter("group_size > 1").select(
        *_DEDUP_KEY, F.col("best.doc_id").alias("keep_id"), "group_size"
    )
    singleton_defaults = {
        "keep_id": F.coalesce("keep_id", doc_id),
        "group_size": F.coalesce("group_size", F.lit(1)),
    }
    result = join_lookup(leaves, groups, _DEDUP_KEY).withColumns(singleton_defaults)
    if compare_texts:
        result = stored(result)
        _check_digest_collisions(
            documents.select(doc_id, checksum, text.alias("text")),
            result.filter("group_size > 1"),
        )
    return result.select(
        doc_id,
        "keep_id",
        "group_size",
        doc_id.eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge one tree level. Spark plans ``min`` of a struct as a sort aggregate on both sides of the shuffle."""
    parent = F.floor(F.col("run") / fan_in).alias("run")
    return runs.groupBy(parent, *_DEDUP_KEY).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _check_digest_collisions(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise ``DigestCollision`` if a group's texts differ. Comparing min and max allows partial aggregation."""
    join_keys = ["doc_id", "witness"]
    members = join_lookup(
        texts,
        duplicates.select(*join_keys, "digest").distinct().hint("merge"),
        join_keys,
        "inner",
    )
    group_checks = members.groupBy(*_DEDUP_KEY).agg(
        (F.min("text") != F.max("text")).alias("mixed")
    )
    if collision_count := group_checks.filter("mixed").count():
        raise DigestCollision(
            f"{collision_count} groups of equal digests hold different texts"
        )
