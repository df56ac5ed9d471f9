from collections import defaultdict

import numpy as np
import pytest

from tests.support import values
from tradelake.llm import fingerprints
from tradelake.llm.arrays import Ragged, mix64


@pytest.mark.parametrize("parcels_per_deal", [4, 1000], ids=["in hops", "directly"])
def test_finds_exactly_the_fingerprints_shared_across_owners(
    spark, monkeypatch, parcels_per_deal
):
    monkeypatch.setattr(fingerprints, "PARCELS_PER_DEAL", parcels_per_deal)
    hashes = np.random.default_rng(0).integers(0, 20_000, (300, 40))
    owners_by_hash = defaultdict(set)
    hashes[::3, 7] = 1
    for owner, owner_hashes in enumerate(hashes):
        for hash_value in owner_hashes:
            owners_by_hash[hash_value].add(owner)
    texts_df = spark.createDataFrame(
        list(enumerate(map(bytes, hashes))), "owner long, text binary"
    )
    result_df = fingerprints.with_repeated_positions(
        texts_df, lambda batch: Ragged(batch.values.view("i8"), batch.bounds // 8)
    )
    expected = [
        [
            position
            for position, hash_value in enumerate(owner_hashes)
            if len(owners_by_hash[hash_value]) > 1
        ]
        for owner_hashes in hashes
    ]
    assert [
        sorted(positions or [])
        for _, positions in values(result_df, "owner", "repeated")
    ] == expected


def test_hot_fingerprint_emits_single_duplicate_marker_to_its_hash_bucket():
    hashes = mix64(np.r_[np.zeros(500), 1:500])
    entries = np.zeros(999, fingerprints._ENTRY_DTYPE)
    entries["owner"] = range(999)
    bucketed = fingerprints._assign_buckets(hashes, entries, buckets=2**30)
    assert bucketed["place"][
        bucketed["bucket"] == (hashes[0] >> 32) % 2**30
    ].tolist() == [fingerprints._DUPLICATE_MARKER]
