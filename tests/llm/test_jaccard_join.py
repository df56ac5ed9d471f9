import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
    words,
)
from tests.support import values
from tradelake.llm.arrays import Ragged
from tradelake.llm.jaccard_join import (
    drop_near_copies,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tradelake.llm.parity_sketches import banded_signatures, folded_sketches
from tradelake.llm.queries import jaccard_join


def build_shingle_sets(texts, width=5):
    tokenized_texts = [text.encode().lower().split() for text in texts]
    return [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized_texts
    ]


def brute_force_similar_pairs(sets, threshold_percent=80):
    for left_id, right_id in combinations(range(len(sets)), 2):
        smaller, larger = sorted((sets[left_id], sets[right_id]), key=len)
        if smaller and 100 * len(smaller) >= threshold_percent * len(larger):
            intersection_size = len(smaller & larger)
            if 100 * intersection_size >= threshold_percent * (
                union_size := len(smaller) + len(larger) - intersection_size
            ):
                yield left_id, right_id, intersection_size / union_size


def brute_force_components(texts, threshold_percent=80, width=5):
    """Return each text's index, shingle count and connected component id, computed by comparing all pairs."""
    sets, component_ids = build_shingle_sets(texts, width), list(range(len(texts)))
    for left_id, right_id, _ in brute_force_similar_pairs(sets, threshold_percent):
        min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    return list(zip(range(len(sets)), map(len, sets), component_ids))


def apply_random_edits(rng, tokens, num_edits):
    edited_tokens = list(tokens)
    for _ in range(num_edits):
        position = rng.randrange(len(edited_tokens) + 1)
        edited_tokens[position : position + rng.randrange(2)] = words(
            rng, rng.randrange(2)
        )
    return edited_tokens


def test_sketches_never_overestimate_symmetric_difference():
    rng = np.random.default_rng(0)
    for size in (1, 4, 15, 100, 127, 1000):
        # Restricting the hashes to a few segments forces the signatures to include empty segments.
        for upper_bound in (2**64, 2**60):
            hashes = rng.integers(0, upper_bound, size + size // 9, np.uint64)
            sets = Ragged.sized(
                np.concatenate([np.sort(hashes[:size]), np.sort(hashes[-size:])]),
                np.array([size, size]),
            )
            difference = 2 * (size // 9)
            sketches = folded_sketches(sets)
            assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= difference
            banded = banded_signatures(sets, Fraction(4, 5))
            assert (banded.signatures.sizes > banded.allowance).all() and (
                banded.allowance >= difference
            ).all()
            assert np.intersect1d(
                banded.per_set(2).row(0), banded.per_set(2).row(1)
            ).size


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    tokens = words(random.Random(0), 200)
    texts = [
        " ".join(tokens[: num_shingles + 4]) for num_shingles in (125, 100, 80, 63)
    ] + ["\t".join(tokens[:67]).upper()]
    groups = values(find_near_duplicate_groups(make_documents_df(spark, texts)))
    assert groups == [(0, 125, 0), (1, 100, 0), (2, 80, 0), (3, 63, 3), (4, 63, 3)]


@pytest.mark.parametrize(
    "percent, width, tile_sets", [(80, 5, 256), (80, 5, 7), (60, 2, 16)]
)
def test_clusters_near_threshold_match_brute_force(spark, percent, width, tile_sets):
    rng, texts = random.Random(tile_sets), []
    for size in (3, 9, 20, 36, 68, 130):
        variants = [words(rng, size)]
        for _ in range(70):
            variants.append(
                apply_random_edits(
                    rng,
                    rng.choice([variants[0], rng.choice(variants)]),
                    rng.randrange(2 + size // 25),
                )
            )
        texts += map(" ".join, variants[1:])
    rng.shuffle(texts)
    result_df = find_near_duplicate_groups(
        make_documents_df(spark, texts), percent / 100, width, tile_sets
    )
    assert values(result_df) == brute_force_components(texts, percent, width)


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    rng = random.Random(2)
    base_tokens = words(rng, 68)
    texts = sorted(
        {
            " ".join(apply_random_edits(rng, base_tokens, rng.randrange(4)))
            for _ in range(120)
        }
    )
    membership_df, pairs_df = find_similar_pairs(
        make_documents_df(spark, [*texts, texts[3]]), tile_sets=16
    )
    assert values(pairs_df) == list(
        brute_force_similar_pairs(build_shingle_sets(texts))
    )
    assert values(
        membership_df.filter("doc_id <> representative"), "doc_id", "representative"
    ) == [(len(texts), 3)]


def test_query_matches_brute_force(spark, data_dir):
    doc_ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_input_rows(data_dir))
    )
    assert values(jaccard_join(spark, data_dir)) == [
        (doc_ids[i], size, doc_ids[root])
        for i, size, root in brute_force_components(texts)
    ]


def test_handles_edge_case_rows(spark):
    long_text = " ".join(words(random.Random(1), 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A  b"),
        (None, "a b"),
        (6, "É"),
        (7, "é"),
    ]
    documents_df = add_conflicting_columns(
        make_documents_df(spark, [*rows, (8, long_text), (9, long_text + " end")])
    )
    groups = values(find_near_duplicate_groups(documents_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 7),
        (8, 8),
        (9, 8),
    ]
    deduplicated_df = drop_near_copies(documents_df)
    assert (deduplicated_df.columns, values(deduplicated_df, "doc_id")) == (
        documents_df.columns,
        [None, 1, 2, 3, 4, 4, 6, 7, 8],
    )
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
