import hashlib
import os
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
    words,
)
from tests.support import collect_dicts, values
from tradelake.llm.queries import suffix_dedup
from tradelake.llm.suffix_dedup import (
    CHUNK_BYTES,
    longest_previous_factors,
    remove_repeated_passages,
)


def brute_force_suffix_dedup(texts, length):
    """Yield the retained bytes and the number of removed spans for each text."""
    seen = set()
    for text in map(str.encode, texts):
        ngrams, removal_mask = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ], bytearray(len(text))
        for start, ngram in enumerate(ngrams):
            if ngram in seen:
                removal_mask[start : start + length] = b"\1" * length
        seen.update(ngrams)
        yield bytes(
            byte for byte, removed in zip(text, removal_mask) if not removed
        ), len(re.findall(b"\1+", removal_mask))


def test_longest_previous_factors_match_brute_force():
    rng = np.random.default_rng(3)
    suffixes = rng.choice(np.array([0, 1, 200], np.uint8), (300, 6))
    positions = rng.integers(0, 40, 300)
    rows = [bytes(row) for row in suffixes]
    expected = [
        max(
            (
                len(os.path.commonprefix([row, other]))
                for other, other_pos in zip(rows, positions)
                if other_pos < pos
            ),
            default=0,
        )
        for row, pos in zip(rows, positions)
    ]
    assert longest_previous_factors(suffixes, positions).tolist() == expected


def test_minimum_duplicate_length_is_50_bytes(spark):
    passage = "".join(words(random.Random(0), 9))[:50]
    texts = [
        f"{passage}-{passage}",
        f"<{passage}>",
        f"<{passage[:49]}>",
        passage[:25],
        passage[25:],
    ]
    result = collect_dicts(
        remove_repeated_passages(make_documents_df(spark, texts)).orderBy("doc_id")
    )
    assert [row["kept"].decode() for row in result] == [texts[0], "<>", ">", *texts[3:]]
    assert [row["removed_spans"] for row in result[:3]] == [
        [],
        [{"start": 1, "end": 51}],
        [{"start": 0, "end": 50}],
    ]


@pytest.mark.parametrize("length, bucket_suffixes", [(8, 100_000), (21, 40), (50, 40)])
def test_overlapping_and_frequent_duplicates_match_brute_force(
    spark, length, bucket_suffixes
):
    rng = random.Random(length)
    fragments = [
        "a" * 30,
        "ab" * 9,
        "éè" * 5,
        "\0" * 7,
        "the same old line again and again",
        *"xyz",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(200)]
    result = remove_repeated_passages(
        make_documents_df(spark, texts), length, bucket_suffixes
    )
    actual = values(result.selectExpr("doc_id", "kept", "size(removed_spans)"))
    assert actual == [
        (doc_id, *expected)
        for doc_id, expected in enumerate(brute_force_suffix_dedup(texts, length))
    ]


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_input_rows(data_dir))
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(retained),
            num_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, text, (retained, num_spans) in zip(
            ids, texts, brute_force_suffix_dedup(texts, 50)
        )
    ]
    assert values(suffix_dedup(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = "".join(words(random.Random(1), 30_000))
    cross_chunk_text = long_text[CHUNK_BYTES - 20 : CHUNK_BYTES + 30]
    uniform_text = "z" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, cross_chunk_text),
        (None, long_text),
        (5, uniform_text),
        (6, uniform_text + "!"),
    ]
    result = remove_repeated_passages(
        add_conflicting_columns(make_documents_df(spark, [*rows, (4, "other")]))
    )
    actual = [
        (doc_id, retained.decode())
        for doc_id, retained in values(result, "doc_id", "kept")
    ]
    assert actual == [
        (None, ""),
        (1, ""),
        (2, ""),
        (3, long_text),
        (3, long_text),
        (4, ""),
        (4, "other"),
        (5, uniform_text),
        (6, "!"),
    ]
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
