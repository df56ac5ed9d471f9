import random
import re
from itertools import pairwise

import pytest

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
)
from tests.support import collect_dicts, values
from tradelake.llm.license_notices import NOTICES, PHRASES
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.queries import license_scan


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_notice_matches(text, threshold_percent):
    """Yield matches by computing the bigram containment of every license notice in every text block."""
    stride = max(len(split_words(notice)) for _, notice in NOTICES)
    words = split_words(text)
    for start in range(0, len(words), stride):
        block_bigrams = set(pairwise(words[start : start + 2 * stride + 1]))
        for notice_index, (label, notice) in enumerate(NOTICES):
            notice_bigrams = set(pairwise(split_words(notice)))
            if 100 * len(notice_bigrams & block_bigrams) >= threshold_percent * len(
                notice_bigrams
            ):
                yield start, label, notice_index, len(
                    notice_bigrams & block_bigrams
                ) / len(notice_bigrams)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_candidate_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)

    def random_partial_notice():
        """Return a synthetic notice created by randomly dropping words from a known one."""
        return " ".join(
            word for word in rng.choice(NOTICES)[1].split() if rng.random() > 0.08
        )

    texts = [
        " ".join(
            random_partial_notice() + " filler" * rng.randrange(50)
            for _ in range(rng.randrange(4))
        )
        for _ in range(150)
    ]
    result = collect_dicts(
        scan_licenses(make_documents_df(spark, texts), threshold=percent / 100).orderBy(
            "doc_id"
        )
    )
    matches = [[tuple(notice.values()) for notice in row["notices"]] for row in result]
    assert matches == [
        sorted(brute_force_notice_matches(text, percent)) for text in texts
    ]
    assert any(matches)


def test_query_reports_all_phrase_matches(spark, data_dir):
    expected = []
    for row in read_input_rows(data_dir):
        words = split_words(row["text"])
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        offsets = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        offset_bounds = min(offsets, default=None), max(offsets, default=None)
        expected.append(
            (row["doc_id"], len(words), len(matches), *offset_bounds, labels)
        )
    result = values(license_scan(spark, data_dir))
    assert [row[:6] for row in result] == sorted(expected)
    assert {"cc-by-nc", "proprietary", "mit", ""} <= {row[6] for row in result}
    assert all(
        set(row[5].split(",")) <= {"", *row[6].split(",")} and 0 <= row[7] <= 1
        for row in result
    )


def test_handles_edge_case_rows(spark):
    line_wrapped_text = "x " * 300_000 + "// ALL\n// rights\n// reserved."
    rows = [
        (1, None),
        (2, ""),
        (3, "the MIT"),
        (4, "license"),
        (None, "mit-license"),
        *[(5, line_wrapped_text)] * 2,
    ]
    result_df = scan_licenses(
        add_conflicting_columns(
            make_documents_df(spark, [*rows, (5, "summit license, mit licensé")])
        )
    )
    assert values(result_df, "doc_id", "n_words", "labels") == [
        (None, 2, ["mit"]),
        (1, 0, []),
        (2, 0, []),
        (3, 2, []),
        (4, 1, []),
        (5, 4, []),
        *[(5, 300_003, ["proprietary"])] * 2,
    ]
    assert values(scan_licenses(make_documents_df(spark, [""])), "n_words") == [0]
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
