import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
)
from tests.support import collect_dicts, values
from tradelake.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tradelake.llm.patterns import (
    best_fit_decreasing,
    choose_patterns,
    fit_repeats,
    full_patterns,
)
from tradelake.llm.queries import VOCABULARY, sequence_packing
from tradelake.llm.tokenizing import Encoder


def vocabulary(name=VOCABULARY):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sequence_sizes(packed_df):
    """Check that each sequence's pieces are contiguous and return the sequence lengths."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in values(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@pytest.mark.parametrize("name", [VOCABULARY, "word_bpe_49k.json"])
def test_encoder_ids_match_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *" \n\t  \x1c\x85'sa1.é中\U0001f600",
        "  ",
        "'ll",
        "word",
        "<|endoftext",
        "|>",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(200), 50_000]]
    texts += ["x" * 100_000, " " * 100_000 + "x", "a<|endoftext|>b"]
    texts += [
        "a".join(
            chr(code) for code in range(0x32400) if not 0xD800 <= code < 0xE000
        ).replace("0", "0 ")
    ]
    texts += [
        " ".join(
            f"a{chr(code)}'s1{chr(code)}"
            for code in range(0x32400)
            if not 0xD800 <= code < 0xE000
        )
    ]
    encoder = Encoder.from_file(vocabulary(name))
    tokenizer = Tokenizer.from_file(vocabulary(name))
    assert bool(encoder.fast) == (name == VOCABULARY)
    for text in texts if encoder.fast else texts[:200]:
        assert np.array_equal(
            encoder.encode(text), tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_fit_repeats_satisfies_optimality_conditions():
    counts = np.random.default_rng(0).integers(0, 500, 65).astype(float)
    counts[0] = 0
    patterns = full_patterns(list(range(1, 65)), 64)
    selected, repeats = fit_repeats(patterns, counts)
    matrix = np.array([np.bincount(pattern, minlength=65)[1:] for pattern in patterns])
    neg_gradient = matrix @ (counts[1:] - repeats @ matrix[selected])
    assert (
        (repeats >= 0).all()
        and neg_gradient.max() < 1e-3
        and abs(neg_gradient[selected]).max() < 1e-3
    )


def test_fitted_patterns_use_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 600, 46: 300}
    assert sum(pattern.repeats for pattern in choose_patterns(histogram, 100)) == 900
    assert (
        sum(pattern.repeats for pattern in best_fit_decreasing(histogram, 100)) > 1000
    )


@pytest.mark.parametrize("longest", [5, 40, 100])
def test_patterns_cover_histogram_exactly(longest):
    rng = random.Random(longest)
    histogram = {length: rng.choice([1, 7, 10**9]) for length in range(1, longest + 1)}
    packed_counts = Counter()
    for parts, repeats in choose_patterns(histogram, 100):
        assert sum(length * count for length, count in parts) <= 100 and repeats > 0
        for length, count in parts:
            packed_counts[length] += count * repeats
    assert packed_counts == histogram


def test_query_packs_all_tokens_with_near_optimal_sequence_count(spark, data_dir):
    tokenizer = Tokenizer.from_file(vocabulary())
    expected = []
    for row in read_input_rows(data_dir):
        ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(end - 1024, 0)
            expected.append(
                (row["doc_id"], piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = sequence_packing(spark, data_dir)
    assert values(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sizes = sequence_sizes(packed_df)
    assert max(sizes) <= 1024 and len(sizes) <= 1.005 * sum(sizes) / 1024


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "the same")] * 40,
        (4, "long " * 5000),
    ]
    pieces_df = tokenize_into_pieces(
        add_conflicting_columns(make_documents_df(spark, rows)),
        vocabulary(),
        end_id=2,
        capacity=16,
    )
    packed_df = pack_pieces(add_conflicting_columns(pieces_df), capacity=16)
    assert max(sequence_sizes(packed_df)) == 16 and set(values(packed_df, "rank")) == {
        "extra"
    }

    unpacked = Counter()
    for sequence in collect_dicts(assemble_sequences(packed_df)):
        parts = np.split(np.frombuffer(sequence["ids"], "<u4"), sequence["offsets"][1:])
        unpacked.update(zip(sequence["doc_ids"], map(bytes, parts)))
    assert unpacked == Counter(values(pieces_df, "doc_id", "ids"))
    assert unpacked[1, b"\2\0\0\0"] == unpacked[2, b"\2\0\0\0"] == 1
    assert pack_pieces(
        tokenize_into_pieces(make_documents_df(spark, []), vocabulary(), 2)
    ).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(pieces_df, capacity=8)
