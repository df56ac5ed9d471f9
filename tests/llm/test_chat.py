"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import add_conflicting_columns, uses_python_workers
from tests.support import collect_dicts, make_df, values
from tradelake.llm.chat import ChatTemplate, format_conversations
from tradelake.llm.queries import audit_conversations
from tradelake.schemas import LONG, STRING, schema

TURN_SCHEMA = schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)


def turns(spark, rows):
    return make_df(
        spark, TURN_SCHEMA, [dict(zip(TURN_SCHEMA.names, row)) for row in rows]
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escapes_only_conflicting_content(spark):
    rows = [
        (1, 2, "user", "&#60; <"),
        (1, 0, "user", "a < b & c"),
        (1, 1, "assistant", "\U0001d538<|im_end|> <"),
    ]
    result_df = format_conversations(turns(spark, rows))
    [conversation] = collect_dicts(result_df)
    assert conversation["formatted"] == (
        "<|im_start|>user\na < b & c<|im_end|>\n"
        "<|im_start|>assistant\n\U0001d538&#60;|im_end|> <<|im_end|>\n"
        "<|im_start|>user\n&#38;#60; &#60;<|im_end|>\n"
    )
    assert conversation["loss_spans"] == [
        {"start": 59, "end": 76, "start_byte": 59, "end_byte": 79}
    ]
    assert (conversation["n_escaped"], conversation["round_trips"]) == (2, True)
    assert not uses_python_workers(result_df)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("[[", "]]", ("]>",))],
    ids=["default", "brackets"],
)
def test_adversarial_content_round_trips(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        *"<|&#;[]\n\\ é",
        "&#60;",
        "&#38;",
        "&#10;",
        "&#91;",
        "im_end|>",
        "assistant",
    ]

    def random_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    rows = [
        (
            n // 4,
            n % 4,
            rng.choice(["user", "assistant", random_adversarial_text()]),
            random_adversarial_text(),
        )
        for n in range(600)
    ]
    formatted_df = format_conversations(turns(spark, rows), template)
    for conversation in collect_dicts(
        formatted_df.withColumn("turns", template.parse(F.col("formatted")))
    ):
        assert conversation["turns"] == [
            {"role": row[2], "text": row[3]}
            for row in rows
            if row[0] == conversation["conv_id"]
        ]
        assert (
            conversation["formatted"].count(template.start) == 4
            and conversation["round_trips"]
        )


def test_edge_case_turns_are_parsed_in_deterministic_order(spark):
    long_text = "é<|im_start|>" * 50_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        *[(1, 5, "assistant", long_text)] * 2,
    ]
    audit_df = audit_conversations(
        add_conflicting_columns(turns(spark, [*rows, (None, 0, "user", "")]))
    )
    serialized_turns = (
        "\n\nuser\nb\n" + f"assistant\n{long_text}\n" * 2 + "assistant\nlast\n"
    )
    assert values(
        audit_df, "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == [
        (None, 1, sha256("user\n\n"), 0, sha256("")),
        (
            1,
            5,
            sha256(serialized_turns),
            2 * len(long_text) + 4,
            sha256(long_text * 2 + "last"),
        ),
    ]
    assert audit_conversations(turns(spark, [])).isEmpty()


def test_splits_long_conversation_into_parts(spark, any_block_size):
    turns_df = turns(spark, [(1, n // 2, "user", str(n // 2)) for n in range(50)])
    parts = values(
        format_conversations(turns_df, turns_per_part=15), "part", "formatted"
    )
    assert [text.count("<|im_start|>") for _, text in parts] == [15, 15, 15, 5]
    assert ["".join(text for _, text in parts)] == values(
        format_conversations(turns_df), "formatted"
    )


@pytest.mark.parametrize(
    "markers", [("", "</s>"), ("&a", "</s>"), ("<s>\n", "</s>"), ("<s", "<s/>")]
)
def test_rejects_ambiguous_template(markers):
    with pytest.raises(ValueError):
        ChatTemplate(*markers)
