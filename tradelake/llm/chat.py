"""Chat template formatting with round-trip validation, using only built-in Spark functions.

    conversation = turn*
    turn         = START role "\\n" text END "\\n"

Each turn is rendered, parsed back and compared with its source. On a mismatch, it is retried with stricter
escaping. Ordinary content is therefore left unchanged, and no content can inject a turn.
"""

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm.frames import bind_once, text_or_empty
from tradelake.operators.ordering import with_running_aggregates, total

_ESCAPE_ALPHABET = "&#;0123456789"
_TURN_ORDER = ["unnumbered", "turn", "role", "text"]


@dataclass(frozen=True)
class ChatTemplate:
    """The start and end markers of a turn, plus other reserved control strings that must be escaped in content.

    Escaping uses numeric character references: ``<|im_end|>`` in a text becomes ``&#60;|im_end|>``.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if any(
            not control or "\n" in control or control[0] in _ESCAPE_ALPHABET
            for control in self.controls
        ):
            raise ValueError(
                f"a control string must be one line that starts with none of {_ESCAPE_ALPHABET}"
            )
        if self.start in self.end:
            raise ValueError("the end marker may not hold the start marker")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings: the start marker, the end marker and the reserved strings."""
        return self.start, self.end, *self.reserved

    @property
    def initials(self) -> list[str]:
        """The distinct first characters of the control strings, sorted."""
        return sorted({control[0] for control in self.controls})

    def render(self, turn: Column) -> Column:
        """Render one turn whose ``role`` and ``text`` are already escaped."""
        return F.concat(
            F.lit(self.start),
            turn["role"],
            F.lit("\n"),
            turn["text"],
            F.lit(self.end + "\n"),
        )

    def parse(self, formatted: Column) -> Column:
        """Parse text into unescaped turns. Malformed turns are null; content before any turn makes the result null."""
        terminator = self.end + "\n"

        def parse_body(body: Column) -> Column:
            is_valid = reduce(
                lambda acc, control: acc & ~body.contains(control),
                self.controls,
                body.contains("\n"),
            )
            role = F.substring_index(body, "\n", 1)
            text = F.substr(body, F.instr(body, "\n") + 1)
            return F.when(
                is_valid, _turn_struct(self.unescape(role), self.unescape(text))
            )

        def parse_segment(segment: Column) -> Column:
            return F.when(
                segment.endswith(terminator),
                bind_once(
                    F.left(segment, F.length(segment) - len(terminator)), parse_body
                ),
            )

        def parse_segments(segments: Column) -> Column:
            return F.when(
                segments[0] == "",
                F.transform(F.slice(segments, 2, F.size(segments)), parse_segment),
            )

        return bind_once(F.split(formatted, re.escape(self.start)), parse_segments)

    def unescape(self, content: Column) -> Column:
        """Restore escaped content to its original form."""
        return _replace_all(
            content, {_escape_match(char): char for char in (*self.initials, "\n", "&")}
        )

    def settle(self, turn: Column) -> Column:
        """Escape a turn at the lowest level that round-trips, and add that ``level`` as a field.

        Level 0 changes nothing, level 1 escapes control strings, and level 2 escapes every special character.
        """
        targets_by_level = [(), self.controls, ("&", *self.initials)]

        def try_escape(level: int) -> Column:
            text_escapes = {
                target: _escape_match(target) for target in targets_by_level[level]
            }
            role_escapes = {**text_escapes, "\n": _escape_match("\n")} if level else {}
            escaped = _turn_struct(
                _replace_all(turn["role"], role_escapes),
                _replace_all(turn["text"], text_escapes),
            )
            return F.when(
                self.parse(self.render(escaped)) == F.array(turn),
                escaped.withField("level", F.lit(level)),
            )

        return F.coalesce(
            *map(try_escape, range(len(targets_by_level))),
            F.raise_error("the template cannot express a turn"),
        )


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one training text per conversation.

    Returns ``conv_id``, ``part``, ``formatted``, ``loss_spans``, ``n_escaped`` (the number of escaped turns) and
    ``round_trips`` (whether the formatted text parses back to its source turns). Each turn by a trained role gets a
    loss span over its text: ``start`` and ``end`` in code points, and ``start_byte`` and ``end_byte`` in UTF-8 bytes.
    Offsets are zero-based and end-exclusive.

    A task holds at most one output row's worth of a conversation. ``turns_per_part`` limits that size by splitting
    longer conversations into numbered parts, which are rendered in parallel. If it is unset, ``part`` is 0.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces empty output.
    """
    source_df = turns_df.select(
        "conv_id",
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    if turns_per_part:
        numbered_df = with_running_aggregates(
            source_df, ["conv_id"], _TURN_ORDER, before={"earlier": total(F.lit(1))}
        )
        source_df = numbered_df.withColumn(
            "part", F.floor(F.col("earlier") / turns_per_part)
        )
    else:
        source_df = source_df.withColumn("part", F.lit(0).cast("long"))

    escaped_df = source_df.select(
        "*",
        evaluate_once(safe=template.settle(_turn_struct(F.col("role"), F.col("text")))),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(*_TURN_ORDER)
    rendered_turn = F.struct(
        F.row_number().over(turn_window).alias("number"),
        template.render(F.col("safe")).alias("rendered"),
        F.when(
            F.col("role").isin(*trained_roles), _text_span(template, turn_window)
        ).alias("loss"),
        F.xxhash64("role", "text").alias("source"),
    )
    conversations_df = (
        escaped_df.withColumn("piece", rendered_turn)
        .groupBy("conv_id", "part")
        .agg(
            F.sort_array(F.collect_list("piece")).alias("pieces"),
            F.count_if(F.col("safe.level") > 0).alias("n"),
        )
        .withColumn("formatted", F.array_join("pieces.rendered", ""))
    )
    parsed_hashes = F.transform(
        template.parse(F.col("formatted")),
        lambda turn: F.xxhash64(turn["role"], turn["text"]),
    )
    return conversations_df.select(
        "conv_id",
        "part",
        "formatted",
        F.array_compact("pieces.loss").alias("loss_spans"),
        F.col("n").alias("n_escaped"),
        parsed_hashes.eqNullSafe(F.col("pieces.source")).alias("round_trips"),
    )


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the training target: the unescaped text of all loss spans, concatenated without a separator."""

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            content = F.substr(
                encoded, span["start_byte"] + 1, span["end_byte"] - span["start_byte"]
            )
            return template.unescape(content.cast("string"))

        return F.array_join(F.transform(loss_spans, extract_span), "")

    return bind_once(formatted.cast("binary"), concat_spans)


def _text_span(template: ChatTemplate, turn_window: Window) -> Column:
    """Compute the character and byte offsets of ``safe.text`` within the formatted conversation."""
    running_window = turn_window.rowsBetween(Window.unboundedPreceding, 0)
    fields = []
    for length_func, suffix in ((F.length, ""), (F.octet_length, "_byte")):
        end = F.sum(length_func(template.render(F.col("safe")))).over(
            running_window
        ) - length_func(F.lit(template.end + "\n"))
        fields += [
            (end - length_func("safe.text")).cast("int").alias(f"start{suffix}"),
            end.cast("int").alias(f"end{suffix}"),
        ]
    return F.struct(*fields)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _escape_match(target: str) -> str:
    return f"&#{ord(target[0])};{target[1:]}"


def _replace_all(content: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)),
        replacements.items(),
        content,
    )
