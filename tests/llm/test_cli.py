import os
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import make_documents_df
from tests.support import values
from tradelake.llm.cli import main
from tradelake.llm.queries import VOCABULARY


@pytest.fixture
def command(spark, tmp_path):
    """Provide a helper that runs a CLI command on a DataFrame and returns its output.

    The ``{table}`` placeholder in an option expands to the input path.
    """

    def run_command(name, input_df, *options):
        input_path = str(tmp_path / f"{name}-in")
        output_path = str(tmp_path / f"{name}-out")
        input_df.write.mode("ignore").parquet(input_path)
        main(
            [
                name,
                input_path,
                output_path,
                *(option.format(table=input_path) for option in options),
            ]
        )
        return spark.read.parquet(output_path)

    return run_command


def test_cleaning_commands_can_be_chained(spark, command):
    documents_df = make_documents_df(
        spark, ["a b c d\nmenu", "e f g h\nmenu", "a b c x"]
    )
    cleaned_df = command("cut-lines", documents_df, "--min-lines", "1")
    deduplicated_df = command(
        "drop-near-copies", cleaned_df, "--threshold", "0.5", "--shingle-words", "1"
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (0, "a b c d\nmenu"),
        (1, "e f g h"),
    ]


def test_reports_duplicates_repeated_passages_and_licenses(spark, command):
    documents_df = make_documents_df(
        spark,
        ["Released under the MIT License", "Released under the MIT License", "other"],
    )
    assert values(
        command("find-copies", documents_df, "--keep", "largest"), "keep_id"
    ) == [1, 1, 2]
    assert values(
        command("cut-passages", documents_df, "--min-bytes", "16").filter(
            "length(kept) = 0"
        ),
        "doc_id",
    ) == [1]
    assert values(
        command("scan-licenses", documents_df).filter("labels = array('mit')"), "doc_id"
    ) == [0, 1]


def test_mixes_by_source_weight_and_packs_output(spark, command):
    documents_df = make_documents_df(
        spark, [(doc_id, "the", "ab"[doc_id % 2]) for doc_id in range(4)]
    )
    mixed_df = command("mix", documents_df, "--weights", "a=3", "--others", "1")
    assert Counter(values(mixed_df, "source")) == {"a": 3, "b": 1}
    vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    packed_df = command(
        "pack",
        mixed_df,
        "--vocabulary",
        vocabulary_path,
        "--end-id",
        "2",
        "--tokens",
        "4",
    )
    assert [
        np.frombuffer(row.ids, "<u4")[1::2].tolist() for row in packed_df.collect()
    ] == [[2, 2], [2, 2]]


def test_identifies_page_language_from_text(spark, command):
    # Two synthetic languages. The pages also serve as the labelled training data.
    rows = [(1, "la mi la mi", "xx"), (2, "zok tuk zok", "yy")]
    pages_df = spark.createDataFrame(rows, "page_id long, text string, lang string")
    pages_df = pages_df.selectExpr(
        "*", "'<p>' || text || '</p>' AS html", "'https://example.org/' AS url"
    )
    predictions_df = command("identify-languages", pages_df, "--labelled", "{table}")
    assert values(predictions_df, "page_id", "language") == [(1, "xx"), (2, "yy")]


def test_search_returns_nearest_neighbors(spark, command):
    vectors_df = spark.createDataFrame(
        [(1, [1.0]), (2, [2.0]), (3, [9.0])], "vec_id long, embedding array<double>"
    )
    neighbors_df = command("search", vectors_df, "--queries", "{table}", "--k", "1")
    assert values(neighbors_df, "query_id", "vec_id") == [(1, 2), (2, 1), (3, 2)]


def test_does_not_overwrite_existing_output(spark, command):
    # Synthetic chat turn.
    turns_df = spark.createDataFrame(
        [(1, 0, "user", "hi")], "conv_id long, turn int, role string, text string"
    )
    assert values(command("format-chats", turns_df), "formatted") == [
        "<|im_start|>user\nhi<|im_end|>\n"
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        command("format-chats", turns_df)
