import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import add_conflicting_columns, make_documents_df
from tests.support import values
from tradelake.llm.frames import stored


def generate_text(seed, num_words=120):
    """Generate deterministic text in a synthetic language."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["la", "mi", "so", "ru", "ke"], k=4))
        for _ in range(num_words)
    )


def test_each_stage_processes_previous_stage_output(spark):
    rows = [
        (1, generate_text(1), "a", "xx"),
        (2, generate_text(1), "a", "xx"),
        (3, f"{generate_text(3)}\n{generate_text(1)}", "a", None),
        (4, generate_text(1) + " lami", "a", "xx"),
        (5, "1234 ...", "a", "xx"),
        (6, None, "a", "xx"),
        (7, generate_text(7, 60), None, "xx"),
        (None, generate_text(8), "a", "xx"),
    ]
    docs = add_conflicting_columns(make_documents_df(spark, rows))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = stored(stage(spark, docs, ""))
    assert [df.columns for df in stage_outputs.values()][:-1] == [
        corpus_pipeline.DOCUMENT_COLUMNS
    ] * 4
    assert values(stage_outputs["language_id"], "doc_id") == [None, 1, 2, 3, 4, 7]
    assert values(stage_outputs["line_dedup"], "doc_id") == [None, 1, 3, 4, 7]
    assert values(
        stage_outputs["line_dedup"].filter("doc_id = 3"), "text", "n_chars"
    ) == [(generate_text(3), len(generate_text(3)))]
    assert values(stage_outputs["jaccard_join"], "doc_id") == [None, 1, 3, 7]
    assert Counter(values(stage_outputs["source_mix"], "source")) == {"a": 2, None: 3}
    assert values(docs.filter("piece = 0"), "doc_id") == values(
        stage_outputs["source_mix"], "doc_id"
    )


def test_keeps_short_duplicate_line_only_in_first_document(spark):
    texts = [f"{generate_text(seed, 10)}\nBack to top" for seed in range(30)]
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, make_documents_df(spark, [*texts, "Back to top"]), ""
    )
    expected = [texts[0], *(generate_text(seed, 10) for seed in range(1, 30))]
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == [
        (n, text, len(text)) for n, text in enumerate(expected)
    ]


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
