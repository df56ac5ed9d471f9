import random

import pytest

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    uses_python_workers,
    read_input_rows,
)
from tests.support import collect_dicts, values
from tradelake.llm.line_dedup import remove_repeated_runs
from tradelake.llm.queries import line_dedup


def brute_force_line_dedup(texts, min_lines, min_chars, max_run_lines=12):
    """Yield each text deduplicated by checking every run of lines against all earlier runs."""
    seen = set()
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + max_run_lines, len(non_blank)) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if run in seen and (
                    len(run) >= min_lines or sum(map(len, run)) >= min_chars
                ):
                    removed.update(
                        range(
                            non_blank[start][0],
                            non_blank[end][0] if end < len(non_blank) else len(lines),
                        )
                    )
                seen.add(run)
        yield "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )


def test_removes_duplicate_runs_and_paragraphs_but_keeps_short_duplicates(spark):
    paragraph = "p" * 200
    texts = [
        f"a\nb\nc\nd\n{paragraph}",
        "x\n b\r\n\nc\nd\ny",
        f"a\nb\nz\n{paragraph}\n{paragraph[1:]}\n",
    ]
    result = remove_repeated_runs(make_documents_df(spark, texts))
    assert values(result, "doc_id", "text", "n_lines", "n_removed") == [
        (0, texts[0], 5, 0),
        (1, "x\ny", 6, 4),
        (2, f"a\nb\nz\n{paragraph[1:]}\n", 6, 1),
    ]
    assert collect_dicts(result.filter("doc_id = 1"))[0]["removed_runs"] == [
        {"start": 1, "end": 5}
    ]
    assert not uses_python_workers(result)


@pytest.mark.parametrize("min_lines, min_chars", [(1, 200), (3, 9), (5, 14)])
def test_removes_all_duplicate_runs(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["", " ", "a", "b", "c ", "c", "dd", "eeee", "fffff", "g" * 9]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 13))) for _ in range(300)]
    result = remove_repeated_runs(make_documents_df(spark, texts), min_lines, min_chars)
    assert values(result, "doc_id", "text") == list(
        enumerate(brute_force_line_dedup(texts, min_lines, min_chars))
    )


def test_query_matches_brute_force(spark, data_dir):
    ids, texts = zip(
        *sorted((row["doc_id"], row["text"]) for row in read_input_rows(data_dir))
    )
    assert values(line_dedup(spark, data_dir), "doc_id", "text") == list(
        zip(ids, brute_force_line_dedup(texts, 1, 200))
    )


def test_query_keeps_only_first_occurrence_of_short_lines(spark, tmp_path):
    first_text = "Menu\nSearch\nbody\n*"
    texts = [
        first_text,
        *(f"Menu\nSearch\nbody {n}\n*" for n in range(30)),
        "twice\nbetween\ntwice",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [first_text, *(f"body {n}" for n in range(30)), "twice\nbetween"]
    assert values(line_dedup(spark, str(tmp_path)), "doc_id", "text") == list(
        enumerate(expected)
    )


def test_handles_edge_case_rows(spark):
    run = "a\nb\nc"
    long_text = "\n".join(map(str, range(30_000)))
    rows = [
        (None, run),
        (5, run),
        (5, run),
        (1, None),
        (2, ""),
        (7, long_text),
        (8, long_text + "\nend"),
        (9, "x\n" * 5000),
    ]
    result = remove_repeated_runs(
        add_conflicting_columns(make_documents_df(spark, rows))
    )
    assert values(result, "doc_id", "text", "n_removed", "row") == [
        (None, "", 3, "extra"),
        (1, None, 0, "extra"),
        (2, "", 0, "extra"),
        (5, run, 0, "extra"),
        (5, run, 0, "extra"),
        (7, long_text, 0, "extra"),
        (8, "end", 30_000, "extra"),
        (9, "x", 5000, "extra"),
    ]
    assert remove_repeated_runs(make_documents_df(spark, [])).isEmpty()
