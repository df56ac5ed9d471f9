"""Tests for language identification. The sites and pages defined here are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    add_conflicting_columns,
    make_documents_df,
    read_input_rows,
)
from tests.support import collect_dicts, make_df, values
from tradelake.llm.language_id import identify_languages, extract_page_evidence
from tradelake.llm.language_model import train_text_model
from tradelake.llm.queries import document_evidence, language_id, read_corpus_table
from tradelake.schemas import LONG, STRING, schema

EVIDENCE_SCHEMA = schema(doc_id=LONG, text=STRING, url=STRING, declared=STRING)
# Two toy languages in which the word "hotel" is equally likely.
GERMAN = "schön und gut " * 9
FRENCH = "voilà les eau " * 9
EITHER = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    return train_text_model(
        make_documents_df(
            spark, [(0, GERMAN + EITHER, None, "de"), (1, FRENCH + EITHER, None, "fr")]
        )
    )


def evidence(spark, rows):
    return make_df(
        spark, EVIDENCE_SCHEMA, [dict(zip(EVIDENCE_SCHEMA.names, row)) for row in rows]
    )


def test_resolves_ambiguous_text_by_host_domain_suffix_and_declared_language(
    spark, model
):
    background_rows = [
        *[(0, GERMAN, "https://www.stadt.ch/a", "de")] * 40,
        *[(0, FRENCH, "https://romand.stadt.ch/b", "fr")] * 15,
        *[(0, FRENCH, f"http://site{n}.co.be", None) for n in range(20)],
    ]
    test_rows = [
        (1, EITHER, "HTTP://user@Romand.Stadt.ch:80/x", None),
        (2, EITHER, "//new.stadt.ch", None),
        (3, EITHER, "unseen.co.be", None),
        (4, EITHER, "unseen.org", "FR-ca"),
        (5, EITHER, "other.net", "de"),
        (6, GERMAN, "romand.stadt.ch", "fr"),
    ]
    result_df = identify_languages(
        evidence(spark, background_rows + test_rows), model
    ).filter("doc_id > 0")
    assert dict(values(result_df, "doc_id", "language")) == {
        1: "fr",
        2: "de",
        3: "fr",
        4: "fr",
        5: "de",
        6: "de",
    }


def test_language_tag_declared_by_all_pages_is_uninformative(spark, model):
    rows = [
        *[(0, GERMAN, "a.org", "de")] * 100,
        *[(0, FRENCH, "b.org", "de")] * 100,
        (1, EITHER, "c.org", "de"),
    ]
    [prediction] = collect_dicts(
        identify_languages(evidence(spark, rows), model).filter("doc_id = 1")
    )
    assert (
        prediction["confidence"] == pytest.approx(0.52, abs=0.01)
        and not prediction["kept"]
    )


def test_extracts_declared_language_and_strips_html(spark):
    html = "<HTML dir=ltr xml:lang='fr-CA'><script>a='</p>'</script><nav>menu</nav><!-- x --><p>les&nbsp;eau<style>p{"
    [page] = collect_dicts(
        spark.range(1).select(extract_page_evidence(F.lit(html), F.lit("u")))
    )
    assert (page["text"].split(), page["declared"]) == (["les", "eau"], "fr")


def test_held_out_documents_meet_accuracy_and_retention_thresholds(spark, data_dir):
    documents_df = read_corpus_table(spark, data_dir)
    trained_model = train_text_model(
        documents_df.filter("doc_id % 2 = 0"), rows_per_language=40
    )
    held_out_df = documents_df.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        document_evidence(held_out_df), trained_model
    ).join(held_out_df, "doc_id")
    accuracy, retention_rate = predictions_df.selectExpr(
        "avg(int(language = lang))", "avg(int(kept))"
    ).first()
    assert accuracy >= 0.97 and retention_rate >= 0.98


@pytest.mark.parametrize("in_training", [0, 1, 3])
def test_rejects_mislabelled_text_even_if_in_training_data(spark, in_training):
    # A synthetic, deliberately mislabelled sentence and two duplicates of it.
    foreign_text = "сегодня в городе идёт тёплый дождь"
    mislabelled_rows = [
        (2, foreign_text, None, "de"),
        (3, foreign_text, None, "fr"),
        (4, f"{foreign_text.upper()}, 12!", None, "de"),
    ]
    german_rows = [(0, GERMAN, None, "de"), (1, GERMAN + EITHER, None, "de")]
    trained_model = train_text_model(
        make_documents_df(spark, german_rows + mislabelled_rows[:in_training])
    )
    result_df = identify_languages(
        document_evidence(make_documents_df(spark, german_rows + mislabelled_rows)),
        trained_model,
    )
    assert values(result_df, "doc_id", "language", "kept") == [
        *((doc_id, "de", True) for doc_id in (0, 1)),
        *((doc_id, "und", False) for doc_id in (2, 3, 4)),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_trusts_label_when_language_has_one_distinct_text(spark, copies):
    # A synthetic, deliberately mislabelled sentence.
    mislabelled_row = (2, "сегодня в городе идёт тёплый дождь", None, "de")
    german_rows = [(0, GERMAN, None, "de"), (1, GERMAN + EITHER, None, "de")]
    documents_df = make_documents_df(
        spark, [*german_rows, mislabelled_row, *[(3, FRENCH, None, "fr")] * copies]
    )
    result_df = identify_languages(
        document_evidence(documents_df), train_text_model(documents_df)
    )
    assert values(result_df, "doc_id", "language", "kept") == [
        *((doc_id, "de", True) for doc_id in (0, 1)),
        (2, "und", False),
        *[(3, "fr", True)] * copies,
    ]


def test_query_classifies_every_document_and_page(spark, data_dir):
    predictions = collect_dicts(language_id(spark, data_dir))
    for table, key in (("documents", "doc_id"), ("pages", "page_id")):
        classified_ids = sorted(row[key] for row in predictions if row[key] is not None)
        assert classified_ids == sorted(
            row[key] for row in read_input_rows(data_dir, table)
        )
    pages = [row for row in predictions if row["page_id"] is not None]
    assert sum(
        row["language"] == row["declared_language"] for row in pages
    ) >= 0.95 * len(pages)


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 7"),
        (4, "你好世界"),
        (None, FRENCH),
        *[(5, GERMAN * 9000)] * 2,
    ]
    result_df = identify_languages(
        add_conflicting_columns(evidence(spark, rows)), model, wanted=["de"]
    )
    assert values(result_df, "doc_id", "language", "kept") == [
        (None, "fr", False),
        *((doc_id, "und", False) for doc_id in (1, 2, 3, 4)),
        *[(5, "de", True)] * 2,
    ]
    assert values(
        identify_languages(evidence(spark, [(1, EITHER)]), model),
        "language",
        "confidence",
    ) == [("de", 0.5)]
    assert identify_languages(evidence(spark, []), model).isEmpty()


def test_language_is_undetermined_without_labels(spark):
    documents_df = make_documents_df(spark, [GERMAN])
    result_df = identify_languages(
        document_evidence(documents_df), train_text_model(documents_df)
    )
    assert values(result_df, "language", "confidence", "kept") == [("und", 0, False)]
