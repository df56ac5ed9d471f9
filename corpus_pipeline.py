"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last return the documents schema. ``run`` materializes each stage's output to shared storage before the next stage
reads it, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.llm import queries
from tradelake.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    wrap_rows_with_key,
    stored,
)
from tradelake.llm.jaccard_join import drop_near_copies
from tradelake.llm.language_id import identify_languages
from tradelake.llm.language_model import train_text_model
from tradelake.llm.packing import pack_pieces

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the languages learned from the labelled rows.

    Documents whose text is null, empty or has no letters are dropped. If no row is labelled, all rows are dropped.
    Remaining rows are unchanged, including duplicates and rows with a null id, label or source. As in every stage,
    extra columns are dropped.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    evidence_df = queries.document_evidence(docs).select("*", *document_key())
    predictions_df = identify_languages(
        evidence_df, train_text_model(docs), carried=DOCUMENT_KEY_COLUMNS
    )
    rejected_keys_df = stored(
        predictions_df.filter("NOT kept").select(DOCUMENT_KEY_COLUMNS)
    )
    return (
        wrap_rows_with_key(docs)
        .join(rejected_keys_df, DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, then drop documents left blank and recompute ``n_chars``.

    A document with no lines removed is kept, even if its text is null or empty. Duplicate rows get the same result.
    """
    deduplicated_df = queries.deduplicate_lines(docs.select(DOCUMENT_COLUMNS))
    retained_df = deduplicated_df.filter(
        (F.col("n_removed") == 0) | F.col("text").rlike(r"\S")
    )
    return retained_df.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Rows with no words or a null id are never grouped."""
    return drop_near_copies(docs.select(DOCUMENT_COLUMNS))


def mix_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times with its original id.

    Documents with no words are never sampled. A null source is treated as a separate source.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return queries.production_mix(docs).rows(docs).select(DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its token ``ids`` and sequence position.

    Every copy of a repeated document is packed. Null or empty text produces only the end-of-document token.
    """
    return pack_pieces(queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_near_copies),
    ("source_mix", mix_to_source_weights),
    ("sequence_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = queries.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
