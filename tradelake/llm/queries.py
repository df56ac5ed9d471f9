"""Entry points that run each corpus operator with production settings, given a Spark session and a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm import chat
from tradelake.llm.exact_dedup import find_exact_duplicates
from tradelake.llm.jaccard_join import find_near_duplicate_groups
from tradelake.llm.language_id import identify_languages, extract_page_evidence
from tradelake.llm.language_model import train_text_model
from tradelake.llm.licenses import distinct_labels, scan_licenses
from tradelake.llm.line_dedup import remove_repeated_runs
from tradelake.llm.mixing import Mix, cyclic_weights, mix_sources
from tradelake.llm.neighbours import nearest_neighbours
from tradelake.llm.packing import pack_pieces, tokenize_into_pieces
from tradelake.llm.suffix_dedup import remove_repeated_passages
from tradelake.sources.tables import table_path

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
QUERY_ID_STRIDE = 100

# DuckDB equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse the turns and loss text back out and return their sizes and hashes."""
    formatted = F.col("formatted")
    template = chat.ChatTemplate()
    parsed = evaluate_once(
        turns=template.parse(formatted),
        trained=chat.extract_loss_text(formatted, F.col("loss_spans"), template),
    )
    serialized_turns = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        chat.format_conversations(turns, template)
        .select("*", parsed)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
            F.length("trained").cast("long").alias("loss_chars"),
            F.sha2("trained", 256).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
            "n_escaped",
            "round_trips",
        )
    )


def deduplicate_lines(documents: DataFrame) -> DataFrame:
    """Keep only the first occurrence of each line, however short, since boilerplate is usually one or two lines."""
    return remove_repeated_runs(documents, min_lines=1)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicate lines removed, and the positions of the removed lines."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with CRC-32 checksums. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY
    )
    pieces = tokenize_into_pieces(
        documents, vocabulary_file, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "ids"
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    pieces = tokenize_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches, labels and highest notice containment score (0 if none)."""
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(distinct_labels(F.col("phrases.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        F.coalesce(F.array_max("notices.containment"), F.lit(0.0)).alias("score"),
    )


def production_mix(documents: DataFrame) -> Mix:
    """Build a corpus-sized mix with source weights cycling through 1, 2, 3 and at most three epochs per source."""
    return mix_sources(
        documents, cyclic_weights(SOURCE_WEIGHTS), share=1.0, max_epochs=3
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    allocations = production_mix(read_corpus_table(spark, data_dir)).taken()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, which is the one with the largest id."""
    duplicates = find_exact_duplicates(
        read_corpus_table(spark, data_dir), keep="largest"
    )
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linked by five-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_STRIDE == 0)
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return per-document counts and a hash of the rest."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_evidence(documents: DataFrame) -> DataFrame:
    """Map documents to the language identification schema, using ``source`` as the URL and ignoring their label."""
    return documents.selectExpr(
        "doc_id", "text", "CAST(NULL AS STRING) AS declared", "source AS url"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and web page. Each row has either a ``doc_id`` or a ``page_id``."""
    documents = read_corpus_table(spark, data_dir)
    pages = read_corpus_table(spark, data_dir, "pages")
    page_evidence = pages.select(
        "page_id", *extract_page_evidence(F.col("html"), F.col("url"))
    )
    evidence = document_evidence(documents).unionByName(
        page_evidence, allowMissingColumns=True
    )
    return identify_languages(
        evidence, train_text_model(documents), carried=("doc_id", "page_id")
    )
