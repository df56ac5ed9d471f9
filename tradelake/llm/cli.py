"""Command-line interface for the corpus operators. Each command reads a Parquet table and writes to a new directory.

The cleaning and mixing commands output documents, so they can be chained.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tradelake.llm import queries
from tradelake.llm.chat import format_conversations
from tradelake.llm.exact_dedup import find_exact_duplicates
from tradelake.llm.jaccard_join import drop_near_copies
from tradelake.llm.language_id import identify_languages, extract_page_evidence
from tradelake.llm.language_model import train_text_model
from tradelake.llm.licenses import scan_licenses
from tradelake.llm.line_dedup import remove_repeated_runs
from tradelake.llm.mixing import mix_sources, named_weights
from tradelake.llm.neighbours import nearest_neighbours
from tradelake.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tradelake.llm.suffix_dedup import remove_repeated_passages
from tradelake.session import build_session

Command = Callable[[DataFrame, Namespace], DataFrame]

_COMMANDS: dict[str, tuple[Command, dict[str, dict]]] = {}


def _command(name: str, **options: dict) -> Callable[[Command], Command]:
    """Register a function as the subcommand ``name`` with the given options. Its docstring becomes the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _parse_source_weight(arg: str) -> tuple[str, float]:
    source, weight = arg.rsplit("=", 1)
    return source, float(weight)


@_command(
    "identify-languages",
    labelled={"required": True, "help": "Parquet table of text and lang to learn from"},
)
def _identify_languages(df: DataFrame, args: Namespace) -> DataFrame:
    """Identify the language of each document, or of each web page if the table has an html column."""
    model = train_text_model(df.sparkSession.read.parquet(args.labelled))
    if "html" in df.columns:
        return identify_languages(
            df.select("page_id", *extract_page_evidence(df.html, df.url)),
            model,
            ["page_id"],
        )
    return identify_languages(queries.document_evidence(df), model)


@_command(
    "find-copies", keep={"choices": ["smallest", "largest"], "default": "smallest"}
)
def _find_exact_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Find documents with identical text and report which one to keep from each group."""
    return find_exact_duplicates(documents, args.keep)


@_command(
    "cut-lines",
    min_lines={"type": int, "default": 3},
    min_chars={"type": int, "default": 200},
)
def _deduplicate_lines(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove repeated runs of lines from the documents, keeping the first occurrence."""
    return remove_repeated_runs(documents, args.min_lines, args.min_chars)


@_command(
    "drop-near-copies",
    threshold={"type": float, "default": 0.8},
    shingle_words={"type": int, "default": 5},
)
def _drop_near_duplicates(documents: DataFrame, args: Namespace) -> DataFrame:
    """Keep only the first document in each group of near-duplicates."""
    return drop_near_copies(
        documents, threshold=args.threshold, shingle_words=args.shingle_words
    )


@_command("cut-passages", min_bytes={"type": int, "default": 50})
def _deduplicate_passages(documents: DataFrame, args: Namespace) -> DataFrame:
    """Remove passages that appear in an earlier document and write each document's remaining bytes."""
    return remove_repeated_passages(documents, args.min_bytes)


@_command("scan-licenses", threshold={"type": float, "default": 0.8})
def _scan_licenses(documents: DataFrame, args: Namespace) -> DataFrame:
    """List the licence phrases and notices in each document."""
    return scan_licenses(documents, threshold=args.threshold)


@_command(
    "search",
    queries={"required": True, "help": "Parquet table of vectors"},
    k={"type": int, "default": 10},
)
def _search(vectors: DataFrame, args: Namespace) -> DataFrame:
    """Find the nearest neighbours of each query vector, excluding the vector with the same id."""
    return nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(args.queries), args.k
    )


@_command(
    "mix",
    weights={
        "type": _parse_source_weight,
        "nargs": "+",
        "required": True,
        "metavar": "SOURCE=WEIGHT",
    },
    others={
        "type": float,
        "default": 0.0,
        "help": "weight of each source that is not named (default: none)",
    },
    share={
        "type": float,
        "default": 1.0,
        "help": "size of the mix as a multiple of the input's",
    },
    max_epochs={"type": int, "default": 3},
)
def _mix(documents: DataFrame, args: Namespace) -> DataFrame:
    """Sample documents to match the source weights, writing one row each time a document is sampled."""
    weighting = named_weights(dict(args.weights), args.others)
    return mix_sources(documents, weighting, args.share, args.max_epochs).rows(
        documents
    )


@_command(
    "format-chats",
    turns_per_part={"type": int, "help": "cut longer conversations (default: never)"},
)
def _format_chats(turns: DataFrame, args: Namespace) -> DataFrame:
    """Render each conversation as a training text with its loss spans."""
    return format_conversations(turns, turns_per_part=args.turns_per_part)


@_command(
    "pack",
    vocabulary={"required": True, "help": "vocabulary file of the tokenizers library"},
    end_id={"type": int, "required": True, "help": "token id that ends a document"},
    tokens={"type": int, "default": queries.SEQUENCE_TOKENS},
)
def _pack(documents: DataFrame, args: Namespace) -> DataFrame:
    """Tokenize the documents and write one row of token ids per training sequence."""
    pieces = tokenize_into_pieces(documents, args.vocabulary, args.end_id, args.tokens)
    return assemble_sequences(pack_pieces(pieces, args.tokens))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Fails if the output directory exists, so results are never overwritten."""
    parser = ArgumentParser(
        prog="tradelake.llm",
        description="Spark jobs that turn a corpus into training data.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("table", help="Parquet table to read")
        subparser.add_argument("out", help="new folder for the result, as Parquet")
        for option, settings in options.items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **settings)
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    args.run(spark.read.parquet(args.table), args).write.parquet(args.out)
