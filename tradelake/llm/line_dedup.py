"""Deduplication of repeated runs of lines by winnowing. Uses only built-in Spark functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum line hash in each window as a fingerprint, so
identical windows always share a fingerprint. Occurrences are joined on fingerprint, and each match is extended in both
directions to the windows that selected it. These windows are compared by grouping rather than pairwise, so even a
line found in a third of all documents costs only one row per occurrence, and no earlier duplicate is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.columns import evaluate_once
from tradelake.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    span_gaps,
    wrap_rows_with_key,
    merged,
    span,
    stored,
    bind_once,
    text_or_empty,
)
from tradelake.operators.joins import join_lookup


def remove_repeated_runs(
    documents: DataFrame, min_lines: int = 3, min_chars: int = 200
) -> DataFrame:
    """Remove runs of lines that already occur under a lower ``doc_id`` or earlier in the same ``text``.

    A run qualifies once it has ``min_lines`` lines or ``min_chars`` characters, so a repeated paragraph is removed but
    a single "Thank you." is kept; ``min_lines=1`` removes every duplicate line. Lines are split on line feeds, trimmed
    of spaces, tabs and carriage returns, and compared using 96 bits of hash. Blank lines neither count towards nor
    break a run, and are kept or removed with the preceding line. Runs are detected on the original input and may
    overlap. The first occurrence of a line is always kept.

    Returns every input row with the deduplicated ``text``, plus ``n_lines``, ``n_removed`` and ``removed_runs``
    (0-based ``start`` and exclusive ``end`` line). These overwrite input columns of the same name; all others pass
    through. Null and empty texts are unchanged and have no lines. Null ids sort last. Duplicate rows are treated as
    one document and get the same result, and different texts with the same id are ordered by hash. Empty input
    produces empty output.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be positive")
    duplicates = _find_duplicate_windows(
        stored(_fingerprint_windows(documents, min_lines, min_chars))
    )
    doc_windows = duplicates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("lines")).alias("windows")
    )
    runs = stored(
        doc_windows.select(
            *DOCUMENT_KEY_COLUMNS, merged(F.col("windows")).alias("runs")
        )
    )

    text = F.col("row.text")
    removed = F.coalesce("runs", F.array())

    def rebuild_text(lines: Column) -> Column:
        return F.array_join(
            F.flatten(
                F.transform(
                    span_gaps(removed, F.size(lines)), lambda gap: _part(lines, gap)
                )
            ),
            "\n",
        )

    cleaned = (
        F.col("row")
        .withField(
            "text",
            F.when(
                F.size(removed) > 0, bind_once(F.split(text, "\n"), rebuild_text)
            ).otherwise(text),
        )
        .withField(
            "n_lines",
            F.when(text != "", F.size(F.split(text, "\n"))).otherwise(0).cast("long"),
        )
        .withField(
            "n_removed",
            F.aggregate(
                removed, F.lit(0).cast("long"), lambda acc, run: acc + _length(run)
            ),
        )
        .withField("removed_runs", removed)
    )
    # Use a sort-merge join, not a broadcast: the runs grow with the corpus and far exceed their stored size in memory.
    return (
        wrap_rows_with_key(documents)
        .join(runs.hint("merge"), DOCUMENT_KEY_COLUMNS, "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _fingerprint_windows(
    documents: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return a row for each line that is a window minimum, with its ``fingerprint`` and its windows as ``extensions``.

    A window is the shortest qualifying run starting at a given line. Any longer run is a union of such windows and
    the shortest qualifying run ending at its last line, so runs of that kind are treated as windows too.
    """
    hashes, checksums, line_numbers, char_counts = map(
        F.col, ("hashes", "checks", "numbers", "chars")
    )

    def describe_line(line: Column, line_number: Column) -> Column:
        def build_struct(content: Column) -> Column:
            digests = F.xxhash64(content).alias("hash"), F.crc32(content).alias("check")
            return F.struct(
                *digests, line_number.alias("number"), F.length(content).alias("chars")
            )

        return bind_once(F.btrim(line, F.lit(" \t\r")), build_struct)

    def find_windows(pos: Column) -> Column:
        """Return the windows in which the line at ``pos`` has the leftmost minimum hash."""

        def get_extent(step: int, is_min) -> Column:
            stops = [
                ~F.coalesce(is_min(F.get(hashes, pos + step * i)), F.lit(False))
                for i in range(1, min_lines)
            ]
            return F.coalesce(
                *(F.when(stop, i) for i, stop in enumerate(stops)), F.lit(min_lines - 1)
            )

        left = get_extent(-1, lambda other: hashes[pos] < other)
        right = get_extent(1, lambda other: hashes[pos] <= other)
        candidates = F.transform(
            F.sequence(pos - left, pos),
            lambda start: F.transform(
                F.sequence(pos + 1, F.least(pos + right + 1, start + min_lines)),
                lambda end: span(start, end),
            ),
        )
        return F.filter(F.flatten(candidates), is_window)

    def is_window(run: Column) -> Column:
        max_edge_chars = F.greatest(
            char_counts[run["start"]], char_counts[run["end"] - 1]
        )
        return bind_once(
            F.aggregate(_part(char_counts, run), F.lit(0), lambda acc, x: acc + x),
            lambda total: ((_length(run) == min_lines) | (total >= min_chars))
            & (total - max_edge_chars < min_chars),
        )

    def build_extension(window: Column) -> Column:
        content_hash = F.xxhash64(_part(hashes, window), _part(checksums, window))
        line_span = span(line_numbers[window["start"]], line_numbers[window["end"]])
        return F.struct(content_hash.alias("content"), line_span.alias("lines"))

    def build_fingerprint(line_hash: Column, pos: Column) -> Column:
        return F.struct(
            line_hash.alias("fingerprint"),
            F.transform(find_windows(pos), build_extension).alias("extensions"),
        )

    non_blank = F.filter(
        F.transform("lines", describe_line), lambda entry: entry["chars"] > 0
    )
    line = F.col("line")
    bounds = F.concat(line.number, F.array(F.size("lines")))
    return (
        documents.select(
            *document_key(), evaluate_once(lines=F.split(text_or_empty(), "\n"))
        )
        .select("*", evaluate_once(line=non_blank))
        .select(
            *DOCUMENT_KEY_COLUMNS,
            evaluate_once(
                hashes=line.hash, checks=line.check, numbers=bounds, chars=line.chars
            )
        )
        .select(*DOCUMENT_KEY_COLUMNS, F.inline(F.transform(hashes, build_fingerprint)))
        .filter(F.size("extensions") > 0)
    )


def _find_duplicate_windows(fingerprints: DataFrame) -> DataFrame:
    """Return the ``lines`` span of each window whose fingerprint and content hash also occur at an earlier position."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    matches = join_lookup(fingerprints, duplicate_keys, ["fingerprint"], "left_semi")
    windows = stored(
        matches.select(*DOCUMENT_KEY_COLUMNS, "fingerprint", F.inline("extensions"))
    )
    position = F.struct(*DOCUMENT_KEY_COLUMNS, "lines")
    join_keys = ["fingerprint", "content"]
    first_seen = windows.groupBy(*join_keys).agg(
        F.min(position).alias("first"), F.count("*").alias("copies")
    )
    return join_lookup(
        windows, first_seen.filter("copies > 1"), join_keys, "inner"
    ).filter(position > F.col("first"))


def _length(run: Column) -> Column:
    return run["end"] - run["start"]


def _part(values: Column, run: Column) -> Column:
    return F.slice(values, run["start"] + 1, _length(run))
