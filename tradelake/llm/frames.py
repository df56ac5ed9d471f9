"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from tradelake.session import get_shuffle_partitions
from tradelake.sources.scratch import materialize

MAX_ID = 2**63 - 1
# Composite key that distinguishes documents with null or duplicate ids; see ``document_key``.
DOCUMENT_KEY_COLUMNS = ["place", "variant"]

_MATERIALIZE_CONF = {
    # Shuffle files are never read again once a result is materialized, so free the disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Batches are otherwise limited by row count, so Python worker memory would grow with text length.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, release its shuffle files and return the stored result."""
    conf = df.sparkSession.conf
    original_conf = {setting: conf.get(setting) for setting in _MATERIALIZE_CONF}
    try:
        for setting, value in _MATERIALIZE_CONF.items():
            conf.set(setting, value)
        return materialize(df)
    finally:
        for setting, value in original_conf.items():
            conf.set(setting, value)


def materialize_with_metric(df: DataFrame, aggregate: Column) -> tuple[DataFrame, int]:
    """Materialize like ``stored`` and also return an aggregate observed during the write (zero for empty input)."""
    observation = Observation()
    df = stored(df.observe(observation, aggregate.alias("value")))
    return df, observation.get.get("value") or 0


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def document_key() -> list[Column]:
    """Build ``DOCUMENT_KEY_COLUMNS``: the id (nulls last) and a hash that distinguishes texts sharing an id."""
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [sort_id.alias("place"), F.hash(text_or_empty()).alias("variant")]


def wrap_rows_with_key(documents: DataFrame) -> DataFrame:
    """Select the document key and nest the input in a ``row`` struct to avoid clashes with intermediate columns."""
    return documents.select(*document_key(), F.struct("*").alias("row"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it for every array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def merged(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Starts and ends must both be ascending; null is treated as empty."""
    opening = F.filter(
        spans, lambda curr, i: (i == 0) | (curr["start"] > F.get(spans, i - 1)["end"])
    )
    closing = F.filter(
        spans,
        lambda curr, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1)["start"] > curr["end"]),
    )
    return F.coalesce(F.zip_with(opening["start"], closing["end"], span), F.array())


def span_gaps(spans: Column, size: Column) -> Column:
    """Return the intervals of ``[0, size)`` not covered by the merged spans. The first and last gap may be empty."""
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(size)),
        span,
    )


def with_cumulative_offset(
    df: DataFrame, keys: Sequence[str], size: Column, sort_hash: Column, name: str
) -> DataFrame:
    """Add column ``name``: the total ``size`` of the preceding rows in the same group, ordered by ``sort_hash``.

    ``sort_hash`` is a 64-bit hash. Its top bits split each group into about as many equal buckets as there are
    partitions, so a skewed group is spread across all of them. The result does not depend on the partition count.
    The input is shuffled once and read twice. Null keys are grouped like any other value.
    """
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    bucket = F.struct(
        F.struct(F.lit(0), *keys).alias("group"),
        F.shiftright(sort_hash, 64 - bucket_bits).alias("number"),
    )
    bucketed = df.select(
        F.struct("*").alias("row"),
        bucket.alias("lane"),
        size.alias("size"),
        sort_hash.alias("draw"),
    )

    def sum_preceding(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    totals = bucketed.groupBy("lane").agg(F.sum("size").alias("size"))
    starts = totals.select(
        "lane",
        sum_preceding(Window.partitionBy("lane.group").orderBy("lane.number")).alias(
            "start"
        ),
    )
    offset = F.col("start") + sum_preceding(Window.partitionBy("lane").orderBy("draw"))
    with_offsets = bucketed.join(starts, "lane").select("row", offset.alias("offset"))
    return with_offsets.select(
        F.col("row").withField(name, F.col("offset")).alias("row")
    ).select("row.*")
