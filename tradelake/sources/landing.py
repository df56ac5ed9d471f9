"""Read and write landing files: JSON Lines with one trade message per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.functions.json_text import extract_raw_fields
from tradelake.schemas import RAW_TRADE, TRADE_FIELDS
from tradelake.session import repartition_small_scan
from tradelake.sources.text_files import file_name

_WRITE_OPTIONS = {
    "ignoreNullFields": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line under ``folder`` as ``line_text``, ``source_file`` and ``delivery``."""
    return _with_source(spark.read.text(folder, recursiveFileLookup=True))


def read_landing(
    spark: SparkSession, folder: str, infer_schema: bool = False
) -> DataFrame:
    """Read the messages under ``folder`` in the format returned by ``parse_lines``.

    With ``infer_schema``, Spark infers the schema from the files, which also picks up undeclared fields.
    This requires an extra pass over the data and limits numbers to double precision.
    """
    if infer_schema:
        return _read_with_inferred_schema(spark, folder)
    # Spark packs the largest files into the same splits, and that skew only evens out over several waves of tasks.
    return parse_lines(
        repartition_small_scan(read_lines(spark, folder), splits_per_core=4)
    )


def stream_landing(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from files arriving in ``folder``. ``ingested_at`` is stable across micro-batch replays."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # Rebalance first: a micro-batch has a few files of very uneven size, and parsing costs far more than shuffling.
    lines_df = _with_source(reader.text(folder)).hint("rebalance")
    return parse_lines(lines_df).withColumn("ingested_at", F.current_timestamp())


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line_text`` with the eight trade fields, as full-precision strings, and ``corrupt_record``.

    Blank lines are dropped. A line that is not exactly one JSON object yields null fields and is preserved in
    ``corrupt_record``. Spark's JSON source would accept ``{...} junk`` as one message and ``[{...}, {...}]``
    as two.
    """
    parsed_df = lines_df.filter(F.col("line_text").rlike(r"(?U)\S")).withColumn(
        "_message", extract_raw_fields(F.col("line_text"), RAW_TRADE)
    )
    corrupt_record = F.when(F.col("_message").isNull(), F.col("line_text")).alias(
        "corrupt_record"
    )
    return parsed_df.select(
        "_message.*", corrupt_record, *lines_df.drop("line_text").columns
    )


def write_landing(
    trades_df: DataFrame, folder: str, mode: str = "errorifexists"
) -> None:
    """Write typed trades as landing files, with explicit nulls and UTC timestamps for lossless ingestion."""
    trades_df.select(*TRADE_FIELDS).write.mode(mode).options(**_WRITE_OPTIONS).json(
        folder
    )


def _with_source(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("value").alias("line_text"),
        file_name().alias("source_file"),
        _delivery_id(),
    )


def _delivery_id() -> Column:
    """Build an ID from the full path, modification time and size to distinguish files with the same name."""
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return F.concat_ws(
        " ", "_metadata.file_path", modified_ms, "_metadata.file_size"
    ).alias("delivery")


def _read_with_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    inferred_df = spark.read.json(
        folder, columnNameOfCorruptRecord="corrupt_record", recursiveFileLookup=True
    )
    declared_columns = {
        name: (F.col(name) if name in inferred_df.columns else F.lit(None)).cast(
            "string"
        )
        for name in (*TRADE_FIELDS, "corrupt_record")
    }
    return inferred_df.withColumns(
        {**declared_columns, "source_file": file_name(), "delivery": _delivery_id()}
    )
