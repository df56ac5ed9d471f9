"""Read and write directories of named text files.

Spark's writers cannot set output file names, and a large file should not be written by a single task. A logical file
can therefore also be stored as a partition directory ``file_name=<name>/`` of part files. The readers treat such a
directory the same as a plain file of that name.
"""

import re
from collections.abc import Iterable
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tradelake.session import repartition_for_write, get_shuffle_partitions
from tradelake.sources import folders
from tradelake.sources.scratch import require_shared_path

_NAME_PARTITION_PATTERN = r"/file_name=([^/]+)/[^/]+\z"
# Names that Spark can safely read back. It skips names with a leading dot or underscore, and decompresses by extension.
_PLAIN_NAME_PATTERN = r"[A-Za-z0-9][\w .-]*\.(?:jil|json|txt)"


def file_name() -> Column:
    """Return the base name of the source file for each row of a file scan."""

    def percent_decode(encoded: Column) -> Column:
        return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))

    # A partition directory name is escaped twice: as a partition value, and then as part of a URI.
    partition_value = F.nullif(
        F.regexp_extract("_metadata.file_path", _NAME_PARTITION_PATTERN, 1), F.lit("")
    )
    return percent_decode(
        F.coalesce(percent_decode(partition_value), F.col("_metadata.file_name"))
    )


def read_documents(
    spark: SparkSession, folder: str, strip_byte_order_mark: bool = False
) -> DataFrame:
    """Read each non-empty file as one row of ``file_name`` and ``file_text``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    text = (
        F.regexp_replace("value", r"\A\x{FEFF}", "")
        if strip_byte_order_mark
        else F.col("value")
    )
    # Spark starts a task for every 32 files, however small. Rebalance so downstream partitions are based on data size.
    return files.select(file_name().alias("file_name"), text.alias("file_text")).hint(
        "rebalance"
    )


def write_documents(
    documents: DataFrame, folder: str, shared_mount: bool = False
) -> None:
    """Write each row's ``file_text`` and a trailing newline to its ``file_name``, leaving other files unchanged.

    In a local or mounted directory, tasks write plain files. On other file systems each name is a partition directory.
    """
    spark = documents.sparkSession
    require_shared_path(spark, folder, shared_mount)
    repartitioned = documents.select("file_name", "file_text").repartition(
        get_shuffle_partitions(spark), "file_name"
    )
    folders.make_folder(spark, folder)
    if local_path := folders.mounted_path(spark, folder):
        _write_plain_files(repartitioned, local_path)
    else:
        repartitioned.write.partitionBy("file_name").mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).text(folder)


def _write_plain_files(documents: DataFrame, folder: str) -> None:
    """Write each file atomically by renaming a temporary file. Task retries are idempotent."""

    def write_partition(rows: Iterable[Row]) -> None:
        temp_path = Path(folder, f".draft-{uuid4().hex}")
        for name, text in rows:
            target_path = Path(folder, name)
            if not re.fullmatch(_PLAIN_NAME_PATTERN, name):
                escaped = re.sub(r"[%/:]", lambda match: f"%{ord(match[0]):02X}", name)
                target_path = Path(folder, f"file_name={escaped}", "part-00000.txt")
                target_path.parent.mkdir(exist_ok=True)
            temp_path.write_bytes(f"{text}\n".encode())
            temp_path.replace(target_path)

    documents.foreachPartition(write_partition)


def write_lines(lines: DataFrame, folder: str) -> None:
    """Append rows of ``file_name``, ``line_no`` and ``line_text`` to a directory, splitting large files into parts."""
    sort_cols = ("file_name", "line_no")
    sorted_lines = repartition_for_write(lines, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    sorted_lines.select("file_name", "line_text").write.mode("append").partitionBy(
        "file_name"
    ).text(folder)
