"""Run streaming jobs to completion and replay stored rows through them in batches."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tradelake.operators.ordering import number_rows
from tradelake.session import repartition_small_scan, run_concurrently
from tradelake.sources import folders
from tradelake.sources.text_files import write_lines

NUM_REPLAY_BATCHES = 3


def run_until_complete(writer: DataStreamWriter) -> None:
    """Start a streaming job, process all available input, and block until it terminates."""
    writer.trigger(availableNow=True).start().awaitTermination()


@dataclass(frozen=True)
class ParquetStreamSource:
    """A streaming source backed by a directory of Parquet files with a declared schema."""

    spark: SparkSession
    path: str
    schema: StructType

    def stream(self) -> DataFrame:
        """Read the directory as a stream, creating it if needed."""
        folders.make_folder(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def deliver(self, df: DataFrame) -> None:
        """Append the rows of a file scan, writing enough files for a micro-batch to use every core."""
        repartition_small_scan(df, splits_per_core=1).write.mode("append").parquet(
            self.path
        )


def split_by_timestamp(
    df: DataFrame, timestamp_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows by a timestamp column into consecutive batches of roughly equal size."""
    epoch_seconds = F.unix_seconds(timestamp_col)
    quantiles = df.agg(
        F.percentile_approx(
            epoch_seconds, [n / num_batches for n in range(1, num_batches + 1)]
        )
    ).first()[0]
    return _split_at_boundaries(
        df, epoch_seconds, (quantiles or [0] * num_batches)[:-1]
    )


def split_by_file(
    lines: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> list[DataFrame]:
    """Split landing lines into at most ``num_batches`` batches of whole files, ordered by file name."""
    files = number_rows(lines.select("file_name").distinct(), ["file_name"], "file_no")
    num_files = files.count()
    boundary_files = files.filter(
        F.col("file_no").isin(
            [num_files * n // num_batches for n in range(1, num_batches)]
        )
    )
    return _split_at_boundaries(
        lines,
        F.col("file_name"),
        sorted(row.file_name for row in boundary_files.collect()),
    )


def _split_at_boundaries(
    df: DataFrame, split_key: Column, boundaries: Sequence
) -> list[DataFrame]:
    cumulative_filters = [
        F.lit(False),
        *(split_key <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [
        df.filter(up_to_end & ~up_to_start)
        for up_to_start, up_to_end in pairwise(cumulative_filters)
    ]


def replay_tables(
    build_job: Callable[..., DataStreamWriter],
    *feeds: tuple[ParquetStreamSource, Iterable[DataFrame]]
) -> None:
    """Append the next batch of every feed to its source, run the job on their streams to completion, and repeat."""
    sources = [source for source, _ in feeds]
    for next_batches in zip(*(batches for _, batches in feeds), strict=True):
        run_concurrently(
            sources[0].spark,
            *(
                partial(source.deliver, batch_df)
                for source, batch_df in zip(sources, next_batches)
            )
        )
        run_until_complete(build_job(*(source.stream() for source in sources)))


def replay_landing(
    build_job: Callable[[str], DataStreamWriter], lines: DataFrame, landing: str
) -> None:
    """Write archived landing lines to the landing directory in batches of files, restarting the job after each batch."""
    for batch_df in split_by_file(lines):
        write_lines(batch_df, landing)
        run_until_complete(build_job(landing))
