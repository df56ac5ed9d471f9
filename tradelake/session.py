"""SparkSession setup for the CLI and tests, plus partitioning and concurrency helpers."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so timestamp filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition on one side is within this size at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One application runs many short queries, so share the codegen cache between them.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
_SMALL_PARTITION_COUNT = 32


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("tradelake").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_single_machine(spark) and not spark.sparkContext.getConf().contains(
        "spark.sql.shuffle.partitions"
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame, splits_per_core: float = 0.5) -> DataFrame:
    """Repartition a file scan with too few splits so that expensive parsing can use all cores.

    A scan with at least ``splits_per_core`` splits per core is returned unchanged to avoid shuffling large inputs.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits >= splits_per_core * num_cores:
        return df
    return df.repartition(num_cores * max(num_splits // num_cores, 1))


def repartition_for_write(df: DataFrame, *range_columns: Column | str) -> DataFrame:
    """Range-partition ``df`` for a write, spreading skewed values across tasks.

    With few shuffle partitions, all are used because opening files dominates a small write. With many, adaptive
    query execution coalesces them by size so that a small table does not become thousands of files.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    if num_partitions <= _SMALL_PARTITION_COUNT:
        return df.repartitionByRange(num_partitions, *range_columns)
    return df.repartitionByRange(*range_columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results. Exceptions are raised only after all actions finish, so no write outlives its job.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
