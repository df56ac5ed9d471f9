"""Input tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from tradelake import schemas
from tradelake.session import repartition_small_scan

INPUT_TABLES = {
    "landing_lines": schemas.LANDING_LINES,
    "bronze_trades": schemas.RAW_FEED,
    "staged_trades": schemas.STAGED,
    "curated_trades": schemas.CURATED,
    "clearing_records": schemas.CLEARING,
    "instruments": schemas.INSTRUMENTS,
    "job_scripts": schemas.TEXT_FILES,
    "job_manifests": schemas.TEXT_FILES,
    "job_catalog": schemas.JOB_CATALOG,
    "job_runs": schemas.JOB_RUNS,
    "job_attempts": schemas.JOB_ATTEMPTS,
    "job_calendars": schemas.JOB_CALENDARS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables."""
    return [read_table(spark, data_dir, name) for name in names]


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``bronze_trades``, repartitioning a small scan for jobs that cast every message."""
    return repartition_small_scan(read_table(spark, data_dir, "bronze_trades"))
