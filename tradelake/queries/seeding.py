"""Scratch lakes seeded with copies of the input tables, for jobs that modify their inputs."""

from functools import partial

from pyspark.sql import SparkSession

from tradelake.plans.job_migration import adopt_catalog
from tradelake.plans.lake import Lake, create_scratch_lake
from tradelake.session import run_concurrently
from tradelake.sources.tables import INPUT_TABLES, read_table, table_path
from tradelake.sources.text_files import write_documents, write_lines


def create_seeded_lake(spark: SparkSession, data_dir: str, *tables: str) -> Lake:
    """Create a scratch lake seeded with the given input tables.

    Tables of archived files are restored to the ``landing``, ``scripts`` and ``manifests`` folders.
    """
    lake = create_scratch_lake(spark)
    writers = {
        "landing_lines": partial(write_lines, folder=lake.path("landing")),
        "staged_trades": lake.staging.replace,
        "curated_trades": partial(lake.adopt_curated, check_key=False),
        "job_scripts": partial(write_documents, folder=lake.path("scripts")),
        "job_manifests": partial(write_documents, folder=lake.path("manifests")),
        "job_catalog": partial(adopt_catalog, lake),
    }
    run_concurrently(
        spark,
        *(
            partial(writers[table], read_table(spark, data_dir, table))
            for table in tables
        )
    )
    return lake


def attach_messages(lake: Lake, data_dir: str) -> str:
    """Register ``bronze_trades`` as an external table in the lake and return the table name."""
    return lake.attach(
        "ingested_trades",
        table_path(data_dir, "bronze_trades"),
        INPUT_TABLES["bronze_trades"],
    )
