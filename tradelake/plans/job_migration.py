"""Migration of jobs from legacy scheduler scripts to the job catalog via JSON manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelake.operators import job_graph, job_manifests, job_scripts
from tradelake.plans.errors import LoadCheckFailed
from tradelake.plans.lake import Lake
from tradelake.session import run_concurrently
from tradelake.sources.keyed_table import KeyedTable
from tradelake.sources.scratch import materialize, require_shared_path
from tradelake.sources.text_files import read_documents, write_documents


def migrate_scripts(
    spark: SparkSession,
    scripts_dir: str,
    output_dir: str,
    strict: bool = False,
    allow_outside_prerequisites: bool = False,
    strip_byte_order_mark: bool = False,
    shared_mount: bool = False,
) -> DataFrame:
    """Convert a directory of scripts to manifests and return the job definitions.

    Writes one manifest per script to ``<output_dir>/manifests`` and validation problems across all files to
    ``<output_dir>/problems``. In ``strict`` mode, any problem raises ``LoadCheckFailed`` and nothing is written.
    Unless stripped, a byte order mark is treated as part of the first line, as in all other jobs that read scripts.
    """
    require_shared_path(spark, output_dir, shared_mount)
    # Materialize so the many small files are opened only once; later steps read the compacted copy.
    documents = materialize(read_documents(spark, scripts_dir, strip_byte_order_mark))
    definitions = materialize(
        job_scripts.parse_job_definitions(job_scripts.split_jobs(documents))
    )
    problems = job_scripts.problems(definitions, allow_outside_prerequisites)
    if strict and not problems.isEmpty():
        raise LoadCheckFailed(
            f"the scripts have {problems.count()} problems, such as {problems.first().asDict()}"
        )

    problems.write.mode("overwrite").parquet(f"{output_dir}/problems")
    write_documents(
        job_manifests.to_manifests(definitions, documents),
        f"{output_dir}/manifests",
        shared_mount,
    )
    return definitions


def catalog_table(lake: Lake) -> KeyedTable:
    """Return the table of registered jobs, keyed by case-insensitive name."""
    return KeyedTable(lake, "job_catalog", job_manifests.REGISTERED_JOB, "name_key")


def adopt_catalog(lake: Lake, catalog: DataFrame) -> None:
    """Initialize the catalog from externally registered jobs."""
    catalog_table(lake).replace(job_manifests.to_registered_jobs(catalog))


def register_manifests(
    lake: Lake, manifests_dir: str, strip_byte_order_mark: bool = False
) -> None:
    """Register the jobs in a directory of manifests, keeping the first definition of each name.

    Rejects are written to the ``rejected_job_files``, ``rejected_job_entries`` and ``job_name_conflicts`` tables.
    """
    entries = materialize(
        job_manifests.parse_manifest_entries(
            read_documents(lake.spark, manifests_dir, strip_byte_order_mark)
        )
    )
    rejected = entries.filter(F.col("rejection").isNotNull())
    is_file_level = F.col("entry_no").isNull()
    registered = catalog_table(lake).read()
    run_concurrently(
        lake.spark,
        lambda: lake.publish(
            "rejected_job_files",
            rejected.filter(is_file_level).select("source_file", "rejection"),
        ),
        lambda: lake.publish("rejected_job_entries", rejected.filter(~is_file_level)),
        lambda: lake.publish(
            "job_name_conflicts", job_manifests.find_name_conflicts(entries, registered)
        ),
    )
    catalog_table(lake).upsert(job_manifests.find_new_jobs(entries, registered))


def find_job(lake: Lake, name: str) -> DataFrame:
    """Look up a job's catalog row by case-insensitive name. Returns an empty DataFrame if not found."""
    return (
        catalog_table(lake)
        .read()
        .filter(F.col("name_key") == F.upper(F.lit(name)))
        .drop("name_key")
    )


def checked_run_order(lake: Lake) -> DataFrame:
    """Return the registered jobs in topological order (prerequisites first) for scheduling.

    Raises ``LoadCheckFailed`` if any job depends on an unregistered job or is blocked by a dependency cycle.
    """
    run_order = materialize(job_graph.run_order(catalog_table(lake).read()))
    failure_conditions = {
        "need an unregistered job": "has_unknown",
        "are on or behind a dependency cycle": "job_level IS NULL",
    }
    for description, condition in failure_conditions.items():
        count, example = (
            run_order.filter(condition).agg(F.count("*"), F.min("job_name")).first()
        )
        if count:
            raise LoadCheckFailed(f"{count} jobs {description}, such as {example}")
    return run_order.select("run_order", "job_name", "job_level").orderBy("run_order")
