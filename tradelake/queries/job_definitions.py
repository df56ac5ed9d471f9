"""Job definitions: legacy scripts, their migration to JSON manifests, and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from tradelake.operators import job_manifests, job_scripts
from tradelake.plans import job_migration
from tradelake.queries.seeding import create_seeded_lake
from tradelake.session import repartition_small_scan
from tradelake.sources.scratch import materialize
from tradelake.sources.tables import read_table, read_tables


def _read_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "job_scripts"))


def _read_script_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_scripts.split_jobs(_read_scripts(spark, data_dir))


def job_script_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the legacy scripts into one row per job attribute.

    Comments are removed, and each ``insert_job`` line starts a new job. Jobs are numbered within their file and
    attributes within their job; duplicate and unknown keys are kept.
    """
    return job_scripts.explode_attributes(_read_script_jobs(spark, data_dir))


def job_script_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract dependency edges from script conditions and resolve where each prerequisite is defined.

    One row per ``s(NAME)`` condition, with the name as written. ``defined_in`` is ``same_file``, ``other_file``,
    ``catalog`` or ``unknown``, in that order of precedence.
    """
    definitions = job_scripts.parse_job_definitions(_read_script_jobs(spark, data_dir))
    return job_scripts.resolve_prerequisites(
        definitions, read_table(spark, data_dir, "job_catalog")
    )


def job_script_validation(
    spark: SparkSession, data_dir: str, allow_external_prerequisites: bool = False
) -> DataFrame:
    """Validate all scripts together, reporting missing commands and unknown prerequisites.

    One row per job and problem. With ``allow_external_prerequisites`` only the commands are checked, for scripts
    that depend on jobs in other systems.
    """
    return job_scripts.problems(
        job_scripts.parse_job_definitions(_read_script_jobs(spark, data_dir)),
        allow_external_prerequisites,
    )


def job_migration_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find script jobs that need manual review because the migration does not preserve their semantics.

    One row per job and warning: an OR converted to an AND, a condition other than success, a look-back, two
    attributes on one line, multiple start times, an unparseable number or a duplicate key.
    """
    return job_scripts.find_migration_warnings(_read_script_jobs(spark, data_dir))


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group script files into connected components that must be migrated together.

    Two files are connected if one depends on a job that the other defines, or both define the same job. One row
    per file, with the first file of its group as ``group_id`` and the group's size.
    """
    return job_scripts.group_connected_files(_read_scripts(spark, data_dir))


def job_script_migration(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Restore the scripts as files, convert that folder to JSON manifests, and return the job definitions.

    Each script becomes one JSON array of its jobs, in order. Validation errors across all files are written
    alongside the manifests; with ``strict`` they fail the job before anything is written.
    """
    lake = create_seeded_lake(spark, data_dir, "job_scripts")
    return job_migration.migrate_scripts(
        spark, lake.path("scripts"), lake.path("migrated"), strict
    )


def job_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the manifests as files, register that folder, and return the updated catalog.

    One row per case-insensitive job name. Registered jobs take precedence, followed by the first definition.
    Missing keys use defaults. Unparseable files, incomplete entries and conflicts are stored separately.
    """
    lake = create_seeded_lake(spark, data_dir, "job_catalog", "job_manifests")
    job_migration.register_manifests(lake, lake.path("manifests"))
    return job_migration.catalog_table(lake).read().drop("entry_no", "name_key")


def job_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manifest entries that registration would reject for a duplicate name, and what each conflicts with.

    ``same_command`` distinguishes a harmless duplicate from a definition that would be lost.
    """
    manifests, catalog = read_tables(spark, data_dir, "job_manifests", "job_catalog")
    entries = materialize(job_manifests.parse_manifest_entries(manifests))
    return job_manifests.find_name_conflicts(
        entries, job_manifests.to_registered_jobs(catalog)
    )
