"""Job manifests: files that each hold one JSON array of job definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake import schemas
from tradelake.functions.casts import to_seconds_of_day, to_strict_int
from tradelake.functions.columns import evaluate_once, get_last_value_by_name
from tradelake.functions.json_text import (
    parse_object_array,
    scalar_text,
    parse_string_array,
    value_type,
)
from tradelake.operators.job_graph import PRIORITIES
from tradelake.operators.joins import join_lookup
from tradelake.operators.ordering import min_row_per_key
from tradelake.session import get_shuffle_partitions

# Manifest format: the JSON key for each catalog column, and the defaults for omitted keys.
JSON_KEYS = {
    "job_name": "name",
    "command": "command",
    "depends_on": "dependsOn",
    "machine": "machine",
    "description": "description",
    "start_time": "startTime",
    "calendar": "calendar",
    "max_retries": "maxRetries",
    "priority": "priority",
}
DEFAULTS = {"machine": "azure-batch-pool", "max_retries": 3, "priority": "Normal"}

# A catalog row plus its case-insensitive key and its source manifest entry, if any.
REGISTERED_JOB = schemas.schema(
    schemas.JOB_CATALOG,
    source_file=schemas.STRING,
    entry_no=schemas.INT,
    name_key=schemas.STRING,
)


def to_manifests(job_definitions: DataFrame, scripts: DataFrame) -> DataFrame:
    """Build one manifest named ``<script>.json`` per script, including scripts with no jobs.

    Each group of collected jobs comes from a single ``file_text``, so a manifest's size is bounded by its script.
    """
    job = F.struct(*(F.col(column).alias(key) for column, key in JSON_KEYS.items()))
    sorted_jobs = F.sort_array(F.collect_list(F.struct("job_no", job.alias("job"))))[
        "job"
    ]
    job_arrays = job_definitions.groupBy("file_name").agg(
        F.to_json(sorted_jobs, {"ignoreNullFields": "true"}).alias("jobs")
    )
    return scripts.join(job_arrays, "file_name", "left").select(
        F.concat("file_name", F.lit(".json")).alias("file_name"),
        F.coalesce("jobs", F.lit("[]")).alias("file_text"),
    )


def parse_manifest_entries(manifests: DataFrame) -> DataFrame:
    """Parse manifests into one row per entry, with defaults applied, plus one row per malformed file.

    ``rejection`` is null for a valid entry, otherwise ``not_an_array_of_objects``, ``missing_name`` or
    ``missing_command``. Keys are case-insensitive, and a duplicate key takes its last value.
    """
    repartitioned = manifests.repartition(
        get_shuffle_partitions(manifests.sparkSession), "file_name"
    )
    exploded_objects = F.posexplode(
        F.coalesce(parse_object_array(F.col("file_text")), F.array(F.lit(None)))
    )
    objects = repartitioned.select(
        F.col("file_name").alias("source_file"),
        exploded_objects.alias("index", "members"),
    )
    members = objects.select(
        "source_file",
        F.when(F.col("members").isNotNull(), F.col("index") + 1).alias("entry_no"),
        evaluate_once(
            keys=F.transform("members.name", F.lower), values=F.col("members.value")
        ),
    )
    entries = members.withColumns(
        {column: _parse_field(column) for column in JSON_KEYS}
    )
    rejection_reason = (
        F.when(F.col("entry_no").isNull(), "not_an_array_of_objects")
        .when(F.col("job_name").isNull(), "missing_name")
        .when(F.col("command").isNull(), "missing_command")
    )
    keyed_entries = entries.withColumn("name_key", F.upper("job_name"))
    return keyed_entries.select(
        *REGISTERED_JOB.names, rejection_reason.alias("rejection")
    )


def _parse_field(column: str) -> Column:
    """Parse a catalog column from an entry's ``keys`` and ``values``, using its default if missing or invalid."""
    value = get_last_value_by_name(
        JSON_KEYS[column].lower(), F.col("keys"), F.col("values")
    )
    if column in ("job_name", "command"):
        return scalar_text(value)
    if column == "depends_on":
        return F.coalesce(parse_string_array(value), F.array())
    text, number = (
        F.when(value_type(value) == json_type, scalar_text(value))
        for json_type in ("string", "number")
    )
    if column == "max_retries":
        parsed_value = to_strict_int(number)
    elif column == "start_time":
        parsed_value = F.when(to_seconds_of_day(text).isNotNull(), text)
    elif column == "priority":
        priority_index = (
            F.array_position(
                F.lit([name.lower() for name in PRIORITIES]), F.lower(text)
            ).cast("int")
            - 1
        )
        parsed_value = F.get(
            F.lit(list(PRIORITIES)), F.coalesce(priority_index, to_strict_int(number))
        )
    else:
        parsed_value = text
    return F.coalesce(parsed_value, F.lit(DEFAULTS.get(column)))


def to_registered_jobs(catalog: DataFrame) -> DataFrame:
    """Convert catalog rows to the ``REGISTERED_JOB`` schema."""
    return catalog.withColumns(
        {
            "source_file": F.lit(None).cast("string"),
            "entry_no": F.lit(None).cast("int"),
            "name_key": F.upper("job_name"),
        }
    )


def _filter_valid_entries(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("rejection").isNull()).drop("rejection")


def find_new_jobs(entries: DataFrame, registered_jobs: DataFrame) -> DataFrame:
    """Return the first valid entry, by file name and position, for each unregistered job name."""
    first_entries = min_row_per_key(
        _filter_valid_entries(entries), ["name_key"], ["source_file", "entry_no"]
    )
    return first_entries.join(registered_jobs, "name_key", "left_anti")


def find_name_conflicts(entries: DataFrame, registered_jobs: DataFrame) -> DataFrame:
    """Return valid entries whose name is taken by a registered job or an earlier entry, with the name's owner."""
    owner = F.col("owner")
    owners = registered_jobs.unionByName(
        find_new_jobs(entries, registered_jobs)
    ).select(
        "name_key",
        F.struct("job_name", "command", "source_file", "entry_no").alias("owner"),
    )
    is_owner = owner["source_file"].eqNullSafe(F.col("source_file")) & owner[
        "entry_no"
    ].eqNullSafe(F.col("entry_no"))
    return (
        join_lookup(_filter_valid_entries(entries), owners, ["name_key"])
        .filter(~is_owner)
        .select(
            F.col("source_file").alias("file_name"),
            "entry_no",
            "job_name",
            owner["job_name"].alias("winner_name"),
            owner["source_file"].alias("winner_file"),
            owner["command"].eqNullSafe(F.col("command")).alias("same_command"),
        )
    )
