"""Parse legacy scheduler scripts (JIL) into tables of jobs, attributes and dependencies.

The input has one row of ``file_name`` and ``file_text`` per script. Only the split into jobs runs in the script's
input partition. Jobs are then repartitioned so that a very long script is not parsed by a single task. Job names
are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.functions.casts import to_strict_int
from tradelake.functions.columns import evaluate_once, get_last_value_by_name
from tradelake.functions.labels import matching_labels
from tradelake.operators.graph import find_connected_components
from tradelake.operators.joins import join_lookup
from tradelake.session import get_shuffle_partitions
from tradelake.sources.scratch import materialize

# JIL format: the condition syntax for requiring another job's success, and the name of each priority level.
SUCCESS_CONDITION_PATTERN = r"(?i)s\(([^)]+)\)"
PRIORITY_NAMES = {1: "Critical", 2: "High", 3: "Normal", 4: "Low"}

JOB_KEY = ("file_name", "job_no", "job_name")

_WHITESPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_INLINE_SPACE_PATTERN = r"(?U:[^\S\n])*+"
# Also match and restore an unclosed comment; otherwise every later "/*" would rescan to the end of the text.
_COMMENT_PATTERN = r"(?s)/\*.*?\*/|(/\*.*)"
_ATTRIBUTE_PATTERN = (
    rf"\n{_INLINE_SPACE_PATTERN}([A-Za-z_]++){_INLINE_SPACE_PATTERN}:([^\n]+)"
)
_JOB_START_PATTERN = (
    rf"(?=\n{_INLINE_SPACE_PATTERN}(?i:insert_job){_INLINE_SPACE_PATTERN}:[^\n])"
)


def split_jobs(scripts: DataFrame) -> DataFrame:
    """Split scripts into one row per ``insert_job`` line, with the job's attribute ``keys`` and raw ``values``."""
    cleaned_text = F.replace(
        F.regexp_replace("file_text", _COMMENT_PATTERN, "$1"), F.lit("\r"), F.lit("\n")
    )
    # Segment 0 is the text before the first job.
    segments = F.posexplode(
        F.split(F.concat(F.lit("\n\n"), cleaned_text), _JOB_START_PATTERN)
    ).alias("job_no", "text")
    jobs = scripts.select("file_name", segments).filter("job_no > 0")
    keys, values = (
        F.regexp_extract_all("text", F.lit(_ATTRIBUTE_PATTERN), group)
        for group in (1, 2)
    )
    return jobs.repartition(
        get_shuffle_partitions(scripts.sparkSession), "file_name", "job_no"
    ).select(
        "file_name",
        "job_no",
        _trim_and_unquote(F.regexp_extract("text", _ATTRIBUTE_PATTERN, 2)).alias(
            "job_name"
        ),
        evaluate_once(
            keys=F.split(F.lower(F.array_join(keys, " ")), " "), values=values
        ),
    )


def _trim_and_unquote(value: Column) -> Column:
    return F.btrim(F.btrim(value, F.lit(_WHITESPACE_CHARS)), F.lit('"'))


def _get_attribute(key: str) -> Column:
    """Return the job's last value for ``key``, or null if the attribute is missing."""
    return _trim_and_unquote(
        get_last_value_by_name(key, F.col("keys"), F.col("values"))
    )


def _extract_prerequisites() -> Column:
    return F.regexp_extract_all(
        F.coalesce(_get_attribute("condition"), F.lit("")),
        F.lit(SUCCESS_CONDITION_PATTERN),
        1,
    )


def explode_attributes(jobs: DataFrame) -> DataFrame:
    """Return one row per attribute line, including duplicate and unknown keys."""
    attributes = jobs.select(
        *JOB_KEY, F.posexplode(F.arrays_zip("keys", "values")).alias("index", "line")
    )
    return attributes.select(
        "file_name",
        "job_no",
        (F.col("index") + 1).alias("attr_no"),
        "job_name",
        F.col("line.keys").alias("attr_key"),
        _trim_and_unquote(F.col("line.values")).alias("attr_value"),
    )


def parse_job_definitions(jobs: DataFrame) -> DataFrame:
    """Map each job's attributes to catalog columns. Invalid numbers become null."""
    start_time = _trim_and_unquote(_get_attribute("start_times"))
    seconds_suffix = F.when(F.regexp_count(start_time, F.lit(":")) == 2, "").otherwise(
        ":00"
    )
    priority_level = to_strict_int(_get_attribute("priority"))
    priority_name = F.map_from_arrays(
        F.lit(list(PRIORITY_NAMES)), F.lit(list(PRIORITY_NAMES.values()))
    )[priority_level]
    return jobs.select(
        *JOB_KEY,
        F.coalesce(_get_attribute("command"), F.lit("")).alias("command"),
        _get_attribute("description").alias("description"),
        _get_attribute("machine").alias("machine"),
        _extract_prerequisites().alias("depends_on"),
        _get_attribute("run_calendar").alias("calendar"),
        F.concat(start_time, seconds_suffix).alias("start_time"),
        to_strict_int(_get_attribute("n_retrys")).alias("max_retries"),
        F.coalesce(priority_name, F.when(priority_level.isNotNull(), "Normal")).alias(
            "priority"
        ),
    )


def resolve_prerequisites(job_definitions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per declared prerequisite, with ``defined_in``: same_file, other_file, catalog or unknown."""
    name_key = F.upper("job_name").alias("name")
    edges = job_definitions.select(
        *JOB_KEY, F.posexplode("depends_on").alias("index", "prerequisite")
    ).withColumn("name", F.upper("prerequisite"))
    file_lookup = job_definitions.select(
        "file_name", name_key, F.lit("same_file").alias("near")
    ).distinct()
    global_lookup = (
        job_definitions.select(name_key, F.lit(True).alias("in_script"))
        .unionByName(catalog.select(name_key, F.lit(False).alias("in_script")))
        .groupBy("name")
        .agg(
            F.when(F.bool_or("in_script"), "other_file")
            .otherwise("catalog")
            .alias("far")
        )
    )
    return join_lookup(
        join_lookup(edges, file_lookup, ["file_name", "name"]), global_lookup, ["name"]
    ).select(
        "file_name",
        "job_no",
        (F.col("index") + 1).alias("edge_no"),
        "job_name",
        "prerequisite",
        F.coalesce("near", "far", F.lit("unknown")).alias("defined_in"),
    )


def problems(
    job_definitions: DataFrame, allow_external_prerequisites: bool = False
) -> DataFrame:
    """Report missing commands and, unless allowed, prerequisites that are not defined in any script."""
    missing_commands = job_definitions.filter(F.col("command") == "").select(
        *JOB_KEY,
        F.lit("missing_command").alias("problem"),
        F.lit(None).cast("string").alias("prerequisite"),
    )
    if allow_external_prerequisites:
        return missing_commands
    prerequisites = job_definitions.select(
        *JOB_KEY,
        F.lit("unknown_dependency").alias("problem"),
        F.explode(F.array_distinct("depends_on")).alias("prerequisite"),
    )
    job_names = job_definitions.select(F.upper("job_name").alias("name")).distinct()
    unresolved = join_lookup(
        prerequisites.withColumn("name", F.upper("prerequisite")),
        job_names,
        ["name"],
        "left_anti",
    )
    return missing_commands.unionByName(unresolved.drop("name"))


def find_migration_warnings(jobs: DataFrame) -> DataFrame:
    """Return one warning row for each way the conversion alters or drops part of a job's definition."""
    condition = _get_attribute("condition")

    def is_invalid_int(key: str) -> Column:
        return (
            F.array_contains("keys", key) & to_strict_int(_get_attribute(key)).isNull()
        )

    warnings = {
        "or_condition": condition.rlike(r"(?i)\||(?<!\w)or(?!\w)"),
        "ignored_test": condition.rlike(r"(?i)[a-rt-z]\("),
        "look_back": condition.rlike(r"(?i)s\([^),]*+,[^)]*+\)"),
        "joined_attribute": F.col("job_name").rlike(r"(?i)\s[a-z_]++\s*+:"),
        "several_start_times": _get_attribute("start_times").contains(","),
        "bad_integer": is_invalid_int("n_retrys") | is_invalid_int("priority"),
        "repeated_attribute": F.size(F.array_distinct("keys")) < F.size("keys"),
    }
    return jobs.select(*JOB_KEY, F.explode(matching_labels(warnings)).alias("warning"))


def group_connected_files(scripts: DataFrame) -> DataFrame:
    """Group files that depend on or redefine each other's jobs into connected components.

    Each file is linked only to the first file that defines a job name it references. This yields the same
    components as linking every pair of files that reference the name.
    """
    jobs = materialize(
        parse_job_definitions(split_jobs(scripts)).select(
            "file_name", "job_name", "depends_on"
        )
    )
    defining_files = jobs.groupBy(F.upper("job_name").alias("name")).agg(
        F.min("file_name").alias("source")
    )
    references = jobs.select(
        F.col("file_name").alias("node"),
        F.explode(F.array_append("depends_on", F.col("job_name"))).alias("name"),
    )
    components = find_connected_components(
        join_lookup(
            references.withColumn("name", F.upper("name")),
            defining_files,
            ["name"],
            "inner",
        )
    )
    files = (
        scripts.join(jobs.groupBy("file_name").count(), "file_name", "left")
        .join(components.withColumnRenamed("node", "file_name"), "file_name", "left")
        .select(
            "file_name", F.coalesce("component", "file_name").alias("group_id"), "count"
        )
    )
    group_totals = files.groupBy("group_id").agg(
        F.count("*").alias("group_files"),
        F.sum(F.zeroifnull("count")).alias("group_jobs"),
    )
    return join_lookup(files.drop("count"), group_totals, ["group_id"])
