"""Command-line interface with one subcommand per job. Spark settings come from ``spark-submit`` as usual."""

import hashlib
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tradelake import schemas
from tradelake.functions.times import utc_now
from tradelake.operators.constraints import CURATED_TRADES
from tradelake.operators.job_runs import rank_runs_by_recency
from tradelake.operators.reconciliation import Tolerances
from tradelake.operators.rollups import summarize_day
from tradelake.operators.sample_feed import FeedSpec
from tradelake.plans import (
    daily_chain,
    end_of_day,
    enrichment,
    job_migration,
    quarantine,
    reporting,
    trade_load,
)
from tradelake.plans.backfill import backfill_curated
from tradelake.plans.errors import LoadCheckFailed
from tradelake.plans.intake import stage_versions
from tradelake.plans.lake import Lake
from tradelake.plans.run_log import persist_runs, run_log
from tradelake.plans.sample_feed import build_seed_market, write_sample_feed
from tradelake.queries.index import queries_by_name
from tradelake.session import build_session
from tradelake.sources.jdbc import JdbcTable
from tradelake.sources.landing import write_landing
from tradelake.streaming.curate import curate_stream
from tradelake.streaming.ingest import ingest_stream
from tradelake.streaming.replay import run_until_complete

# A command's output: a DataFrame, a status message, or None.
CommandResult = DataFrame | str | None
Command = Callable[[SparkSession, Namespace], CommandResult]

_PREVIEW_ROWS = 40
_DATE_ARGUMENT = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--namespace": {
        "help": "catalog namespace of the lake's tables (default: derived from the folder)"
    },
    "--landing": {"required": True, "help": "folder of JSON Lines trade drops"},
    "--infer": {
        "action": "store_true",
        "help": "infer the schema instead of declaring it",
    },
    "--clearing": {"required": True, "help": "Parquet table of clearing records"},
    "--messages": {
        "required": True,
        "help": "Parquet table of raw messages with their ingestion times",
    },
    "--runs": {"required": True, "help": "Parquet table of job runs"},
    "--table": {
        "required": True,
        "help": "staging table in the database of spark.tradelake.jdbc.url",
    },
    "--staged": {
        "help": "Parquet table of trade versions to stage first; unfit rows are held back"
    },
    "--instruments": {
        "help": "Parquet table of instrument revisions, to store enriched trades too"
    },
    "--revisions": {
        "required": True,
        "help": "Parquet table of all instrument revisions known now",
    },
    "--since": {
        "type": int,
        "required": True,
        "help": "the last version of curated already seen",
    },
    "--desk": {"help": "exact name of the desk (default: the trades without one)"},
    "--date": {**_DATE_ARGUMENT, "help": "UTC trade date (default: today)"},
    "--first": {**_DATE_ARGUMENT, "help": "first load date (default: the earliest)"},
    "--last": {**_DATE_ARGUMENT, "help": "last load date (default: the latest)"},
    "--price-tolerance": {"type": Decimal, "default": Tolerances.price},
    "--quantity-tolerance": {"type": Decimal, "default": Tolerances.quantity},
    "--load-job": {"required": True, "help": "name of the job that loads curated"},
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when all files are read",
    },
    "--files-per-batch": {"type": int},
    "--scripts": {"required": True, "help": "folder of legacy scheduler scripts"},
    "--manifests": {"required": True, "help": "folder of JSON job manifests"},
    "--strict": {
        "action": "store_true",
        "help": "fail on any problem, writing nothing",
    },
    "--allow-outside-prerequisites": {"action": "store_true"},
    "--strip-byte-order-mark": {
        "action": "store_true",
        "help": "drop such a mark from the start of each file",
    },
    "--shared-mount": {
        "action": "store_true",
        "help": "the local output folder is mounted on every executor",
    },
    "--into": {"required": True, "help": "folder to write to"},
    "--count": {"type": int, "default": 500},
    "--amend-rate": {"type": float, "default": FeedSpec.amend_rate},
    "--defect-rate": {"type": float, "default": FeedSpec.defect_rate},
    "--seed": {"type": int, "default": FeedSpec.seed},
    "--like": {
        "help": "Parquet table of trades whose symbols, prices and desks to use"
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--out": {
        "help": "new folder for the whole result, as Parquet (default: print a preview)"
    },
    "job": {"help": "job name, in any case"},
    "query": {
        "choices": sorted(queries_by_name()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}
_LAKE_OPTIONS = ("--lake", "--namespace")
_FILE_OPTIONS = ("--strip-byte-order-mark", "--shared-mount")
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a function as subcommand ``name`` with the given ``_OPTIONS``. Its docstring is the help text."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake(spark, args.lake, args.namespace)


def _resolve_date(args: Namespace) -> date:
    return args.date or utc_now().date()


def _format_merge_summary(lake: Lake, upserted_df: DataFrame) -> str:
    return f"{upserted_df.count()} trades inserted or replaced; curated is at version {lake.curated.version()}"


@_command(
    "generate",
    "--into",
    "--count",
    "--date",
    "--amend-rate",
    "--defect-rate",
    "--seed",
    "--like",
)
def _generate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Write a seeded sample feed with amendments and defects."""
    spec = FeedSpec(
        args.count, _resolve_date(args), args.amend_rate, args.defect_rate, args.seed
    )
    write_sample_feed(
        spec,
        spark.read.parquet(args.like) if args.like else build_seed_market(spark),
        args.into,
    )
    return (
        f"{spec.count} trades, {spec.amendments} amendments and {spec.defects} defects"
    )


@_command("ingest", *_LAKE_OPTIONS, "--landing", "--infer")
def _ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Overwrite the bronze table with the contents of the landing folder."""
    return f"{trade_load.ingest_bronze(_open_lake(spark, args), args.landing, infer=args.infer)} messages in bronze"


@_command("transform", *_LAKE_OPTIONS, "--instruments")
def _transform(spark: SparkSession, args: Namespace) -> CommandResult:
    """Quarantine invalid messages and overwrite the silver table."""
    instruments_df = (
        spark.read.schema(schemas.INSTRUMENTS).parquet(args.instruments)
        if args.instruments
        else None
    )
    return f"{trade_load.transform_silver(_open_lake(spark, args), instruments=instruments_df)} trades in silver"


@_command("restate", *_LAKE_OPTIONS, "--revisions")
def _restate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Apply late-arriving instrument revisions to the enriched trades."""
    instruments_df = spark.read.schema(schemas.INSTRUMENTS).parquet(args.revisions)
    return f"{enrichment.restate(_open_lake(spark, args), instruments_df).count()} trades restated"


@_command("load", *_LAKE_OPTIONS)
def _load(spark: SparkSession, args: Namespace) -> CommandResult:
    """Publish the gold layer and merge silver into the curated table."""
    lake = _open_lake(spark, args)
    return _format_merge_summary(lake, trade_load.load_curated(lake))


@_command("load-all", *_LAKE_OPTIONS, "--landing")
def _load_all(spark: SparkSession, args: Namespace) -> CommandResult:
    """Load the landing folder through every layer and print the control totals."""
    return trade_load.load_all(_open_lake(spark, args), args.landing)


@_command("stage", *_LAKE_OPTIONS, "--table")
def _stage(spark: SparkSession, args: Namespace) -> CommandResult:
    """Overwrite a JDBC staging table with the silver trades."""
    staging_table = JdbcTable.configured(spark, args.table, CURATED_TRADES)
    trade_load.load_database_staging(_open_lake(spark, args), staging_table)
    return f"{staging_table.count()} trades staged"


@_command("merge", *_LAKE_OPTIONS, "--staged")
def _merge(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge the staging table into the curated table, then clear staging."""
    lake = _open_lake(spark, args)
    rejects_summary = ""
    if args.staged:
        batch_id = hashlib.sha256(args.staged.encode()).hexdigest()[:16]
        validated_df = stage_versions(
            lake, spark.read.schema(schemas.STAGED).parquet(args.staged), batch_id
        )
        rejects_summary = f"; {validated_df.filter('size(reasons) > 0').count()} rows held back as batch {batch_id}"
    return _format_merge_summary(lake, trade_load.merge_staging(lake)) + rejects_summary


@_command("merge-database", *_LAKE_OPTIONS, "--table")
def _merge_database(spark: SparkSession, args: Namespace) -> CommandResult:
    """Merge a JDBC staging table into the curated table, then clear staging."""
    lake = _open_lake(spark, args)
    staging_table = JdbcTable.configured(spark, args.table, CURATED_TRADES)
    return _format_merge_summary(
        lake, trade_load.merge_database_staging(lake, staging_table)
    )


@_command("changes", *_LAKE_OPTIONS, "--since", "--out")
def _list_changes(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the changes merged into the curated table after a given version."""
    return trade_load.curated_changes(_open_lake(spark, args), args.since)


@_command("export", *_LAKE_OPTIONS, "--into")
def _export(spark: SparkSession, args: Namespace) -> CommandResult:
    """Export the curated table as JSON Lines landing files."""
    write_landing(_open_lake(spark, args).curated.read(), args.into)


@_command("daily", *_LAKE_OPTIONS, "--landing", "--clearing", "--date")
def _run_daily(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run or resume the daily pipeline, from ingestion to the desk report."""
    clearing_df = spark.read.schema(schemas.CLEARING).parquet(args.clearing)
    steps = daily_chain.run_daily_chain(
        _open_lake(spark, args), str(_resolve_date(args)), args.landing, clearing_df
    )
    return f"ran {', '.join(steps)}" if steps else "every step had already succeeded"


@_command("backfill", *_LAKE_OPTIONS, "--messages", "--first", "--last")
def _backfill(spark: SparkSession, args: Namespace) -> CommandResult:
    """Backfill the curated table for a range of missed daily loads."""
    backfill_curated(
        _open_lake(spark, args),
        spark.read.parquet(args.messages),
        args.first,
        args.last,
    )


@_command("rejects", *_LAKE_OPTIONS, "--out")
def _list_rejects(spark: SparkSession, args: Namespace) -> CommandResult:
    """List unrecovered quarantined messages across all jobs."""
    return quarantine.read_unrecovered_rejects(_open_lake(spark, args))


@_command("replay", *_LAKE_OPTIONS)
def _replay(spark: SparkSession, args: Namespace) -> CommandResult:
    """Repair quarantined messages and merge them into the silver table."""
    return f"{quarantine.replay(_open_lake(spark, args)).count()} trades recovered"


@_command(
    "reconcile",
    *_LAKE_OPTIONS,
    "--clearing",
    "--price-tolerance",
    "--quantity-tolerance",
)
def _reconcile(spark: SparkSession, args: Namespace) -> CommandResult:
    """Reconcile curated trades against the clearing feed and overwrite the stored result."""
    lake = _open_lake(spark, args)
    clearing_df = spark.read.schema(schemas.CLEARING).parquet(args.clearing)
    tolerances = Tolerances(args.price_tolerance, args.quantity_tolerance)
    end_of_day.publish_reconciliation(
        lake, lake.curated.read(), clearing_df, tolerances
    )
    return end_of_day.reconciliation_table(lake).read().groupBy("status").count()


@_command("summary", *_LAKE_OPTIONS, "--date", "--out")
def _summarize_day(spark: SparkSession, args: Namespace) -> CommandResult:
    """Summarize one day of curated trades."""
    return summarize_day(
        _open_lake(spark, args).curated_on([_resolve_date(args)]), _resolve_date(args)
    ).orderBy("sort_order")


@_command("desk-report", *_LAKE_OPTIONS, "--desk", "--out")
def _desk_report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Fetch one desk's rows from the report written by the daily pipeline."""
    return end_of_day.fetch_desk_report(_open_lake(spark, args), args.desk).orderBy(
        "trade_date", ascending=False
    )


@_command("refresh-gold", *_LAKE_OPTIONS)
def _refresh_gold(spark: SparkSession, args: Namespace) -> CommandResult:
    """Recompute the gold rollup of curated trades for the dates affected by merges."""
    return f"{len(reporting.refresh_gold(_open_lake(spark, args)))} dates rewritten"


@_command("refresh-report", *_LAKE_OPTIONS, "--runs", "--load-job")
def _refresh_report(spark: SparkSession, args: Namespace) -> CommandResult:
    """Rebuild the activity report if the latest curated load succeeded."""
    lake = _open_lake(spark, args)
    runs_df = spark.read.schema(schemas.JOB_RUNS).parquet(args.runs)
    if not reporting.refresh_activity_report(
        lake, lake.curated.read(), runs_df, args.load_job
    ):
        raise LoadCheckFailed(
            f"the latest run of {args.load_job} did not succeed; the report is unchanged"
        )


@_command("stream-ingest", *_LAKE_OPTIONS, "--landing", "--files-per-batch", "--follow")
def _stream_ingest(spark: SparkSession, args: Namespace) -> CommandResult:
    """Append new landing files to the bronze table."""
    _run_stream(
        ingest_stream(_open_lake(spark, args), args.landing, args.files_per_batch),
        args.follow,
    )


@_command("stream-curate", *_LAKE_OPTIONS, "--landing", "--files-per-batch", "--follow")
def _stream_curate(spark: SparkSession, args: Namespace) -> CommandResult:
    """Validate new landing files and upsert them into the curated table."""
    _run_stream(
        curate_stream(_open_lake(spark, args), args.landing, args.files_per_batch),
        args.follow,
    )


def _run_stream(job, follow: bool) -> None:
    if follow:
        job.start().awaitTermination()
    else:
        run_until_complete(job)


@_command(
    "migrate-jobs",
    "--scripts",
    "--into",
    "--strict",
    "--allow-outside-prerequisites",
    *_FILE_OPTIONS,
)
def _migrate_jobs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Convert legacy scheduler scripts to JSON manifests."""
    options = (
        args.strict,
        args.allow_outside_prerequisites,
        args.strip_byte_order_mark,
        args.shared_mount,
    )
    jobs_df = job_migration.migrate_scripts(spark, args.scripts, args.into, *options)
    return f"{jobs_df.count()} jobs converted"


@_command("register-jobs", *_LAKE_OPTIONS, "--manifests", "--strip-byte-order-mark")
def _register_jobs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Register JSON manifests in the job catalog."""
    job_migration.register_manifests(
        _open_lake(spark, args), args.manifests, args.strip_byte_order_mark
    )


@_command("find-job", *_LAKE_OPTIONS, "job")
def _find_job(spark: SparkSession, args: Namespace) -> CommandResult:
    """Look up a job in the catalog."""
    return job_migration.find_job(_open_lake(spark, args), args.job)


@_command("list-jobs", *_LAKE_OPTIONS, "--out")
def _list_jobs(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the registered jobs."""
    return (
        job_migration.catalog_table(_open_lake(spark, args))
        .read()
        .orderBy("name_key")
        .drop("name_key")
    )


@_command("order-jobs", *_LAKE_OPTIONS, "--out")
def _order_jobs(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the registered jobs in dependency order. Fails on a cycle or an unknown prerequisite."""
    return job_migration.checked_run_order(_open_lake(spark, args))


@_command("log-runs", *_LAKE_OPTIONS, "--runs")
def _log_runs(spark: SparkSession, args: Namespace) -> CommandResult:
    """Upsert job runs into the run log."""
    persist_runs(
        _open_lake(spark, args), spark.read.schema(schemas.JOB_RUNS).parquet(args.runs)
    )


@_command("list-runs", *_LAKE_OPTIONS, "--out")
def _list_runs(spark: SparkSession, args: Namespace) -> CommandResult:
    """List the logged job runs and daily pipeline steps, newest first."""
    lake = _open_lake(spark, args)
    columns = schemas.JOB_RUNS.names
    runs_df = (
        run_log(lake)
        .read()
        .select(columns)
        .union(daily_chain.step_log(lake).read().select(columns))
    )
    return rank_runs_by_recency(runs_df).orderBy("sort_order")


@_command("query", "query", "--data", "--out")
def _query(spark: SparkSession, args: Namespace) -> CommandResult:
    """Run a named query over a folder of input tables."""
    return queries_by_name()[args.query](spark, args.data)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit code: 0 on success, 1 if a load check failed."""
    parser = ArgumentParser(
        prog="tradelake", description="Spark jobs for versioned trade feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, out=None)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
    except LoadCheckFailed as exc:
        print(f"tradelake: {exc}", file=sys.stderr)
        return 1
    if not isinstance(result, DataFrame):
        print(result or "done")
    elif args.out:
        result.write.parquet(args.out)
    else:
        result.show(_PREVIEW_ROWS, truncate=False)
    return 0
