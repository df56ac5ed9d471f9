import json
from datetime import date

import pytest

from tests.support import drop, make_message, record, run, trade, values, write_tables
from tradelake.cli import main
from tradelake.plans.lake import Lake
from tradelake.plans.run_log import run_log
from tradelake.schemas import STAGED
from tradelake.sources.landing import read_landing


@pytest.fixture
def command(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_cli


@pytest.fixture
def in_lake(command, lake):
    return lambda *args, status=0: command(*args, "--lake", lake.root, status=status)


def test_generated_feed_loads_into_curated_step_by_step(
    spark, configure, command, in_lake, lake, database_url, tmp_path
):
    landing_dir = tmp_path / "landing"
    date_args = ("--date", "2026-07-01")
    assert "200 trades, 20 amendments and 10 defects" in command(
        "generate", "--count", 200, *date_args, "--into", landing_dir
    )
    assert "230 messages" in in_lake("ingest", "--landing", landing_dir)
    assert "200 trades" in in_lake("transform")
    assert "200 trades" in in_lake("load")
    assert (
        lake.quarantine.read().count(),
        lake.curated.read().filter("version = 2").count(),
    ) == (10, 20)
    assert "ALDER" in in_lake("summary", *date_args)
    assert "1 dates" in in_lake("refresh-gold")
    configure({"spark.tradelake.jdbc.url": database_url})
    assert "200 trades" in in_lake("stage", "--table", "staged")

    replica_args = ("--lake", tmp_path / "copy")
    assert command("merge-database", "--table", "staged", *replica_args).startswith(
        "200 trades"
    )
    assert command("merge-database", "--table", "staged", *replica_args).startswith(
        "0 trades"
    )
    assert values(
        Lake(spark, str(replica_args[1])).curated.read(), *STAGED.names
    ) == values(lake.curated.read(), *STAGED.names)


def test_stream_ingest_produces_same_row_counts_as_batch(
    command, in_lake, lake, tmp_path
):
    command(
        "generate",
        "--count",
        200,
        "--date",
        "2026-07-01",
        "--into",
        tmp_path / "landing",
    )
    in_lake("stream-ingest", "--landing", tmp_path / "landing")
    in_lake("transform")
    in_lake("load")
    layers = lake.bronze, lake.quarantine, lake.silver, lake.curated
    assert [layer.read().count() for layer in layers] == [230, 10, 200, 200]


def test_replay_recovers_only_streamed_rejects_that_meet_curated_constraints(
    in_lake, lake, tmp_path
):
    drop(
        tmp_path / "in",
        "a.json",
        make_message("mended", side="b"),
        make_message("unfit", side="b", symbol=None),
    )
    in_lake("stream-curate", "--landing", tmp_path / "in")
    assert "1 trades recovered" in in_lake("replay")
    assert values(lake.silver.read(), "trade_id") == ["mended"]
    assert "unfit" in (output := in_lake("rejects")) and "mended" not in output


def test_external_merge_rejects_invalid_rows(in_lake, lake, tmp_path):
    staged = [trade(), trade(None), trade("T2", version=None, symbol="S" * 99)]
    input_dir = write_tables(tmp_path / "data", staged_trades=staged)
    assert "2 rows held back" in in_lake(
        "merge", "--staged", f"{input_dir}/staged_trades.parquet"
    )
    assert values(lake.curated.read(), "trade_id") == ["T1"]


def test_enriched_trades_are_restated_once(in_lake, tmp_path):
    drop(tmp_path / "in", "a.json", make_message(), make_message("T2", symbol="BIRCH"))
    instruments_path = write_tables(tmp_path / "early") + "/instruments.parquet"
    revisions_dir = write_tables(
        tmp_path / "late",
        instruments=[{"symbol": "ALDER", "valid_from": date(2026, 7, 1)}],
    )
    in_lake("ingest", "--landing", tmp_path / "in")
    in_lake("transform", "--instruments", instruments_path)
    outputs = [
        in_lake("restate", "--revisions", f"{revisions_dir}/instruments.parquet")
        for _ in range(2)
    ]
    assert [output.split()[0] for output in outputs] == ["1", "0"]


def test_merged_versions_appear_in_change_feed_and_export(spark, in_lake, tmp_path):
    for version, staged in enumerate(
        [[trade(), trade("T2")], [trade(version=2, price=11)], [trade("T3")]], 1
    ):
        input_dir = write_tables(tmp_path / f"data{version}", staged_trades=staged)
        assert f"version {version}" in in_lake(
            "merge", "--staged", f"{input_dir}/staged_trades.parquet"
        )

    in_lake("changes", "--since", 1, "--out", tmp_path / "changes")
    changes = values(spark.read.parquet(str(tmp_path / "changes")))
    assert changes == [
        ("T1", "update", 2, 1, ["price"], 100),
        ("T3", "insert", 1, None, [], 1000),
    ]
    in_lake("export", "--into", tmp_path / "export")
    assert values(read_landing(spark, str(tmp_path / "export")), "version") == [
        "1",
        "1",
        "2",
    ]


def test_daily_pipeline_writes_desk_report_and_logs_runs(in_lake, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(json.dumps(make_message(ingested_at=None)))
    clearing_path = write_tables(tmp_path / "data") + "/clearing_records.parquet"
    assert "ran ingest" in in_lake(
        "daily", "--landing", tmp_path / "in", "--clearing", clearing_path
    )
    assert "1050.000000" in in_lake("desk-report", "--desk", "EQUITY")
    assert in_lake("list-runs").count("Succeeded") == 5


def test_order_jobs_sorts_topologically_and_fails_on_missing_or_cyclic_dependencies(
    in_lake, tmp_path
):
    def register_jobs(**dependencies):
        manifest_dir = tmp_path / "".join(dependencies)
        manifest_dir.mkdir()
        jobs = [
            {"name": name, "command": "run", "dependsOn": depends_on}
            for name, depends_on in dependencies.items()
        ]
        (manifest_dir / "jobs.json").write_text(json.dumps(jobs))
        in_lake("register-jobs", "--manifests", manifest_dir)

    register_jobs(CLEAN=["fetch"])
    assert "unregistered job, such as CLEAN" in in_lake("order-jobs", status=1)
    register_jobs(FETCH=[])
    ordered = in_lake("order-jobs")
    listed = in_lake("list-jobs")
    assert ordered.index("FETCH") < ordered.index("CLEAN") and listed.index(
        "CLEAN"
    ) < listed.index("FETCH")
    register_jobs(PING=["PONG"], PONG=["PING"])
    assert "2 jobs are on or behind a dependency cycle" in in_lake(
        "order-jobs", status=1
    )


def test_streamed_and_backfilled_trades_share_one_curated_table(
    in_lake, lake, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        json.dumps(make_message("streamed", ingested_at=None))
    )
    in_lake("stream-ingest", "--landing", tmp_path / "in")
    in_lake("stream-curate", "--landing", tmp_path / "in")
    input_dir = write_tables(
        tmp_path / "data", bronze_trades=[make_message()], clearing_records=[record(1)]
    )
    in_lake(
        "backfill",
        "--messages",
        f"{input_dir}/bronze_trades.parquet",
        "--first",
        "2026-07-01",
    )

    assert values(lake.bronze.read(), "trade_id") == ["streamed"]
    assert values(lake.curated.read(), "trade_id", "source_file") == [
        ("T1", None),
        ("streamed", "a.json"),
    ]
    statuses = in_lake(
        "reconcile",
        "--clearing",
        f"{input_dir}/clearing_records.parquet",
        "--price-tolerance",
        "0.5",
    )
    assert (
        "matched" in statuses
        and "missing_in_clearing" in statuses
        and "break" not in statuses
    )


def test_query_command_writes_parquet_output(spark, command, tmp_path):
    input_dir = write_tables(tmp_path / "data", job_runs=[run("r1")])
    command("query", "run_history", "--data", input_dir, "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).first().duration_seconds == 600


def test_failed_check_prints_error_and_exits_with_status_1(in_lake, lake, tmp_path):
    runs_path = (
        write_tables(tmp_path / "data", job_runs=[run("r1", "LOAD", "Failed")])
        + "/job_runs.parquet"
    )
    in_lake("log-runs", "--runs", runs_path)
    assert values(run_log(lake).read(), "status") == ["Failed"]
    assert "did not succeed" in in_lake(
        "refresh-report", "--runs", runs_path, "--load-job", "load", status=1
    )
