import json
from datetime import date

import pytest

from tests.support import parse_utc, collect_dicts, make_df, job, run, values
from tradelake import schemas
from tradelake.operators.calendars import compute_calendar_adherence
from tradelake.operators.job_graph import compute_start_windows
from tradelake.plans import job_migration, run_log
from tradelake.plans.errors import LoadCheckFailed
from tradelake.sources import folders, scratch
from tradelake.sources.text_files import read_documents, write_documents

MORNING_SCRIPT = """
/* insert_job: RETIRED */
insert_job: FETCH
command: fetch.sh --all
n_retrys: 5
priority: 2

INSERT_JOB: Clean
command: "clean.sh"
condition: s(fetch)
start_times: "04:45"
"""


@pytest.fixture
def scripts(tmp_path):
    scripts_dir = tmp_path / "scripts"
    scripts_dir.mkdir()
    (scripts_dir / "morning.jil").write_text(MORNING_SCRIPT)
    (scripts_dir / "evening.jil").write_text(
        "insert_job: SEND\ncommand: send.sh\ncondition: s(CLEAN)", "utf-8-sig"
    )
    (scripts_dir / "notes.jil").write_text("/* nothing here */")
    return scripts_dir


def read_manifest(output_dir, name):
    return json.loads((output_dir / "manifests" / f"{name}.json").read_text())


@pytest.mark.parametrize("mounted", [True, False], ids=["mounted", "through Hadoop"])
def test_documents_round_trip_with_special_names_and_overwrite_per_file(
    spark, tmp_path, monkeypatch, mounted
):
    def write(text, names):
        documents = make_df(
            spark,
            schemas.TEXT_FILES,
            [{"file_name": name, "file_text": text} for name in names],
        )
        write_documents(documents, str(tmp_path / "all files"))

    if not mounted:
        monkeypatch.setattr(folders, "mounted_path", lambda *_: None)
    names = [
        "a b.jil",
        "k\u00f6ln.json",
        "_b.jil",
        ".c.json",
        "d:e+%41.json",
        "f.gz",
        "../g.json",
        "[h]*.json",
    ]
    write("", ["kept.json", *names])
    write("\u00e9\r\n", names)
    stored = dict(values(read_documents(spark, str(tmp_path / "all files"))))
    assert stored == {"kept.json": "\n", **dict.fromkeys(names, "\u00e9\r\n\n")}
    assert [path.name for path in tmp_path.iterdir()] == ["all files"]


def test_migrated_manifests_can_be_registered_in_catalog(
    spark, lake, scripts, tmp_path
):
    job_migration.migrate_scripts(
        spark,
        str(scripts),
        str(tmp_path / "out"),
        strict=True,
        strip_byte_order_mark=True,
    )
    assert read_manifest(tmp_path / "out", "notes.jil") == []
    assert read_manifest(tmp_path / "out", "morning.jil") == [
        {
            "name": "FETCH",
            "command": "fetch.sh --all",
            "dependsOn": [],
            "maxRetries": 5,
            "priority": "High",
        },
        {
            "name": "Clean",
            "command": "clean.sh",
            "dependsOn": ["fetch"],
            "startTime": "04:45:00",
        },
    ]
    job_migration.register_manifests(lake, str(tmp_path / "out/manifests"))
    result = job_migration.find_job(lake, "cLEAN")
    assert values(result, "job_name", "depends_on", "max_retries", "priority") == [
        ("Clean", ["fetch"], 3, "Normal")
    ]
    assert job_migration.find_job(lake, "retired").isEmpty()


def test_strict_migration_writes_nothing_on_validation_failure(
    spark, scripts, tmp_path
):
    (scripts / "broken.jil").write_text("insert_job: LOST\ncondition: s(ELSEWHERE)")
    output_dir = tmp_path / "out"
    with pytest.raises(LoadCheckFailed, match="missing_command"):
        job_migration.migrate_scripts(
            spark,
            str(scripts),
            str(output_dir),
            strict=True,
            allow_outside_prerequisites=True,
        )
    assert not output_dir.exists()

    job_migration.migrate_scripts(spark, str(scripts), str(output_dir))
    problems = values(
        spark.read.parquet(str(output_dir / "problems")), "problem", "prerequisite"
    )
    assert problems == [("missing_command", None), ("unknown_dependency", "ELSEWHERE")]


def test_registration_persists_rejections_and_is_idempotent(spark, lake, tmp_path):
    entries = [
        {"name": "stored", "command": "other"},
        {
            "name": "New",
            "command": "first",
            "dependsOn": "STORED",
            "maxRetries": 2.5,
            "machine": {"pool": 1},
        },
        {"name": "NEW", "command": "second"},
        {"name": "idle"},
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(json.dumps(entries, indent=2))
    (tmp_path / "in/b.json").write_text(json.dumps(entries[0]))
    job_migration.adopt_catalog(
        lake, make_df(spark, schemas.JOB_CATALOG, [job("STORED")])
    )

    def read_values(table, *columns):
        return values(spark.table(f"{lake.name}.{table}"), *columns)

    for _ in range(2):
        job_migration.register_manifests(lake, str(tmp_path / "in"))
        catalog = read_values("job_catalog", "job_name", "command", "source_file")
        assert catalog == [("New", "first", "a.json"), ("STORED", "run", None)]
        assert read_values("rejected_job_files", "source_file") == ["b.json"]
        assert read_values("rejected_job_entries", "entry_no", "rejection") == [
            (4, "missing_command")
        ]
        assert read_values("job_name_conflicts", "entry_no", "winner_name") == [
            (1, "STORED"),
            (3, "New"),
        ]
    [new_job] = collect_dicts(job_migration.find_job(lake, "new"))
    assert (new_job["depends_on"], new_job["max_retries"], new_job["machine"]) == (
        [],
        3,
        "azure-batch-pool",
    )


def test_reloading_run_upserts_row_and_clears_rejection(spark, lake):
    pending = run("r2", status="Pending", start=None, end=None)
    initial_runs = [
        run("r1", status="Running", end=None),
        pending,
        run("r3", "J" * 129),
    ]
    run_log.persist_runs(lake, make_df(spark, schemas.JOB_RUNS, initial_runs))
    rejected_table = run_log.refused_runs(lake)
    reasons = dict(values(rejected_table.read(), "run_id", "reasons"))
    assert reasons == {"r2": ["started_at_null_value"], "r3": ["job_name_too_long"]}

    run_log.persist_runs(
        lake, make_df(spark, schemas.JOB_RUNS, [run("r1"), run("r2", status="Failed")])
    )
    assert values(run_log.run_log(lake).read(), "run_id", "status") == [
        ("r1", "Succeeded"),
        ("r2", "Failed"),
    ]
    assert values(rejected_table.read(), "run_id") == ["r3"]


def test_calendar_adherence_distinguishes_missed_days_from_unscheduled_runs(spark):
    def make_run_on_day(day, name):
        return {
            **run(f"{name}{day}", name),
            "started_at": None,
            "completed_at": parse_utc(f"2026-07-{day:02d} 23:59"),
        }

    # The run history spans Thursday the 2nd to Tuesday the 7th, so only Friday through Monday are evaluated.
    runs = [
        make_run_on_day(2, "other"),
        make_run_on_day(3, "daily"),
        make_run_on_day(4, "DAILY"),
        make_run_on_day(4, "Daily"),
        make_run_on_day(7, "other"),
    ]
    calendar_by_job = {
        "Daily": "weekdays",
        "Close": "month_end",
        "Other": "Weekdays",
        "Idle": None,
    }
    catalog = make_df(
        spark,
        schemas.JOB_CATALOG,
        [job(name, calendar=calendar) for name, calendar in calendar_by_job.items()],
    )
    due_days = [("weekdays", day) for day in (2, 3, 3, 6, 7)] + [("month_end", 31)]
    calendars = make_df(
        spark,
        schemas.JOB_CALENDARS,
        [{"calendar": c, "due_date": date(2026, 7, day)} for c, day in due_days],
    )
    assert values(
        compute_calendar_adherence(
            make_df(spark, schemas.JOB_RUNS, [*runs, make_run_on_day(5, "other")]),
            catalog,
            calendars,
        )
    ) == [
        ("CLOSE", "month_end", True, 0, 0, 0, 0),
        ("DAILY", "weekdays", True, 2, 2, 1, 1),
        ("IDLE", None, False, 0, None, None, None),
        ("OTHER", "Weekdays", False, 1, None, None, None),
    ]


def test_invalid_manifest_values_fall_back_to_defaults(answer):
    entries = [
        {
            "name": "A",
            "priority": True,
            "startTime": 7,
            "description": False,
            "maxRetries": "5",
            "dependsOn": ["X", 1],
        },
        {"name": "B", "priority": "urgent", "startTime": "25:99", "calendar": 1},
        {
            "name": "C",
            "priority": "hIGH",
            "startTime": "23:59:59",
            "description": " 7",
            "maxRetries": 0,
        },
        {"name": "D", "priority": 0, "calendar": "", "dependsOn": ["x"]},
    ]
    manifest = {
        "file_name": "a.json",
        "file_text": json.dumps([{**entry, "command": "run"} for entry in entries]),
    }
    columns = (
        "job_name",
        "priority",
        "start_time",
        "description",
        "calendar",
        "max_retries",
        "depends_on",
    )
    assert answer("job_catalog_load", *columns, job_manifests=[manifest]) == [
        ("A", "Normal", None, None, None, 3, []),
        ("B", "Normal", None, None, None, 3, []),
        ("C", "High", "23:59:59", " 7", None, 0, []),
        ("D", "Low", None, None, "", 3, ["x"]),
    ]


def test_script_queries_handle_byte_order_mark_consistently(answer):
    script = {"file_name": "a.jil", "file_text": "\ufeffinsert_job: A\ninsert_job: B"}
    for query in ("job_script_attributes", "job_script_migration"):
        assert answer(query, "job_no", "job_name", job_scripts=[script]) == [(1, "B")]


def test_write_documents_rejects_unshared_local_path_on_cluster(
    spark, tmp_path, monkeypatch
):
    documents = make_df(
        spark, schemas.TEXT_FILES, [{"file_name": "a.json", "file_text": "[]"}]
    )
    shared_path = scratch.new_scratch_path(spark, "documents")
    monkeypatch.setattr(scratch, "is_single_machine", lambda _: False)
    with pytest.raises(ValueError, match="its own disk"):
        write_documents(documents, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
    write_documents(documents, shared_path)
    write_documents(documents, str(tmp_path / "out"), shared_mount=True)
    assert (tmp_path / "out/a.json").exists()


def test_only_jobs_off_the_critical_path_have_slack(spark):
    catalog = [
        job("A"),
        job("FAST", "A"),
        job("SLOW", "A"),
        job("Z", "FAST", "SLOW"),
        job("LOOP", "LOOP", "FAST"),
    ]
    runs = [
        run("r1", "A"),
        run("r2", "FAST", end="06:01"),
        run("r3", "SLOW"),
        run("r4", "LOOP", end="23:00"),
    ]
    windows = compute_start_windows(
        make_df(spark, schemas.JOB_CATALOG, catalog),
        make_df(spark, schemas.JOB_RUNS, runs),
    )
    assert dict(values(windows, "job_name", "slack_ms")) == {
        "A": 0,
        "FAST": 9 * 60_000,
        "SLOW": 0,
        "Z": 0,
    }
