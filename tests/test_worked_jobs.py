"""Test job script, run and retry queries against hand-computed results."""

from datetime import date

from tests.support import parse_utc, attempt, job, run


def clock(time):
    return parse_utc(f"2026-07-01 {time}")


def scripts(**text_by_file):
    return [
        {"file_name": name, "file_text": text} for name, text in text_by_file.items()
    ]


def test_attribute_parsing_strips_comments_and_quotes_but_keeps_inline_attribute(
    answer,
):
    script = 'owner: o\nINSERT_JOB : A job_type: c\r\ncommand: ""x /* gone\n*/y" \rn2: no\nempty:\ninsert_job:B /* open'
    assert answer("job_script_attributes", job_scripts=scripts(a=script)) == [
        ("a", 1, 1, "A job_type: c", "insert_job", "A job_type: c"),
        ("a", 1, 2, "A job_type: c", "command", "x y"),
        ("a", 2, 1, "B /* open", "insert_job", "B /* open"),
    ]


def test_dependency_edges_use_last_condition_and_resolve_to_nearest_definition(answer):
    script = "insert_job: A\ncondition: s(OLD)\ncondition: success(a) or S(B) & f(X) & s(C) & s(C,12.00)"
    result = answer(
        "job_script_edges",
        job_scripts=scripts(a=script, b="insert_job: b"),
        job_catalog=map(job, "ABC"),
    )
    assert result == [
        ("a", 1, 1, "A", "a", "same_file"),
        ("a", 1, 2, "A", "B", "other_file"),
        ("a", 1, 3, "A", "C", "catalog"),
        ("a", 1, 4, "A", "C,12.00", "unknown"),
    ]


def test_each_migration_warning_is_reported_only_for_matching_jobs(answer):
    job_definitions = [
        "A\ncondition: s(ORDER) & success(FOR)\nn_retrys: +2",
        "B\ncondition: s(X,1) OR f(Y)",
        "C box: D\nstart_times: 1:00,2:00",
        "E\npriority: 1\nPRIORITY: 2147483648",
    ]
    script = "".join(f"insert_job: {definition}\n" for definition in job_definitions)
    assert answer(
        "job_migration_warnings", "job_no", "warning", job_scripts=scripts(a=script)
    ) == [
        (2, "ignored_test"),
        (2, "look_back"),
        (2, "or_condition"),
        (3, "joined_attribute"),
        (3, "several_start_times"),
        (4, "bad_integer"),
        (4, "repeated_attribute"),
    ]


def test_migration_preserves_dependencies_of_registered_jobs(answer):
    script = "insert_job: a\ncondition: s(B)\ninsert_job: B\ncondition: s(A) & s(GHOST)\ninsert_job: C\ncondition: s(c)"
    assert answer(
        "migrated_job_order", job_scripts=scripts(x=script), job_catalog=[job("A")]
    ) == [
        ("A", None, 0, 1, False),
        ("B", "x", 1, 2, True),
        ("C", "x", None, None, False),
    ]


def test_latest_run_uses_end_time_with_start_time_fallback(answer):
    runs = [
        run("r1", "a"),
        run("r2", "A", "Failed", None, attempt=0),
        run("r9", "A", "Pending", None, None),
        run("r3", "B", "Running", "06:11", None),
        run("r4", "B", "Failed"),
    ]
    assert answer("latest_run_status", job_runs=runs, job_catalog=map(job, "Ac")) == [
        ("A", "r2", "Failed", 0, True, clock("06:10"), True),
        ("B", "r3", "Running", 1, False, None, False),
        ("C", None, None, None, False, None, True),
    ]


def test_reliability_excludes_blocked_runs_and_negative_durations(answer):
    successes = [
        run("r1", end="06:01"),
        run("r2", "a", attempt=2),
        run("r3", end="05:00"),
    ]
    failures = [
        run("r4", status="Failed"),
        run("r5", status="Failed", attempt=0),
        run("r6", "B", "Running"),
    ]
    assert answer("job_reliability", job_runs=successes + failures) == [
        ("A", 5, 3, 1, 1, 1, 0.75, 60, 600),
        ("B", 1, 0, 0, 0, 0, None, None, None),
    ]


def test_outage_ends_only_on_successful_run(answer):
    statuses = ["Failed", "Running", "Failed", "Succeeded", "Failed"]
    runs = [
        run(f"r{n}", status=status, end=f"07:0{n}", attempt=n)
        for n, status in enumerate(statuses)
    ]
    assert answer("job_outages", job_runs=runs) == [
        ("A", "r0", clock("07:00"), 2, 1, clock("07:03"), 180),
        ("A", "r4", clock("07:04"), 1, 0, None, None),
    ]


def test_adjacent_runs_do_not_count_as_concurrent(answer):
    intervals = [
        ("06:00", "06:10"),
        ("06:10", "06:20"),
        ("06:15", "06:30"),
        ("07:00", "07:01"),
        ("06:16", "06:16"),
    ]
    runs = [
        run(f"r{n}", "a", start=start, end=end)
        for n, (start, end) in enumerate(intervals)
    ]
    assert answer(
        "machine_peak_load",
        job_runs=[*runs, run("x", "other")],
        job_catalog=[job("A", machine="m1")],
    ) == [
        (None, 1, 1, clock("06:00"), 600),
        ("m1", 4, 2, clock("06:15"), 1860),
    ]


def test_dependency_must_succeed_on_same_day_by_run_start(answer):
    runs = [run("a"), run("early", "B", start="06:09"), run("just", "b", start="06:10")]
    runs.append(run("next", "B", started_at=parse_utc("2026-07-02")))
    assert answer(
        "run_order_violations",
        job_runs=runs,
        job_catalog=[job("A"), job("B", "a", "A", "GHOST")],
    ) == [
        ("early", "A", "B", clock("06:09"), None),
        ("next", "A", "B", parse_utc("2026-07-02"), clock("06:10")),
    ]


def test_job_start_is_late_only_after_fifteen_minutes(answer):
    job_starts = [
        ("A", "06:15"),
        ("B", "06:15:00.5"),
        ("a", "06:15:00.5"),
        ("A", "05:59"),
        ("C", "09:00"),
    ]
    runs = [
        run(f"r{n}", job_name, start=start)
        for n, (job_name, start) in enumerate(job_starts)
    ]
    catalog = [
        job("A", start_time="06:00:00"),
        job("B", start_time="06:00:00"),
        job("C", start_time="6:00"),
    ]
    result = answer("late_job_starts", job_runs=runs, job_catalog=catalog)
    assert result == [(date(2026, 7, 1), "Normal", 4, 2, 1, 900.5, "A")]


def test_retry_policy_audit_checks_max_retries_and_backoff(answer):
    runs = [
        run(f"r{attempt_count}", status="Failed", attempt=attempt_count)
        for attempt_count in (0, 2, 4, 5)
    ]
    assert answer(
        "retry_policy_audit",
        job_runs=runs,
        job_catalog=[job("A"), job("B", max_retries=8)],
    ) == [
        ("A", 3, 3, 1, 1, 1, 5 + 35 + 75, 35 * 1.25),
        ("B", 8, 0, 0, 0, 0, 0, (315 + 2 * 300) * 1.25),
    ]


def test_failure_causes_group_by_first_error_line_ignoring_case_and_numbers(answer):
    attempts = [
        *[attempt("r1", 1, error=" Disk 12 full \r\nat x")] * 2,
        attempt("r1", 2, start="06:01:00", end="06:01:02.5", error="disk 7 FULL"),
        attempt("r1", 3, "Succeeded"),
        attempt("unlisted", 1, end=None, error="disk 0 full"),
        attempt("unlisted", 3, end="05:00"),
    ]
    assert answer("failure_causes", job_attempts=attempts, job_runs=[run("r1")]) == [
        (None, 1, 1, 0, 0, 0, 0, clock("06:00"), clock("06:00")),
        ("disk # full", 3, 2, 1, 2, 1, 12.5, clock("06:00"), clock("06:01")),
    ]


def test_retry_is_early_below_backoff_and_late_above_max_jitter(answer):
    start_times = ["06:00:00", "06:00:14", "06:00:22.5", "06:00:40"]
    attempts = [
        attempt("r1", attempt_no, start=start)
        for attempt_no, start in enumerate(start_times, 1)
    ]
    assert answer(
        "retry_wait_audit", job_attempts=attempts, job_runs=[run("r1", "a")]
    ) == [("A", 3, 1, 1, 4, 5)]
