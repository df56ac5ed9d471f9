"""Test versioning, data quality and load queries against hand-computed results."""

import json
from datetime import date

from tests.support import parse_utc, make_message, trade

NOON = parse_utc("2026-07-01 12:00")


def day(day_of_month, **fields):
    return make_message(ingested_at=parse_utc(f"2026-07-{day_of_month:02d}"), **fields)


def lines(file_name, arrived_at, *payloads):
    line_texts = [
        payload if isinstance(payload, str) else json.dumps(payload, default=str)
        for payload in payloads
    ]
    file_metadata = {"file_name": file_name, "arrived_at": parse_utc(arrived_at)}
    return [
        {**file_metadata, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(line_texts, 1)
    ]


def test_staged_ranks_are_unique_for_duplicates_and_sort_null_desks_last(answer):
    staged = [trade(), trade(), trade(version=2, desk=None), trade(version=2)]
    ranked = answer(
        "staged_version_ranks",
        "version_rank",
        "version",
        "desk",
        "staged_count",
        staged_trades=staged,
    )
    assert ranked == [
        (1, 2, "EQUITY", 4),
        (2, 2, None, 4),
        (3, 1, "EQUITY", 4),
        (4, 1, "EQUITY", 4),
    ]


def test_equal_version_is_stale_regardless_of_values(answer):
    staged = [trade("A"), trade("B"), trade("B", version=2), trade("C", price=99)]
    assert answer(
        "merge_change_classes", staged_trades=staged, curated_trades=map(trade, "BCD")
    ) == [
        ("A", "insert", None, 1, 1),
        ("B", "update", 1, 2, 2),
        ("C", "stale", 1, 1, 1),
        ("D", "untouched", 1, None, 0),
    ]


def test_version_can_be_superseded_before_it_is_ingested(answer):
    messages = [
        day(5),
        day(9),
        day(3, version="4", price="11", desk=None),
        day(1, version=None),
    ]
    columns = (
        "version",
        "known_from",
        "superseded_at",
        "previous_version",
        "changed_fields",
    )
    assert answer("amendment_history", *columns, bronze_trades=messages) == [
        (1, parse_utc("2026-07-05"), parse_utc("2026-07-03"), None, []),
        (4, parse_utc("2026-07-03"), None, 1, ["price", "desk"]),
    ]


def test_anomalies_count_gaps_conflicts_and_out_of_order_versions_but_not_resends(
    answer,
):
    messages = [
        day(5),
        day(3, version="2"),
        day(3, version="5"),
        day(4, version="5", price="11"),
    ]
    resent_messages = [day(1, trade_id="T2"), day(2, trade_id="T2", price="10.50")]
    assert answer("version_anomalies", bronze_trades=messages + resent_messages) == [
        ("T1", 5, 2, 1, 1)
    ]


def test_point_in_time_snapshot_cutoff_is_inclusive(answer):
    messages = [day(14), day(15, version="2"), day(16, version="3")]
    messages += [day(16, trade_id="late"), day(1, trade_id="T2", version=None)]
    columns = "trade_id", "version", "final_version", "amended_since"
    snapshot = answer("trades_as_known_at", *columns, bronze_trades=messages)
    assert snapshot == [("T1", 2, 3, True), ("T2", None, None, False)]


def test_amendment_at_load_cutoff_restates_old_and_new_trade_dates(answer):
    amendment = make_message(
        version="2",
        executed_at="2026-06-30T10:00:00Z",
        ingested_at=parse_utc("2026-07-02 05:30"),
    )
    before_cutoff = make_message(
        "T2", desk=None, ingested_at=parse_utc("2026-07-02 05:29:59.999999")
    )
    assert answer(
        "gold_restatements", bronze_trades=[make_message(), amendment, before_cutoff]
    ) == [
        (date(2026, 6, 30), "EQUITY", 0, 1, 0, 1050, True),
        (date(2026, 7, 1), None, 1, 1, 1050, 1050, False),
        (date(2026, 7, 1), "EQUITY", 1, 0, 1050, 0, True),
    ]


def test_drift_ignores_microseconds_and_pending_upserts(answer):
    messages = [
        make_message("A", price="10", executed_at="2026-07-01T10:00:00.000999Z"),
        make_message("B", desk=None),
        make_message("C", price="10", version=None),
        make_message("D", version="2"),
    ]
    assert answer(
        "silver_curated_drift",
        bronze_trades=messages,
        curated_trades=map(trade, "ABCD"),
    ) == [
        ("B", "same_version_differs", 1, 1, ["price", "desk"]),
        ("C", "curated_ahead", None, 1, []),
    ]


def test_schema_profile_uses_last_duplicate_key_and_ignores_nested_fields(answer):
    first_file = lines(
        "a.json",
        "2026-07-01",
        '{"price": 1, "price": "1", "Venue": {"desk": 1}}',
        '[{"side": 1}]',
    )
    second_file = lines("b.json", "2026-07-02", {"price": "2", "desk": None})
    assert answer("landing_schema_profile", landing_lines=first_file + second_file) == [
        (
            "Venue",
            "object",
            1,
            1,
            parse_utc("2026-07-01"),
            parse_utc("2026-07-01"),
            False,
        ),
        ("desk", "null", 1, 1, parse_utc("2026-07-02"), parse_utc("2026-07-02"), True),
        (
            "price",
            "string",
            2,
            2,
            parse_utc("2026-07-01"),
            parse_utc("2026-07-02"),
            True,
        ),
    ]


def test_scorecard_counts_each_rule_failure_and_duplicate(answer):
    messages = [
        day(2),
        day(2),
        day(1, source_file="b.json"),
        make_message(None, side=" BUY"),
        make_message(quantity="0.00004"),
    ]
    assert answer("drop_quality_scorecard", bronze_trades=messages) == [
        ("a.json", 4, 2, 0.5, 1, 0, 1, 0, 1, 2),
        ("b.json", 1, 0, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_unparseable_values_exclude_null_zero_and_negative(answer):
    messages = [
        make_message(quantity="2,000", price="0e50"),
        make_message(quantity="1,500", price="-1", version=None),
    ]
    assert answer(
        "unreadable_values", bronze_trades=[*messages, make_message(price="")]
    ) == [
        ("price", "", 1, 1, "", NOON),
        ("quantity", "9,999", 2, 1, "1,500", NOON),
    ]


def test_reject_is_unresolved_unless_superseded_by_valid_version(answer):
    versions = {"A": None, "B": "2", "C": "1", None: "1"}
    rejects = [
        make_message(trade_id, price="0", version=version)
        for trade_id, version in versions.items()
    ]
    assert answer(
        "reject_resolution",
        bronze_trades=[*rejects, make_message("B"), make_message("C")],
    ) == [
        ("A", 1, NOON, None, None, "never_valid"),
        ("B", 1, NOON, 2, 1, "amendment_lost"),
        ("C", 1, NOON, 1, 1, "superseded"),
    ]


def test_late_arrival_profile_deduplicates_messages_and_allows_negative_lag(answer):
    messages = [
        day(1),
        day(9),
        day(4, version="2"),
        day(1, trade_id="T2", executed_at="2026-07-01T23:00:00-02:00"),
    ]
    assert answer("late_arrival_profile", bronze_trades=messages) == [
        ("amendment", 3, 1, 1),
        ("original", -1, 1, 0.5),
        ("original", 0, 1, 1),
    ]


def test_constraints_check_code_point_length_and_rounded_amounts(answer):
    messages = [
        make_message("A", symbol="\U0001d538" * 24),
        make_message("B", version=None, quantity="1e11", price="1e11"),
    ]
    staged = [trade(), trade(desk=" " * 49)]
    assert answer(
        "curated_constraint_violations", bronze_trades=messages, staged_trades=staged
    ) == [
        ("silver", "B", "notional", "out_of_range", 1),
        ("silver", "B", "version", "null_value", 1),
        ("staged", "T1", "desk", "too_long", 1),
        ("staged", "T1", "trade_id", "duplicate_key", 2),
    ]


def test_quality_monitor_alerts_only_above_five_percent_reject_rate(answer):
    messages = [
        *[day(2)] * 19,
        day(2, price="0"),
        make_message(price="0", ingested_at=parse_utc("2026-07-02 06:00")),
    ]
    columns = "period_start", "row_count", "rejected_count", "alert"
    assert answer("stream_quality_monitor", *columns, bronze_trades=messages) == [
        (parse_utc("2026-07-01 06:00"), 20, 1, False),
        *(
            (parse_utc(f"2026-07-{start}:00"), 21, 2, True)
            for start in ("01 12", "01 18", "02 00")
        ),
        (parse_utc("2026-07-02 06:00"), 1, 1, True),
    ]


def test_sequence_gaps_use_received_ids_regardless_of_message_validity(answer):
    arrival_days = {
        "001": 1,
        "1": 2,
        "4": 9,
        "5": 8,
        "9" * 18: 7,
        "2 ": 1,
        "3\n": 1,
        "0" * 18 + "3": 1,
    }
    messages = [
        day(day_of_month, trade_id=f"T20260701-{sequence_no}", price=None)
        for sequence_no, day_of_month in arrival_days.items()
    ]
    assert answer(
        "trade_sequence_gaps",
        bronze_trades=[*messages, make_message("T20260702-7"), make_message(None)],
    ) == [
        ("20260701", 2, 3, 2, parse_utc("2026-07-07")),
        ("20260701", 6, 10**18 - 2, 10**18 - 7, parse_utc("2026-07-07")),
    ]


def test_first_delivery_takes_precedence_for_equal_versions(answer):
    first_delivery = lines("a.json", "2026-07-05 23:59", make_message(), "junk", "junk")
    second_delivery = lines(
        "b.json",
        "2026-07-06",
        make_message(price="20"),
        make_message("T2"),
        make_message("T3", symbol=None),
        "junk",
    )
    result = answer(
        "stream_fed_load",
        landing_lines=first_delivery + second_delivery,
        curated_trades=[trade("old")],
    )
    totals = {(delivery, layer): metrics for delivery, layer, *metrics in result}
    layers = (
        "bronze",
        "quarantine",
        "silver",
        "gold",
        "held_back",
        "staged",
        "merged",
        "curated",
    )
    assert [[totals[delivery, layer] for layer in layers] for delivery in (1, 2)] == [
        [
            [3, None],
            [2, None],
            [1, 1050],
            [1, 1050],
            [0, 0],
            [1, 1050],
            [1, 1050],
            [2, 2050],
        ],
        [
            [7, None],
            [3, None],
            [3, 4100],
            [2, 4100],
            [1, 1050],
            [2, 3050],
            [1, 1050],
            [3, 3100],
        ],
    ]


def test_quarantine_recovery_applies_rules_of_originating_job(answer):
    null_symbol_message = make_message("B", side="b", symbol=None)
    batch_messages = [
        make_message("A", version="2", quantity="1,000"),
        make_message("A", version="9", price="0"),
        null_symbol_message,
    ]
    stream_lines = lines(
        "a.json",
        "2026-07-01",
        make_message("A", version="3", side="s"),
        null_symbol_message,
        "junk",
    )
    tables = {
        "bronze_trades": batch_messages,
        "landing_lines": stream_lines,
        "curated_trades": [trade("A")],
    }
    assert answer("shared_quarantine_recovery", **tables) == [
        ("batch", "A", 2, 1, 2, 3, 1050),
        ("batch", "B", 1, 1, 1, None, None),
        ("stream", None, 1, 0, None, None, None),
        ("stream", "A", 1, 1, 3, 3, 1050),
        ("stream", "B", 1, 0, None, None, None),
    ]
