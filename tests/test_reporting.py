from datetime import date
from decimal import Decimal

import pytest

from tests.support import parse_utc, make_df, record, run, stop, trade, values
from tradelake import schemas
from tradelake.operators import rollups, star
from tradelake.operators.quality import summarize_rule_failures
from tradelake.operators.reconciliation import Tolerances, reconcile, with_match_status
from tradelake.plans import end_of_day, reporting


def make_trade_on_day(day, trade_id, **fields):
    return trade(trade_id, executed_at=parse_utc(f"2026-07-0{day} 00:30"), **fields)


def test_activity_report_refreshes_only_after_successful_load(spark, lake):
    def refresh(trades, *runs):
        trades = make_df(spark, schemas.CURATED, trades)
        runs = make_df(spark, schemas.JOB_RUNS, runs)
        return reporting.refresh_activity_report(lake, trades, runs, "Load")

    trades = [
        trade("T1", price=10),
        trade("T2", price=10),
        trade("T3", price=40, symbol="BIRCH"),
    ]
    assert not refresh(trades)
    assert refresh(trades, run("r1", "load"), run("r0", "LOAD", "Failed", end="06:05"))
    assert not refresh(
        [], run("r1", "load"), run("r2", "LOAD", "Running", start="07:00", end=None)
    )
    report = reporting.activity_report(lake).read()
    assert values(report, "trade_count", "avg_price", "load_run_id") == [
        (3, 20.0, "r1")
    ]


def test_fetch_desk_report_returns_only_requested_desk(spark, lake):
    desks = [None, "", "a/b", "A/B", "\u00c9", "E\u0301", "long " * 300]
    trades = make_df(
        spark,
        schemas.CURATED,
        [trade(f"T{n}", desk=desk) for n, desk in enumerate([*desks, "gone"])],
    )
    reconciled = with_match_status(trades, make_df(spark, schemas.CLEARING, []))
    end_of_day.publish_desk_report(lake, reconciled)
    end_of_day.publish_desk_report(lake, reconciled.filter("NOT desk <=> 'gone'"))
    for desk in desks:
        assert values(
            end_of_day.fetch_desk_report(lake, desk), "desk", "missing_count"
        ) == [(desk, 1)]
    assert end_of_day.fetch_desk_report(lake, "gone").isEmpty()


def test_reconcile_reports_breaks_only_outside_tolerances(spark):
    trades = make_df(spark, schemas.CURATED, [trade()])
    corrected = record(2, price=Decimal("10.02"), quantity=Decimal(99))
    clearing = make_df(spark, schemas.CLEARING, [corrected, record(1)])
    assert values(reconcile(trades, clearing)) == [
        ("T1", 2, "break", ["quantity", "price"], -1, Decimal("0.02"))
    ]
    assert values(
        reconcile(trades, clearing, Tolerances(Decimal("0.02"), Decimal(1))), "status"
    ) == ["matched"]


def test_star_schema_checks_detect_duplicate_keys_and_missing_members(spark):
    fact = rollups.daily_rollup(
        make_df(
            spark,
            schemas.CURATED,
            [make_trade_on_day(1, "T1", desk=None), make_trade_on_day(3, "T2")],
        )
    )
    dimensions = star.build_dimensions(fact)
    assert values(dimensions["trade_date"], "weekday_no") == [3, 4, 5]
    assert star.find_integrity_violations(fact, dimensions).isEmpty()
    invalid_dimensions = {
        **dimensions,
        "desk": dimensions["desk"].dropna(),
        "side": fact.select("side"),
    }
    violations = values(star.find_integrity_violations(fact, invalid_dimensions))
    assert violations == [
        ("desk", None, "missing_member"),
        ("side", "BUY", "duplicate_key"),
    ]


def test_null_filter_does_not_match_empty_string(spark):
    trades = make_df(
        spark, schemas.CURATED, [trade("T1", desk=None), trade("T2", desk="")]
    )
    assert values(
        rollups.slice_gold(rollups.daily_rollup(trades), desk=[None]), "desk"
    ) == [None]
    assert rollups.summarize_day(trades, date(2026, 7, 2)).isEmpty()


def test_custom_rules_treat_null_result_as_failure(spark):
    trades = make_df(
        spark, schemas.STAGED, [trade(desk=None), trade(desk=None, price=500), trade()]
    )
    failures = summarize_rule_failures(
        trades, {"cheap": "price < 100", "equity": "desk = 'EQUITY'"}, by=["side"]
    )
    assert values(failures) == [("BUY", "cheap", 3, 1, 0), ("BUY", "equity", 3, 2, 1)]
