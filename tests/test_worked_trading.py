"""Test price, position, reporting and reconciliation queries against hand-computed results."""

from datetime import date
from decimal import Decimal

from tests.support import parse_utc, make_message, record, trade


def make_trade_at(execution_time, trade_id, quantity=100, price=10, **fields):
    return trade(
        trade_id,
        quantity,
        price,
        executed_at=parse_utc(f"2026-{execution_time}"),
        **fields,
    )


def make_revision(valid_from, sector):
    return {
        "symbol": "ALDER",
        "valid_from": valid_from,
        "asset_class": "Equity",
        "sector": sector,
    }


def test_fifo_splits_lots_and_realizes_short_sale_pnl_on_cover(answer):
    trades = [
        make_trade_at("07-01 10:00", "B2", 50, 12),
        make_trade_at("07-01 10:00", "B1", 100, 10),
        make_trade_at("07-02 10:00", "S1", 120, 15, side="SELL"),
        make_trade_at("07-03 10:00", "S2", "40.5", 11, side="SELL"),
        make_trade_at("07-04 00:00", "B3", 100, 9),
        make_trade_at("07-04 00:00", "other desk", 5, 1, side="SELL", desk=None),
    ]
    assert answer("fifo_realized_pnl", curated_trades=trades) == [
        ("EQUITY", "ALDER", date(2026, 7, 2), 120, 100 * 5 + 20 * 3, 2),
        ("EQUITY", "ALDER", date(2026, 7, 3), 30, -30, 1),
        ("EQUITY", "ALDER", date(2026, 7, 4), 10.5, 21, 1),
    ]


def test_positions_carry_forward_and_are_marked_at_last_price_across_desks(answer):
    trades = [
        make_trade_at("07-01 10:00", "A"),
        make_trade_at("07-01 10:00", "B", 1, 11, desk=None),
        make_trade_at("07-03", "C", 150, 12, side="SELL"),
    ]
    assert answer("desk_positions_pnl", curated_trades=trades) == [
        (None, "ALDER", date(2026, 7, 1), 1, -11, 11, 11, 0),
        ("EQUITY", "ALDER", date(2026, 7, 1), 100, -1000, 11, 1100, 100),
        ("EQUITY", "ALDER", date(2026, 7, 3), -50, 800, 12, -600, 200),
    ]


def test_price_bars_select_open_and_close_by_time_then_trade_id(answer):
    trades = [
        make_trade_at("07-01 09:00", "B", 1, 30),
        make_trade_at("07-01 09:00", "A", 1, 20),
        make_trade_at("07-01 23:59", "C", 8, 10),
    ]
    assert answer(
        "daily_price_bars",
        curated_trades=[*trades, make_trade_at("07-02 00:00", "D", 0, 5)],
    ) == [
        ("ALDER", date(2026, 7, 1), 20, 30, 10, 10, 3, 10, 13, 20),
        ("ALDER", date(2026, 7, 2), 5, 5, 5, 5, 1, 0, None, 5),
    ]


def test_duplicate_bookings_group_across_midnight_with_two_second_max_gap(answer):
    execution_times = [
        "07-01 23:59:58",
        "07-02 00:00:00",
        "07-02 00:00:02",
        "07-02 00:00:04.001",
    ]
    trades = [
        make_trade_at(execution_time, trade_id, desk=None)
        for execution_time, trade_id in zip(execution_times, "ABCD")
    ]
    assert answer("duplicate_bookings", curated_trades=trades) == [
        ("B", "A", 3, 2e6, 1000),
        ("C", "A", 3, 4e6, 1000),
    ]


def test_off_market_trades_deviate_over_five_percent_from_lower_median(answer):
    trades = [
        trade(trade_id, price=price)
        for trade_id, price in zip("ABCD", (90, 100, 105, 125))
    ]
    small_sample_trades = [
        trade("E", symbol="BIRCH"),
        trade("F", price=99, symbol="BIRCH"),
    ]
    assert answer("off_market_trades", curated_trades=trades + small_sample_trades) == [
        ("A", "ALDER", date(2026, 7, 1), 90, 100, 4, -0.1),
        ("D", "ALDER", date(2026, 7, 1), 125, 100, 4, 0.25),
    ]


def test_mtd_and_ytd_reset_at_period_start_but_rolling_week_does_not(answer):
    price_by_date = {"2025-12-31": 1, "2026-01-06": 2, "2026-01-07": 4, "2026-02-01": 6}
    trades = [
        trade(day, price=price, executed_at=parse_utc(day))
        for day, price in price_by_date.items()
    ]
    assert answer("time_measures", curated_trades=trades) == [
        ("EQUITY", date(2025, 12, 31), 1, 100, 100, 100, 100, 1, None, None),
        ("EQUITY", date(2026, 1, 6), 1, 200, 200, 200, 300, 2, date(2025, 12, 31), 100),
        ("EQUITY", date(2026, 1, 7), 1, 400, 600, 600, 600, 3, date(2026, 1, 6), 200),
        ("EQUITY", date(2026, 2, 1), 1, 600, 600, 1200, 600, 4, date(2026, 1, 7), 200),
    ]


def test_cube_distinguishes_null_desk_from_subtotal(answer):
    cube = answer(
        "measures_cube",
        curated_trades=[trade("A"), trade("B"), trade("C", price=40, desk=None)],
    )
    assert len(cube) == 8 * 2 + 8
    assert [row for row in cube if row[0] in (13, 15)] == [
        (13, None, None, None, None, 1, 4000, 40),
        (13, None, None, "EQUITY", None, 2, 2000, 10),
        (15, None, None, None, None, 3, 6000, 20),
    ]


def test_previous_symbol_rank_can_exceed_five_and_uses_only_prior_month(answer):
    may_trades = [
        make_trade_at("05-31 23:59", symbol, symbol=symbol) for symbol in "ABCDEF"
    ]
    later_trades = [
        make_trade_at("06-01 00:00", "G", symbol="F"),
        make_trade_at("08-01 00:00", "H", 0, symbol="F"),
    ]
    columns = "trade_month", "symbol", "symbol_rank", "desk_share", "previous_rank"
    assert answer(
        "top_symbols_by_desk", *columns, curated_trades=may_trades + later_trades
    ) == [
        *(
            (date(2026, 5, 1), symbol, rank, 1 / 6, None)
            for rank, symbol in enumerate("ABCDE", 1)
        ),
        (date(2026, 6, 1), "F", 1, 1, 6),
        (date(2026, 8, 1), "F", 1, None, None),
    ]


def test_enrichment_uses_latest_revision_even_if_future_dated(answer):
    instruments = [
        make_revision(date(2026, 1, 1), "Banks"),
        *[make_revision(date(2030, 1, 1), None)] * 2,
    ]
    messages = [make_message(), make_message("T2", symbol="alder")]
    assert answer(
        "instrument_enrichment", bronze_trades=messages, instruments=instruments
    ) == [
        ("T1", 1, "ALDER", 1050, None, "Equity", None, True),
        ("T2", 1, "alder", 1050, None, None, None, False),
    ]


def test_sector_as_of_join_treats_valid_from_as_inclusive(answer):
    trades = [
        make_trade_at("07-01 23:59", "A"),
        make_trade_at("07-02 00:00", "B"),
        make_trade_at("07-03 00:00", "C", side="SELL"),
    ]
    instruments = [
        make_revision(date(2026, 7, 2), "Banks"),
        make_revision(date(2026, 7, 3), None),
    ]
    assert answer(
        "sector_activity_as_of", curated_trades=trades, instruments=instruments
    ) == [
        (date(2026, 7, 1), False, None, None, 1, 1, 1000, 0),
        (date(2026, 7, 1), True, "Equity", None, 1, 1, 0, 1000),
        (date(2026, 7, 1), True, "Equity", "Banks", 1, 1, 1000, 0),
    ]


def test_break_aging_uses_calendar_days(answer):
    trade_dates = {
        "B": "07-02",
        "A": "07-09",
        "C": "07-01",
        "D": "06-04",
        "E": "06-03",
        "matched": "06-03",
    }
    trades = [
        make_trade_at(f"{day} 23:59", trade_id) for trade_id, day in trade_dates.items()
    ]
    clearing_records = [
        record(1, "matched", price=Decimal("10.01")),
        record(2, "C", price=Decimal("10.011")),
    ]
    assert answer(
        "break_aging", curated_trades=trades, clearing_records=clearing_records
    ) == [
        ("EQUITY", "break", "3-7", 1, 1000, 3, "C"),
        ("EQUITY", "missing_in_clearing", "0-2", 2, 2000, 2, "A"),
        ("EQUITY", "missing_in_clearing", "31+", 1, 1000, 31, "E"),
        ("EQUITY", "missing_in_clearing", "8-30", 1, 1000, 30, "D"),
    ]


def test_clearing_corrections_count_resolved_and_new_breaks_but_not_resends(answer):
    clearing_records = [
        record(1, "fixed", side="SELL"),
        record(2, "fixed", received_at=parse_utc("2026-07-01 18:01:30")),
        record(3, "spoiled"),
        record(4, "spoiled", price=None),
        *[record(5, "resent")] * 2,
    ]
    trades = map(trade, ["fixed", "spoiled", "resent", "uncleared"])
    result = answer(
        "clearing_corrections", curated_trades=trades, clearing_records=clearing_records
    )
    assert result == [(date(2026, 7, 1), "EQUITY", 3, 2, 1, 1, 1, 90)]
