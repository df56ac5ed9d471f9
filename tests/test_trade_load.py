from datetime import date

import pytest

from tests.support import parse_utc, drop, make_df, make_message, stop, trade, values
from tradelake import schemas
from tradelake.operators.versions import silver_trades
from tradelake.plans import intake, quarantine
from tradelake.plans.backfill import backfill_curated, held_back_by_load
from tradelake.plans.errors import LoadCheckFailed
from tradelake.sources.catalog import PartitionedTable, Table
from tradelake.sources.tables import read_table
from tradelake.sources.text_files import write_lines

NOON = parse_utc("2026-09-01 12:00")


@pytest.fixture
def small_load(spark, lake, data_root):
    """Return a lake seeded with curated trades, its landing path and the clearing records."""
    data_dir = str(data_root / "sf0.001")
    lake.adopt_curated(read_table(spark, data_dir, "curated_trades"))
    write_lines(read_table(spark, data_dir, "landing_lines"), lake.path("landing"))
    return lake, lake.path("landing"), read_table(spark, data_dir, "clearing_records")


def test_batch_rerun_overwrites_only_its_partition_even_with_no_rejects(spark, lake):
    second_day_fields = {"ingested_at": parse_utc("2026-07-02")}
    invalid_messages = [
        make_message("T1", price=None),
        make_message(None, side="HOLD", **second_day_fields),
    ]
    quarantine.replace_batches(
        lake, make_df(spark, schemas.RAW_FEED, invalid_messages * 2)
    )
    assert (
        values(lake.quarantine.read(), "reasons")
        == [["bad_price"]] * 2 + [["missing_trade_id", "bad_side"]] * 2
    )
    quarantine.replace_batches(
        lake,
        make_df(spark, schemas.RAW_FEED, [make_message("T2", **second_day_fields)]),
    )
    assert values(lake.quarantine.read(), "trade_id") == ["T1", "T1"]


@pytest.mark.parametrize("load", [quarantine.replace_batches, quarantine.add_rejects])
def test_load_fails_when_rejects_are_not_written(spark, lake, monkeypatch, load):
    for method_name in ("replace_partitions", "append"):
        monkeypatch.setattr(PartitionedTable, method_name, lambda *_: None)
    with pytest.raises(LoadCheckFailed, match="do not add up to 2"):
        load(
            lake,
            make_df(spark, schemas.RAW_FEED, [make_message(), make_message(price="0")]),
        )


@pytest.mark.parametrize("ids", [["T1", None], ["T1", "T1"]])
def test_initial_curated_load_rejects_null_or_duplicate_keys(spark, lake, ids):
    with pytest.raises(LoadCheckFailed, match="trade_id is no key"):
        lake.adopt_curated(make_df(spark, schemas.CURATED, map(trade, ids)))
    assert lake.curated.version() == 0


def test_intake_rerun_does_not_duplicate_rejected_versions(spark, lake):
    staged_df = make_df(
        spark, schemas.STAGED, [trade(), trade(version=2, desk="D" * 49)]
    )
    outcomes = [
        values(intake.ingest_batch(lake, staged_df, "partner"), "outcome")
        for _ in range(2)
    ]
    assert outcomes == [["inserted"], ["stale"]] and lake.staging.read().isEmpty()
    assert values(intake.refused_versions(lake).read(), "version", "reasons") == [
        (2, ["desk_too_long"])
    ]


def test_backfill_matches_sequential_daily_loads_and_is_idempotent(spark, lake):
    def make_message_on(day, **fields):
        return make_message(ingested_at=parse_utc(f"2026-07-0{day} 23:59"), **fields)

    invalid_messages = [
        make_message_on(4, version="3", symbol=None),
        make_message_on(4, side=""),
    ]
    messages = [
        make_message_on(1),
        make_message_on(2, version="2", price="5"),
        make_message_on(3, version="2", price="9"),
        *invalid_messages,
    ]
    messages_df = make_df(spark, schemas.RAW_FEED, messages)
    backfill_curated(lake, messages_df, last=date(2026, 7, 1))
    assert values(lake.curated.read(), "version") == [1]
    for start_date in (date(2026, 7, 2), None):
        backfill_curated(lake, messages_df, start_date)
        assert values(lake.curated.read(), "version", "price", "updated_at") == [
            (2, 5, parse_utc("2026-07-03 05:30"))
        ]
        rejected_rows = values(held_back_by_load(lake).read(), "load_date", "reasons")
        assert rejected_rows == [(date(2026, 7, 4), ["symbol_null_value"])]
        assert values(lake.quarantine.read(), "batch_date") == [date(2026, 7, 4)]
