import json
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    parse_utc,
    drop,
    make_df,
    make_message,
    record,
    stop,
    trade,
    values,
)
from tradelake import schemas
from tradelake.sources.keyed_table import KeyedTable
from tradelake.streaming import curate, desk_totals, ingest, open_items, timeouts
from tradelake.streaming.replay import ParquetStreamSource, run_until_complete


def test_restart_ingests_only_new_files(lake, tmp_path):
    (tmp_path / "in").mkdir()

    def add_files_and_ingest(*file_names):
        for file_name in file_names:
            (tmp_path / "in" / file_name).write_text(
                json.dumps({"trade_id": file_name})
            )
        run_until_complete(
            ingest.ingest_stream(lake, str(tmp_path / "in"), max_files_per_batch=1)
        )
        return values(lake.bronze.read(), "source_file", "ingested_at")

    initial_rows = add_files_and_ingest("b.json", "c.json")
    assert add_files_and_ingest() == initial_rows
    assert add_files_and_ingest("a.json")[1:] == initial_rows


def test_reconciliation_updates_state_only_for_trades_in_batch(spark, lake):
    trade_source = ParquetStreamSource(spark, lake.path("a"), schemas.STAGED)
    clearing_source = ParquetStreamSource(spark, lake.path("b"), schemas.CLEARING)
    open_items.seed_initial_trades(
        lake, make_df(spark, schemas.CURATED, [trade(f"T{n}") for n in range(5000)])
    )
    run_until_complete(
        open_items.reconciliation_stream(
            lake, trade_source.stream(), clearing_source.stream()
        )
    )
    clearing_source.deliver(
        make_df(spark, schemas.CLEARING, [record(n, f"T{n}") for n in range(10)])
    )
    query = (
        open_items.reconciliation_stream(
            lake, trade_source.stream(), clearing_source.stream()
        )
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    [state_metrics] = query.lastProgress.stateOperators
    assert (
        query.lastProgress.numInputRows,
        state_metrics.numRowsUpdated,
        state_metrics.numRowsTotal,
    ) == (10, 10, 5000)
    assert open_items.open_items(lake).read().count() == 4990


def test_small_batch_writes_single_file(lake, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.json").write_text(
        "\n".join(json.dumps({"trade_id": n}) for n in range(100))
    )
    run_until_complete(ingest.ingest_stream(lake, str(tmp_path / "in")))
    assert (len(lake.bronze.read().inputFiles()), lake.bronze.read().count()) == (
        1,
        100,
    )


def test_curation_is_idempotent_and_independent_of_batch_boundaries(spark, lake):
    def process_batch(batch_id, *messages):
        curate.curate_batch(lake, make_df(spark, schemas.BRONZE, messages), batch_id)
        return values(lake.curated.read()), values(lake.quarantine.read())

    lake.adopt_curated(make_df(spark, schemas.CURATED, [trade("stored")]))
    process_batch(
        0,
        make_message("stored", price="99"),
        make_message("T1", price="30", source_file="b.json"),
    )
    late_messages = [
        make_message("T1", price="20"),
        make_message("T1", version="2", desk="D" * 49),
        make_message("T2", side="HOLD"),
    ]
    assert process_batch(1, *late_messages) == process_batch(1, *late_messages)
    assert values(lake.curated.read(), "trade_id", "price") == [
        ("T1", 20),
        ("stored", 10),
    ]
    assert values(lake.quarantine.read(), "reasons") == [
        ["bad_side"],
        ["desk_too_long"],
    ]


def test_desk_totals_retract_amended_trade_exactly_once_after_failure_and_replay(
    spark, lake, monkeypatch
):
    desk_totals.update_desk_totals(
        lake, make_df(spark, schemas.RAW_FEED, [make_message()])
    )
    amendment = make_message(
        version="2", side="SELL", desk=None, executed_at="2026-06-01T10:00:00Z"
    )
    batch_df = make_df(spark, schemas.RAW_FEED, [amendment])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "written", stop)
        desk_totals.update_desk_totals(lake, batch_df)
    for _ in range(2):
        desk_totals.update_desk_totals(lake, batch_df)
        assert values(desk_totals.read_live_totals(lake)) == [
            (date(2026, 6, 1), None, "SELL", 1, 100, 1050)
        ]


def test_open_items_close_and_reopen_on_trade_or_clearing_updates(spark, lake):
    def process_batch(trades=(), records=()):
        for source, rows in zip(sources, (trades, records)):
            source.deliver(make_df(spark, source.schema, rows))
        run_until_complete(
            open_items.reconciliation_stream(
                lake, *(source.stream() for source in sources)
            )
        )
        return values(open_items.open_items(lake).read())

    sources = ParquetStreamSource(
        spark, lake.path("trades"), schemas.STAGED
    ), ParquetStreamSource(spark, lake.path("records"), schemas.CLEARING)
    open_items.seed_initial_trades(lake, make_df(spark, schemas.CURATED, [trade()]))
    assert (
        process_batch(trades=[trade(price=50)], records=[record(1), record(2, None)])
        == []
    )
    assert process_batch(trades=[trade(version=2, price=11)]) == [("T1", "break", 2, 1)]
    correction = record(5, price=Decimal(11))
    unmatched_record = record(6, "T9")
    assert process_batch(records=[correction, record(1), unmatched_record]) == [
        ("T9", "missing_in_trades", None, 6)
    ]


def test_timeout_alert_is_emitted_once_and_only_after_deadline(spark, lake):
    deadline = parse_utc("2026-07-02 10:00")
    one_microsecond = timedelta(microseconds=1)

    def process_batch(batch_id, trades=(), records=()):
        batch_df = timeouts.union_events(
            make_df(spark, schemas.CURATED, trades),
            make_df(spark, schemas.CLEARING, records),
        )
        timeouts.emit_timeout_alerts(lake, batch_df, batch_id)
        return values(timeouts.timeout_alerts(lake).read(), "trade_id")

    assert (
        process_batch(
            0,
            [trade("late"), trade("just")],
            [record(1, "early", received_at=parse_utc("2026-06-30 10:00"))],
        )
        == []
    )
    assert process_batch(1, records=[record(2, "just", received_at=deadline)]) == []
    for _ in range(2):
        assert process_batch(
            2, records=[record(3, "late", received_at=deadline + one_microsecond)]
        ) == ["late"]
    assert process_batch(3, [trade("early"), trade("lagging")]) == ["lagging", "late"]
