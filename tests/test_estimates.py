"""Tests for approximate results: sketches and samples are checked against error bounds, models on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from statistics import fmean

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    parse_utc,
    collect_dicts,
    connect_duckdb,
    make_df,
    job,
    make_message,
    run,
    trade,
    values,
    write_tables,
)
from tradelake import schemas
from tradelake.models import volume_forecast
from tradelake.models.break_risk import BreakRisk
from tradelake.models.run_duration import RunDurations
from tradelake.models.symbol_segments import hourly_profiles, segment_symbols
from tradelake.models.unusual_trades import score_trades
from tradelake.operators import sketches
from tradelake.operators.job_runs import get_successful_run_durations
from tradelake.operators.surveillance import stratified_sample
from tradelake.queries import estimates
from tradelake.queries.trading import audit_sample
from tradelake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return str(data_root / request.param)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def trades(data_dir):
    return table(data_dir, "curated_trades")


def desk_and_month(row):
    return row["desk"], row["executed_at"].date().replace(day=1)


def test_approx_quantiles_are_input_values_within_half_percent_rank_error(
    spark, data_dir, trades
):
    groups = group_rows(trades, desk_and_month) | group_rows(
        trades, lambda row: (row["desk"], None)
    )
    result = collect_dicts(estimates.approx_notional_quantiles(spark, data_dir))
    assert len(result) == len(groups)
    for row in result:
        notionals = sorted(
            member["notional"] for member in groups[row["desk"], row["trade_month"]]
        )
        assert row["trade_count"] == len(notionals)
        for name, quantile in sketches.QUANTILES.items():
            lower_rank = bisect_left(notionals, row[name])
            upper_rank = bisect_right(notionals, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(notionals) - 0.005
                <= quantile
                <= upper_rank / len(notionals) + 0.005
            )


def test_approx_quantiles_preserve_decimal_precision(spark):
    notional = Decimal("9999999999999999999999.999999")
    result = sketches.estimate_notional_quantiles(
        make_df(spark, schemas.CURATED, [trade(notional=notional, desk=None)])
    )
    assert values(result, "p50", "p99") == [(notional, notional)] * 2


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_day = group_rows(
        table(data_dir, "bronze_trades"), lambda row: row["ingested_at"].date()
    )
    ids_by_day = {
        day: {row["trade_id"] for row in rows} - {None}
        for day, rows in rows_by_day.items()
    }
    result = collect_dicts(estimates.approx_distinct_trades(spark, data_dir))
    assert {row["ingest_date"]: row["row_count"] for row in result} == {
        day: len(rows) for day, rows in rows_by_day.items()
    }
    for row in result:
        for name, window_days in {
            "day_trades": 1,
            "week_trades": 7,
            "to_date_trades": math.inf,
        }.items():
            exact_count = len(
                set().union(
                    *(
                        ids_by_day[day]
                        for day in ids_by_day
                        if 0 <= (row["ingest_date"] - day).days < window_days
                    )
                )
            )
            assert abs(row[name] - exact_count) <= max(0.05 * exact_count, 3)


def test_distinct_counts_include_empty_ids_and_exclude_nulls(spark):
    messages = make_df(
        spark,
        schemas.RAW_FEED,
        [make_message(None), make_message("", ingested_at=parse_utc("2027-07-01"))],
    )
    counts = sketches.estimate_distinct_trades(sketches.daily_id_sketches(messages))
    assert values(counts, "day_trades", "week_trades", "to_date_trades") == [
        (0, 0, 0),
        (1, 1, 1),
    ]


def test_busiest_books_include_all_heavy_hitters_and_no_infrequent_books(
    spark, data_dir
):
    book_counts = Counter(
        (row["desk"], row["symbol"]) for row in table(data_dir, "bronze_trades")
    )
    result = collect_dicts(estimates.approx_busiest_books(spark, data_dir))
    reported = {(row["desk"], row["symbol"]): row["estimated_rows"] for row in result}
    assert {row["total_rows"] for row in result} == {book_counts.total()}
    assert reported.keys() >= {
        book
        for book, count in book_counts.items()
        if count >= 0.01 * book_counts.total()
    }
    for book, estimate in reported.items():
        assert (
            book_counts[book] >= 0.005 * book_counts.total()
            and abs(estimate - book_counts[book]) <= 0.0025 * book_counts.total()
        )


def test_frequent_null_book_is_found_when_cardinality_exceeds_sketch_capacity(spark):
    messages = spark.range(300_000).selectExpr(
        "string(NULL) AS desk", "if(id % 100 = 0, NULL, string(id)) AS symbol"
    )
    [(desk, symbol, estimate, _)] = values(sketches.find_frequent_books(messages))
    assert (desk, symbol) == (None, None) and abs(estimate - 3_000) <= 750


def test_audit_sample_has_exact_size_and_is_unbiased_and_deterministic(
    spark, data_dir, trades
):
    strata = group_rows(trades, desk_and_month)
    sample = audit_sample(spark, data_dir)
    sample_by_stratum = group_rows(
        collect_dicts(sample), lambda row: (row["desk"], row["trade_month"])
    )
    for stratum, members in strata.items():
        expected = [(n + 1, len(members)) for n in range(math.ceil(len(members) / 50))]
        assert (
            sorted(
                (row["draw_no"], row["stratum_size"])
                for row in sample_by_stratum[stratum]
            )
            == expected
        )

    sampled_ids = set(values(sample, "trade_id"))
    for sort_key in (
        lambda row: row["trade_id"],
        lambda row: (row["notional"], row["trade_id"]),
    ):
        percentile_ranks = [
            (rank + 0.5) / len(members)
            for members in strata.values()
            for rank, row in enumerate(sorted(members, key=sort_key))
            if row["trade_id"] in sampled_ids
        ]
        assert abs(fmean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(
            len(percentile_ranks)
        )
    repartitioned = read_table(spark, data_dir, "curated_trades").repartition(
        5, "price"
    )
    assert values(stratified_sample(repartitioned)) == values(sample)


def test_break_risk_meets_auc_and_calibration_bounds_on_holdout(spark, data_dir):
    scored = collect_dicts(estimates.break_risk_model(spark, data_dir))
    negatives = sorted(
        row["break_probability"] for row in scored if not row["is_break"]
    )
    positives = [row["break_probability"] for row in scored if row["is_break"]]
    assert (
        fmean(
            (bisect_left(negatives, p) + bisect_right(negatives, p))
            / 2
            / len(negatives)
            for p in positives
        )
        >= 0.68
    )
    assert 1 / 1.5 <= sum(negatives + positives) / len(positives) <= 1.5


@pytest.mark.parametrize(
    "history", [[], [trade()]], ids=["no history", "no break in history"]
)
def test_break_risk_scores_unseen_desks_without_positive_training_examples(
    spark, history
):
    model = BreakRisk.fit(
        make_df(spark, schemas.CURATED, history).withColumn("is_break", F.lit(False))
    )
    new_trades = make_df(
        spark,
        schemas.CURATED,
        [trade(desk=None, quantity=0), trade(desk="NEW", quantity=10**13)],
    )
    assert all(
        0 < probability < 1
        for probability in values(model.score(new_trades), "break_probability")
    )


def test_forecast_outperforms_trailing_mean_baseline(spark, data_dir, trades):
    start = date(2026, 6, 15)
    counts = Counter((row["desk"], row["executed_at"].date()) for row in trades)
    result = collect_dicts(estimates.desk_volume_forecast(spark, data_dir))
    assert len(result) == 14 * len({desk for desk, day in counts if day < start})
    assert all(
        row["actual_count"] == counts[row["desk"], row["forecast_date"]]
        for row in result
    )

    def compute_trailing_mean(desk):
        return fmean(counts[desk, start - timedelta(days=n + 1)] for n in range(28))

    error = sum(abs(row["forecast_count"] - row["actual_count"]) for row in result)
    assert error <= 0.75 * sum(
        abs(compute_trailing_mean(row["desk"]) - row["actual_count"]) for row in result
    )


def test_forecast_does_not_leak_future_data(spark):
    start = date(2026, 7, 1)
    history = [
        trade(f"T{n}", executed_at=parse_utc("2026-06-24") - timedelta(weeks=n))
        for n in range(4)
    ]
    inactive_desk_trade = trade("old", desk=None, executed_at=parse_utc("2020-01-01"))
    counts = volume_forecast.daily_counts(
        make_df(
            spark,
            schemas.CURATED,
            [*history, inactive_desk_trade, *[trade("future")] * 50],
        )
    )
    result = volume_forecast.forecast_desk_volume(counts, start, days=7)
    assert values(result.filter("forecast_count > 0")) == [
        ("EQUITY", start, pytest.approx(1))
    ]
    assert result.count() == 14


def test_oldest_trades_affect_forecast(spark, data_root):
    counts = volume_forecast.daily_counts(
        read_table(spark, str(data_root / "sf0.01"), "curated_trades")
    )
    tripled = counts.withColumn(
        "trade_count", F.expr("trade_count * if(trade_date < DATE '2026-01-15', 3, 1)")
    )
    before, after = (
        values(volume_forecast.forecast_desk_volume(df, date(2026, 6, 15)))
        for df in (counts, tripled)
    )
    assert 1e-3 < max(abs(old[2] - new[2]) for old, new in zip(before, after)) < 2


def test_price_outliers_are_flagged_even_on_single_trade_days(
    spark, data_root, tmp_path
):
    rows = table(data_root / "sf0.1", "curated_trades")
    is_only_trade_by_id = {}
    daily_counts = Counter((row["symbol"], row["executed_at"].date()) for row in rows)
    # Deliberately corrupt these prices to inject outliers.
    for row in rows[::100]:
        row["price"] *= 10
        is_only_trade_by_id[row["trade_id"]] = (
            daily_counts[row["symbol"], row["executed_at"].date()] == 1
        )
    input_dir = write_tables(
        tmp_path,
        curated_trades=rows,
        instruments=table(data_root / "sf0.1", "instruments"),
    )
    flagged = set(
        values(
            estimates.unusual_trade_scores(spark, input_dir).filter(
                "price_surprise > 3"
            ),
            "trade_id",
        )
    )
    for is_only_trade in (True, False):
        assert (
            fmean(
                trade_id in flagged
                for trade_id in is_only_trade_by_id
                if is_only_trade_by_id[trade_id] == is_only_trade
            )
            >= 0.9
        )
    assert len(flagged) <= 0.05 * len(rows)


def test_segments_explain_most_variance_and_are_deterministic(spark, data_dir, trades):
    trades_by_symbol = group_rows(trades, lambda row: row["symbol"])
    hours_by_symbol = {
        symbol: [row["executed_at"].hour for row in rows]
        for symbol, rows in trades_by_symbol.items()
        if len(rows) >= 20
    }
    profiles = {
        symbol: np.bincount(hours, minlength=24) / len(hours)
        for symbol, hours in hours_by_symbol.items()
    }
    result = estimates.symbol_segments(spark, data_dir)
    assert values(result, "symbol", "trade_count", "peak_hour") == sorted(
        (symbol, len(hours_by_symbol[symbol]), profile.argmax())
        for symbol, profile in profiles.items()
    )
    segments = group_rows(collect_dicts(result), lambda row: row["segment"])
    assert segments.keys() == {0, 1, 2, 3}
    for members in segments.values():
        points = np.array([profiles[row["symbol"]] for row in members])
        assert [row["distance"] for row in members] == pytest.approx(
            np.linalg.norm(points - points.mean(0), axis=1)
        )
    total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(profiles)
    assert (
        sum(distance**2 for distance in values(result, "distance"))
        <= 0.45 * total_sum_of_squares
    )
    assert values(estimates.symbol_segments(spark, data_dir)) == values(result)


def test_segment_count_does_not_exceed_distinct_profile_count(spark):
    rows = [
        trade(symbol=symbol, executed_at=parse_utc(f"2026-07-01 {hour}:00"))
        for symbol, hour in zip("ABC", (10, 10, 15))
    ]
    result = segment_symbols(
        hourly_profiles(make_df(spark, schemas.CURATED, rows), min_trades=1)
    )
    a, b, c = (segment for _, segment in values(result, "symbol", "segment"))
    assert a == b != c and values(result, "distance") == [0, 0, 0]


def test_run_duration_model_halves_mean_baseline_error(spark, data_dir):
    runs = (
        connect_duckdb(data_dir)
        .table("job_runs")
        .filter("status = 'Succeeded' AND completed_at >= started_at")
    )
    training_runs = runs.filter("started_at < TIMESTAMPTZ '2026-07-06 00:00:00Z'")
    [(baseline,)] = training_runs.aggregate(
        "avg(ln(1 + epoch(completed_at - started_at)))"
    ).fetchall()
    log_durations = np.log1p(
        values(
            estimates.run_duration_model(spark, data_dir),
            "actual_seconds",
            "predicted_seconds",
        )
    )
    assert (
        np.abs(log_durations[:, 0] - log_durations[:, 1]).mean()
        <= 0.5 * np.abs(log_durations[:, 0] - baseline).mean()
    )


@pytest.mark.parametrize("history, seconds", [([], 0), ([run("r1", "known")], 600)])
def test_unseen_jobs_fall_back_to_baseline_duration(spark, history, seconds):
    catalog = make_df(spark, schemas.JOB_CATALOG, [job("registered")])
    model = RunDurations.fit(
        get_successful_run_durations(make_df(spark, schemas.JOB_RUNS, history)), catalog
    )
    upcoming = make_df(
        spark, schemas.JOB_RUNS, [run("r2", "registered"), run("r3", "stranger")]
    )
    assert values(model.predict(upcoming), "predicted_seconds") == pytest.approx(
        [seconds] * 2
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    normal_trades = [trade(f"T{n}", quantity=100 + n % 3) for n in range(100)]
    night_desk_trades = [
        trade(f"N{n}", desk=None, executed_at=parse_utc("2026-07-01 03:00"))
        for n in range(20)
    ]
    anomalies = [
        trade("size", quantity=90_000),
        trade("price", quantity=10, price=100),
        trade("hour", executed_at=parse_utc("2026-07-01 03:00")),
        trade("instrument", symbol="UNLISTED"),
    ]
    instruments = make_df(
        spark,
        schemas.INSTRUMENTS,
        [{"symbol": "ALDER", "valid_from": date(2026, 1, 1), "sector": "Banks"}],
    )
    scored = score_trades(
        make_df(
            spark,
            schemas.CURATED,
            [*normal_trades, *night_desk_trades, *anomalies, trade("invalid", price=0)],
        ),
        instruments,
    )
    flagged = scored.filter("score > 1")
    assert values(flagged, "trade_id", "main_reason") == sorted(
        (row["trade_id"],) * 2 for row in anomalies
    )
    assert values(flagged, "review_rank") == [1, 2, 3, 4]
    assert scored.count() == 124
