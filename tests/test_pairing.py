import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.support import parse_utc, make_df, record, trade, values
from tradelake.operators.pairing import match_mutual_nearest
from tradelake.schemas import CLEARING, CURATED

TICK = Decimal("0.000001")


@pytest.mark.parametrize("tolerance_ticks", [0, 3, 10_000])
def test_mutual_nearest_pairs_match_brute_force(spark, tolerance_ticks):
    rng = random.Random(tolerance_ticks)

    def generate_price_and_time():
        ticks = rng.randrange(3) * tolerance_ticks + rng.choice(
            [-1, 0, 0, 1, rng.randrange(tolerance_ticks + 1)]
        )
        return {
            "price": 1 + ticks * TICK,
            "executed_at": parse_utc("2026-07-01")
            + timedelta(seconds=20 * rng.randrange(150)),
        }

    trades = [{**trade(f"T{n}"), **generate_price_and_time()} for n in range(200)]
    records = [
        record(n, None, side="buy", **generate_price_and_time()) for n in range(200)
    ]
    candidates = sorted(
        (abs(r["executed_at"] - t["executed_at"]), t["trade_id"], r["record_id"])
        for t in trades
        for r in records
        if abs(r["price"] - t["price"]) <= tolerance_ticks * TICK
    )
    pairs_in_window = [
        (trade_id, record_id)
        for time_diff, trade_id, record_id in candidates
        if time_diff <= timedelta(seconds=60)
    ]
    nearest_record_by_trade = dict(reversed(pairs_in_window))
    nearest_trade_by_record = {
        record_id: trade_id for trade_id, record_id in reversed(pairs_in_window)
    }
    expected = sorted(
        pair
        for pair in nearest_record_by_trade.items()
        if nearest_trade_by_record[pair[1]] == pair[0]
    )

    pairs = match_mutual_nearest(
        make_df(spark, CURATED, trades),
        make_df(spark, CLEARING, records),
        tolerance_ticks * TICK,
    )
    assert values(pairs, "trade_id", "record_id") == expected
    assert len(expected) > 40
