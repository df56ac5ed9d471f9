from datetime import date

import pytest

from tests.support import parse_utc, values
from tradelake.operators.sample_feed import FeedSpec, generate_feed
from tradelake.plans.sample_feed import build_seed_market, write_sample_feed

DAY = date(2026, 7, 1)


def test_feed_is_deterministic_for_given_seed(spark, configure):
    market = build_seed_market(spark)
    baseline = values(generate_feed(FeedSpec(100, DAY, amend_rate=1), market))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(generate_feed(FeedSpec(100, DAY, amend_rate=1), market)) == baseline
    assert (
        values(generate_feed(FeedSpec(100, DAY, amend_rate=1, seed=1), market))
        != baseline
    )
    assert (
        len({trade_id for kind, trade_id, *_ in baseline if kind == "amendment"}) == 100
    )


def test_every_file_interleaves_amendments_with_originals(spark, tmp_path):
    write_sample_feed(
        FeedSpec(20_000, DAY), build_seed_market(spark), str(tmp_path / "feed")
    )
    files = [
        part.read_text().splitlines() for part in (tmp_path / "feed").glob("*.json")
    ]
    assert (len(files), sum(map(len, files))) == (3, 23_000)
    for lines in files:
        assert any(
            '"version":2' in line for line in lines[: len(lines) // 2]
        ) and lines[:20] != sorted(lines[:20])


def test_amend_rate_is_exact_and_validated():
    assert FeedSpec(100, DAY, amend_rate=0.29).amendments == 29
    with pytest.raises(ValueError):
        FeedSpec(100, DAY, amend_rate=1.5)
