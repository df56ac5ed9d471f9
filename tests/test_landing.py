import random

import pyarrow.parquet as pq
import pytest
from tests.brute_force import parse_line
from tests.support import parse_utc, collect_dicts, make_df, trade, values
from tradelake.schemas import CURATED, STRING, schema
from tradelake.sources.landing import parse_lines, write_landing

TYPICAL_LINE = (
    '{"trade_id": "T1", "version": 1, "symbol": "ALDER", "side": "BUY", "quantity": 1e2, "price": 10.50, '
    '"executed_at": "2026-07-01T10:00:00Z", "desk": null}'
)
COMPLEX_LINE = '{"trade_id": "T\\"1", "version": 1, "price": -0.50e1, "x": {"desk": [1.0]}, "desk": "a\\\\"}'
# The malformed lines in this file are synthetic test data.
MALFORMED_LINES = [
    '{"trade_id": "T1"} trailing',
    '{"trade_id": "T1"}{"trade_id": "T2"}',
    '{"trade_id": "T1"}, {"trade_id": "T2"}',
    '{"trade_id": "T1"}]}',
    '[{"trade_id": "T1"}]',
    "[]",
    "null",
    '""',
    "12",
    "{'trade_id': 'T1'}",
    '{"price": NaN}',
    '{"price": 01.5}',
    '{"price": 1.}',
    '{"trade_id": "T1",}',
    '{"trade_id": "T1", "version": 1',
]


def parse_and_collect(spark, lines):
    df = make_df(
        spark,
        schema(line_text=STRING, line=STRING),
        [{"line_text": line, "line": line} for line in lines],
    )
    return {row.pop("line"): row for row in collect_dicts(parse_lines(df))}


def test_malformed_lines_are_preserved_as_corrupt_records(spark):
    rows = parse_and_collect(spark, [*MALFORMED_LINES, "", " \t "])
    assert rows == {line: parse_line(line) for line in MALFORMED_LINES}
    assert all(row["corrupt_record"] == line for line, row in rows.items())


def test_parsed_values_preserve_raw_text(spark):
    raw_values = [
        "123456789012.123456",
        "1.50",
        "1E+2",
        "-0",
        "-0.0",
        "9" * 45,
        "true",
        '{"a": [1.50,\t"}\\""] }',
        "[ ]",
    ]
    lines = {
        f' {{"fees": {{"price": 0.10}}, "price" : {value}, "desk": "\\": 1.0 ["}} ': value
        for value in raw_values
    }
    rows = parse_and_collect(spark, lines)
    assert {line: row["price"] for line, row in rows.items()} == lines
    assert {row["desk"] for row in rows.values()} == {'": 1.0 ['}


def test_keys_are_case_sensitive_and_duplicates_use_last_value(spark):
    line = '{"Trade_Id": "no", "symbol": "A", "symbol": null, "side": "x", "side": "BUY", "pr\\u0069c\\u0065": 1.10}'
    row = parse_and_collect(spark, [line])[line]
    assert (row["trade_id"], row["symbol"], row["side"], row["price"]) == (
        None,
        None,
        "BUY",
        "1.10",
    )


def test_typical_layout_matches_reference_parser(spark):
    desks = [
        '""',
        '"null"',
        '" a, b "',
        '"\u00e9\U0001d538"',
        '"a\\nb"',
        '"a\tb"',
        "true",
        "-0",
        "nul",
    ]
    lines = [TYPICAL_LINE.replace("null", desk) for desk in desks] + [
        TYPICAL_LINE.replace(", ", ",\n")
    ]
    assert parse_and_collect(spark, lines) == {line: parse_line(line) for line in lines}


@pytest.mark.parametrize(
    "sound", [TYPICAL_LINE, COMPLEX_LINE], ids=["usual", "intricate"]
)
def test_fuzzed_lines_match_reference_parser(spark, sound):
    rng = random.Random(1)

    def mutate_line() -> str:
        start = rng.randrange(len(sound))
        return (
            sound[:start]
            + rng.choice(["", *'"\\{}[],:.-0e '])
            + sound[start + rng.randrange(3) :]
        )

    lines = {mutate_line() for _ in range(3000)}
    assert parse_and_collect(spark, lines) == {line: parse_line(line) for line in lines}


def test_export_writes_json_numbers_explicit_nulls_and_utc_offset(spark, tmp_path):
    row = trade(
        quantity="0.0001",
        price="123456789012.123456",
        desk=None,
        executed_at=parse_utc("2026-07-01 10:00:00.000001"),
    )
    write_landing(make_df(spark, CURATED, [row]), str(tmp_path / "out"))
    assert "".join(part.read_text() for part in (tmp_path / "out").glob("*.json")) == (
        '{"trade_id":"T1","version":1,"symbol":"ALDER","side":"BUY","quantity":0.0001,'
        '"price":123456789012.123456,"executed_at":"2026-07-01T10:00:00.000001+00:00","desk":null}\n'
    )
