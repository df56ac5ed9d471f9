from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import parse_utc, collect_dicts, make_df
from tradelake.functions import casts, times
from tradelake.schemas import TIMESTAMP, QUANTITY, STRING, schema


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def typed_as(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cast(cast, expected):
        input_df = make_df(
            spark, schema(text=STRING), [{"text": text} for text in expected]
        )
        rows = collect_dicts(input_df.withColumn("value", cast(F.col("text"))))
        assert {row["text"]: row["value"] for row in rows} == expected

    return assert_cast


def test_to_decimal_rounds_half_up_and_returns_null_for_invalid_input(typed_as):
    valid = {
        "1.00005": "1.0001",
        "0.00004": "0",
        " +1e2 ": "100",
        ".5": "0.5",
        "5.": "5",
        "-1.00005": "-1.0001",
    }
    invalid = [
        None,
        "",
        "1,000",
        "--1",
        "1e14",
        "99999999999999.99995",
        "NaN",
        "\u0661",
        "1e999999999",
        "1\n",
    ]
    valid |= dict.fromkeys(["0e50", "-.00E+999999", "1e-10000", "1e-999999999"], "0")
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    typed_as(lambda text: casts.to_decimal(text, QUANTITY), expected)


def test_to_truncated_int_drops_fractional_part(typed_as):
    valid = {
        "2": 2,
        " 2.0 ": 2,
        "2.7": 2,
        "2." + "9" * 40: 2,
        "-2.7": -2,
        "1.5e1": 15,
        "2147483647.9": 2**31 - 1,
    }
    typed_as(
        casts.to_truncated_int,
        valid | dict.fromkeys([None, "", "v2", "2147483648", "1.0.7", "1e30"]),
    )


def test_to_instant_parses_iso_8601_and_defaults_to_utc(typed_as):
    valid = {
        "2026-07-01T23:30:00-04:00": parse_utc("2026-07-02 03:30"),
        " 2026-07-01T10:00:00.123456Z ": parse_utc("2026-07-01 10:00:00.123456"),
        "2026-07-01T10:00:00+0530": parse_utc("2026-07-01 04:30"),
        "2026-03-08T02:30:00": parse_utc("2026-03-08 02:30"),
        "2026-07-01 10:15+01": parse_utc("2026-07-01 09:15"),
        "20260701T100000Z": parse_utc("2026-07-01 10:00"),
        "2026-07-01T10:00:00,5Z": parse_utc("2026-07-01 10:00:00.5"),
        "2026-07-01": parse_utc("2026-07-01"),
    }
    invalid = [
        None,
        "",
        "2026",
        "10:15:00",
        "now",
        "2026-02-30T10:00:00Z",
        "2026-07-01T10:00:00 Europe/Paris",
    ]
    typed_as(casts.to_instant, valid | dict.fromkeys(invalid))


def test_to_seconds_of_day_requires_valid_hh_mm_ss(typed_as):
    typed_as(
        casts.to_seconds_of_day,
        {"00:00:00": 0, "23:59:59": 86399, "24:00:00": None, "6:00:00": None},
    )


def test_time_functions_use_utc_for_pre_epoch_timestamps(spark):
    timestamps_df = make_df(
        spark, schema(t=TIMESTAMP), [{"t": parse_utc("1969-12-31 23:59:59.999999")}]
    )
    time_funcs = [
        times.utc_date,
        times.utc_month,
        times.utc_hour,
        times.cut_to_hour,
        times.cut_to_millis,
    ]
    [row] = collect_dicts(
        timestamps_df.select(*(func("t").alias(func.__name__) for func in time_funcs))
    )
    assert row == {
        "utc_date": date(1969, 12, 31),
        "utc_month": date(1969, 12, 1),
        "utc_hour": 23,
        "cut_to_hour": parse_utc("1969-12-31 23:00"),
        "cut_to_millis": parse_utc("1969-12-31 23:59:59.999"),
    }
