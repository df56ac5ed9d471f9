"""Safe casts from raw strings. Malformed or overflowing values become null instead of failing the job.

Each cast is guarded by a regex. Spark's built-in casts are too lenient for feed data (they accept ``2026`` as a
timestamp), and they throw an exception for every malformed value, which is slow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_INTEGER = r"\A[+-]?\d++\z"
# Limit exponents to four digits: rescaling 1e-999999999 would stall the task.
_NUMERAL = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{1,4})? *+\z"
# The remaining representable values: zero with any exponent, and longer negative exponents that underflow to zero.
_ROUNDS_TO_ZERO = r"\A *+[+-]?(?:(?:0++\.?0*+|\.0++)[eE][+-]?\d++|(?:\d++\.?\d*+|\.\d++)[eE]-0*+\d{5,}+) *+\z"

_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ZONED_TIME = rf"\A *+{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d++)?{_ZONE} *+\z"
_ANY_TIME = rf"\A *+({_DATE})(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d++)?)?({_ZONE})?)? *+\z"
_BASIC_TIME = r"\A( *+\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
_TIME_OF_DAY = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def to_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Cast a numeric string to ``decimal_type``, rounding half up."""
    return F.coalesce(
        F.when(text.rlike(_NUMERAL), text.try_cast(decimal_type)),
        _zero_if_underflow(text).cast(decimal_type),
    )


def _zero_if_underflow(text: Column) -> Column:
    return F.when(text.rlike(_ROUNDS_TO_ZERO), 0)


def to_strict_int(text: Column) -> Column:
    """Cast an optionally signed string of digits to int."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def to_truncated_int(text: Column) -> Column:
    """Cast a numeric string to int, truncating the fraction: ``2.7`` becomes 2."""
    # Drop digits beyond the scale of the intermediate decimal so they cannot round the integer part up.
    trimmed = F.regexp_replace(text, r"(\.\d{27})\d++ *+\z", "$1")
    truncated = F.call_function(
        "div", trimmed.try_cast(DecimalType(38, 27)), F.lit(1)
    ).try_cast("int")
    return F.coalesce(
        to_strict_int(text),
        F.when(text.rlike(_NUMERAL), truncated),
        _zero_if_underflow(text),
    )


def to_instant(text: Column) -> Column:
    """Parse an extended or basic ISO 8601 timestamp. The zone defaults to UTC, and missing time fields to zero."""
    extended = F.translate(
        F.regexp_replace(text, _BASIC_TIME, "$1-$2-$3T$4:$5:$6"), ",", "."
    )

    def extract_group(group: int, default: str) -> Column:
        return F.coalesce(
            F.nullif(F.regexp_extract(extended, _ANY_TIME, group), F.lit("")),
            F.lit(default),
        )

    date_part = F.regexp_extract(extended, _ANY_TIME, 1)
    normalized = F.concat(
        date_part,
        F.lit("T"),
        extract_group(2, "00:00"),
        extract_group(3, ":00"),
        extract_group(4, "Z"),
    )
    return (
        F.when(text.rlike(_ZONED_TIME), text)
        .when(extended.rlike(_ANY_TIME), normalized)
        .try_cast("timestamp")
    )


def to_seconds_of_day(text: Column) -> Column:
    """Convert a valid ``HH:mm:ss`` string to seconds since midnight."""
    hours, minutes, seconds = (
        F.substring(text, start, 2).try_cast("long") for start in (1, 4, 7)
    )
    return F.when(text.rlike(_TIME_OF_DAY), (hours * 60 + minutes) * 60 + seconds)
