"""Utilities for ``yyyyMMddHHmmssSSS`` timestamp strings and the time keys derived from them.

Platform timestamps have no time zone, so these functions operate on ``TIMESTAMP_NTZ`` values and
epoch milliseconds. Results are independent of the session time zone.
"""

from datetime import date
from functools import cache
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Length of the timestamp string prefix for each granularity.
YEAR = 4
MONTH = 6
DAY = 8
HOUR = 10
MINUTE = 12
SECOND = 14
STAMP = 17

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The platform's dashboards report durations in units of 3.6 seconds.
DURATION_UNIT_MS = 3600

# Validating dates with a regex is several times faster than parsing, and never throws on malformed input.
_NON_LEAP_DATE = r"\d{4}(?:(?:0[1-9]|1[0-2])(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])(?:29|30)|(?:0[13578]|1[02])31)"
_LEAP_DAY = (
    r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)0229"
)
_TIME_OF_DAY = r"(?:[01]\d|2[0-3])[0-5]\d[0-5]\d\d{3}"
_TIMESTAMP_PREFIX = rf"^(?!0000)(?:{_NON_LEAP_DATE}|{_LEAP_DAY}){_TIME_OF_DAY}"


def starts_with_timestamp(text: Column) -> Column:
    """Check whether the first 17 characters form a valid timestamp. Null input returns null."""
    return text.rlike(_TIMESTAMP_PREFIX)


def is_stamp(text: Column) -> Column:
    """Check whether the entire string is a valid 17-digit timestamp. Null input returns null."""
    return text.rlike(_TIMESTAMP_PREFIX + r"\z")


def period_key(width: int, text: str = "request_id") -> Column:
    """Extract the month, day, hour or minute key from a timestamp-prefixed column."""
    return F.substring(text, 1, width)


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``TIMESTAMP_NTZ`` literal; plain ``lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds."""
    return _integer_divide(timestamp - _epoch(), F.expr("INTERVAL '0.000001' SECOND"))


def from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ``."""
    return _epoch() + F.expr("INTERVAL '0.001' SECOND") * millis


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a ``TIMESTAMP_NTZ``; the inverse of ``epoch_micros``."""
    return _epoch() + F.expr("INTERVAL '0.000001' SECOND") * micros


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC (platform time), with millisecond precision."""
    return from_millis(F.unix_millis(timestamp))


def stamp_millis(text: Column) -> Column:
    """Parse the timestamp prefix of ``text`` into epoch milliseconds. The result is undefined for invalid input.

    The prefix is cast to one integer and split into fields by division, which is far cheaper than taking substrings.
    """
    timestamp_int = text.substr(1, STAMP).try_cast("bigint")
    year, month, day, hour, minute, millis = (
        _integer_divide(timestamp_int, F.lit(10 ** (STAMP - end))) % 10 ** (end - start)
        for start, end in pairwise((0, YEAR, MONTH, DAY, HOUR, MINUTE, STAMP))
    )
    first_of_month = F.add_months(
        _epoch(), ((year - 1970) * 12 + month - 1).cast("int")
    )
    return (
        (F.unix_date(first_of_month) + day - 1) * DAY_MS
        + hour * HOUR_MS
        + minute * MINUTE_MS
        + millis
    )


def time_bucket_index(millis: Column, bucket_size_ms: int) -> Column:
    """Return the index of the fixed-size time bucket containing ``millis``, counted from the epoch."""
    return F.floor(millis / bucket_size_ms)


@cache
def day_number(day: str = "day") -> Column:
    """Convert a ``yyyyMMdd`` key to days since the epoch, for date arithmetic."""
    return time_bucket_index(stamp_millis(F.rpad(day, STAMP, "0")), DAY_MS)


@cache
def hour_number(hour: str = "hour") -> Column:
    """Convert a ``yyyyMMddHH`` key to hours since the epoch, for time arithmetic."""
    return time_bucket_index(stamp_millis(F.rpad(hour, STAMP, "0")), HOUR_MS)


def weekday(days: Column) -> Column:
    """Return the weekday (Monday = 0) of an epoch day. 1970-01-01 was a Thursday."""
    return F.pmod(days + 3, F.lit(7))


def format_time(timestamp: Column, width: int = STAMP) -> Column:
    """Format a date or ``TIMESTAMP_NTZ`` as ``yyyyMMddHHmmssSSS``, truncated to ``width`` characters."""
    return F.rpad(F.translate(timestamp.cast("string"), "-: .", ""), width, "0")


def format_millis(millis: Column, width: int = STAMP) -> Column:
    """Format epoch milliseconds as ``yyyyMMddHHmmssSSS``, truncated to ``width`` characters."""
    return format_time(from_millis(millis), width)


def duration_units(duration_ms: Column) -> Column:
    """Convert a duration to dashboard units, truncating toward zero."""
    return _integer_divide(duration_ms, F.lit(DURATION_UNIT_MS))
