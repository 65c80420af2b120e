"""Post timestamps as epoch milliseconds. No function here raises on invalid input or uses the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    call_function,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring,
    trunc,
    unix_date,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The ``created_at`` format, e.g. "Thu Oct 01 00:11:13 +0000 2015".
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
CREATED_AT_PATTERN = (
    rf"\A({'|'.join(WEEKDAYS)}) ({'|'.join(MONTHS)}) \d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    r" [+-]((0\d|1[0-7])[0-5]\d|1800) (?!0000)\d{4}\z"
)


def epoch_millis(text: Column, max_digits: int | None = None) -> Column:
    """Parse a string of ASCII digits as a BIGINT. Return null for any other input or on overflow."""
    return when(
        text.rlike(rf"\A[0-9]{{1,{max_digits or ''}}}\z"), text.try_cast("bigint")
    )


def created_at_millis(text: Column) -> Column:
    """Parse ``created_at`` to epoch milliseconds. Return null unless it has the exact format and is a valid date."""

    def parse_int(start: int, length: int = 2) -> Column:
        return substring(text, start, length).try_cast("int")

    month = array_position(lit(list(MONTHS)), substring(text, 5, 3))
    date = concat_ws(
        "-", substring(text, 27, 4), month, substring(text, 9, 2)
    ).try_cast("date")
    local_seconds = (
        unix_date(date).cast("bigint") * 86_400
        + parse_int(12) * 3600
        + parse_int(15) * 60
        + parse_int(18)
    )
    offset_seconds = (parse_int(22) * 3600 + parse_int(24) * 60) * when(
        substring(text, 21, 1) == "-", -1
    ).otherwise(1)
    return when(text.rlike(CREATED_AT_PATTERN), (local_seconds - offset_seconds) * 1000)


def utc_micros(moment: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch microseconds."""
    seconds = (moment - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def utc_millis(moment: Column) -> Column:
    return floor_div(utc_micros(moment), 1000)


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    return value - pmod(value, lit(step))


def floor_div(value: Column, divisor: int) -> Column:
    return call_function("div", floor_to(value, divisor), lit(divisor))


def utc_date(millis: Column) -> Column:
    return date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def post_month(timestamp_ms: Column) -> Column:
    """Return the first day of a post's UTC month. Timestamps over 13 digits (centuries in the future) yield null."""
    return trunc(utc_date(epoch_millis(timestamp_ms, max_digits=13)), "month")


def format_year_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``, e.g. ``2015-08``."""
    return substring(date.cast("string"), 1, 7)
