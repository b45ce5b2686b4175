"""Date and time arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``unix_timestamp`` convert through the session time zone and shift timestamps
that fall in a DST gap. These replacements are independent of the time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    get,
    hour,
    lit,
    make_dt_interval,
    minute,
    pmod,
    rpad,
    second,
    trunc,
    weekday,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MICROS_PER_SECOND = 1_000_000


def day_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its day."""
    return timestamp.cast("date").cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to midnight on the first day of its month."""
    return trunc(timestamp.cast("date"), "month").cast("timestamp_ntz")


def weekday_name(timestamp: Column) -> Column:
    """Return the full English weekday name of a timestamp."""
    return get(lit(list(WEEKDAYS)), weekday(timestamp.cast("date")))


def padded_weekday_name(timestamp: Column) -> Column:
    """Return the weekday name right-padded with spaces to nine characters, matching the report format."""
    return rpad(weekday_name(timestamp), max(map(len, WEEKDAYS)), " ")


def at_time_of_day(date_col: Column, time_col: Column) -> Column:
    """Combine the date of ``date_col`` with the time of day of ``time_col``, truncated to seconds."""
    return day_start(date_col) + make_dt_interval(
        lit(0), hour(time_col), minute(time_col), second(time_col)
    )


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return at_time_of_day(timestamp, timestamp)


def epoch_micros(timestamp: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01, for exact differences and time bucketing."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))
