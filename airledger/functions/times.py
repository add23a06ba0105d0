"""Date and time arithmetic on ``TIMESTAMP_NTZ`` values in UTC.

Unlike ``date_trunc`` or ``unix_timestamp``, these functions do not depend on the session time zone.
Hours and months are also available as integer indices, where consecutive periods differ by one.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_DAY = 24
MONTHS_PER_YEAR = 12
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
# Timestamps span 2^63 microseconds on either side of the epoch. Leave a one-year margin for date arithmetic.
_MAX_EPOCH_SECONDS = 2**63 // MICROS_PER_SECOND - 366 * SECONDS_PER_DAY
_LOG_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
)


def is_in_timestamp_range(seconds: Column) -> Column:
    """Check whether epoch seconds fit in a timestamp, which spans about 290,000 years either side of the epoch."""
    return seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null if out of range."""
    return F.when(
        is_in_timestamp_range(seconds),
        F.timestamp_add("SECOND", seconds, F.expr(_EPOCH)),
    )


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC timestamp."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def to_epoch_micros(timestamp: Column) -> Column:
    """Convert a UTC timestamp to epoch microseconds."""
    return F.call_function(
        "div", timestamp - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def truncate_to_seconds(timestamp: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_epoch_seconds(floor_div(to_epoch_micros(timestamp), MICROS_PER_SECOND))


def local_time(timestamp: Column, zone: str) -> Column:
    """Convert a UTC timestamp to a named zone or a fixed offset such as ``+07:00``. Offsets avoid a per-row lookup."""
    if re.fullmatch(r"[+-][0-9]{2}:[0-9]{2}", zone):
        return timestamp + F.expr(f"INTERVAL '{zone}' HOUR TO MINUTE")
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), timestamp)


def hours_since_epoch(col_name: str = "date_time") -> Column:
    """Convert a timestamp column to hours since the epoch, rounded down."""
    return F.expr(
        f"unix_date(CAST(`{col_name}` AS DATE)) * {HOURS_PER_DAY} + hour(`{col_name}`)"
    )


def hour_bit(col_name: str = "date_time") -> Column:
    """Return the bit for a timestamp's hour in a 24-hour bitmask."""
    return F.expr(f"shiftleft(1, hour(`{col_name}`))")


def hour_start(number: Column) -> Column:
    """Return the start timestamp of an hour index; the inverse of :func:`hours_since_epoch`."""
    return F.timestamp_add("HOUR", number, F.expr(_EPOCH))


def year_and_month(col_name: str = "date_time") -> tuple[Column, Column]:
    """Extract ``year`` and ``month`` columns from a timestamp column."""
    return F.year(col_name).alias("year"), F.month(col_name).alias("month")


def month_number() -> Column:
    """Convert the ``year`` and ``month`` columns to months since January of year 0."""
    return F.expr(f"year * {MONTHS_PER_YEAR} + month - 1")


def month_start(number: Column) -> Column:
    """Return the start date of a month index; the inverse of :func:`month_number`."""
    return F.make_date(
        floor_div(number, MONTHS_PER_YEAR).cast("int"),
        number % MONTHS_PER_YEAR + 1,
        F.lit(1),
    )


def parse_log_timestamp(text: Column) -> Column:
    """Parse the run log's ``yyyy-MM-dd HH:mm:ss`` format with optional fractional seconds; null if invalid."""
    return F.when(text.rlike(_LOG_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
