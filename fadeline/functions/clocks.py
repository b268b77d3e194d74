"""Arithmetic on `timestamp_ntz` values, independent of daylight saving and session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    make_timestamp_ntz,
    month,
    replace,
    when,
    year,
)

SECONDS_PER_HOUR = 3600

# Cycler timestamps look like 2024-03-10,01:59:59; every field but the year may be unpadded.
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?,([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\z"


def parse_stamp(text: Column) -> Column:
    """Parse a cycler timestamp, returning null for malformed input or an invalid date."""
    normalized = replace(text, lit(","), lit(" "))
    return when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed fractional seconds from `start` to `end`.

    Uses an interval because `timestamp_diff` and `unix_timestamp` depend on the session time zone.
    """
    return (end - start).cast("decimal(18,6)").cast("double")


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round `timestamp` down to a multiple of `minutes`, which must evenly divide an hour."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    return make_timestamp_ntz(
        year(timestamp),
        month(timestamp),
        day(timestamp),
        hour(timestamp),
        minute,
        lit(0),
    )
