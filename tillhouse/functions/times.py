"""Date and time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``unix_*`` functions convert through the session time zone, which
shifts timestamps that fall in a daylight saving gap. These helpers are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    floor,
    get,
    hour,
    lit,
    lpad,
    month,
    pmod,
    timestamp_add,
    to_date,
    trunc,
    when,
    year,
)

# Labels for the four six-hour dayparts starting at midnight, and the fallback for null timestamps.
DAYPARTS = ("Dini Hari", "Pagi", "Siang-Sore", "Malam")
UNKNOWN_DAYPART = "Unknown"

EPOCH = "1970-01-01"
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def timestamp_literal(iso_string: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or timestamp string."""
    return lit(iso_string).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    return to_date(time)


def month_of(time: Column | str) -> Column:
    """Return the first day of the month."""
    return trunc(day_of(time), "month")


def day_of_month(time: Column | str) -> Column:
    """Return the day of the month as a zero-padded string, '01' to '31'."""
    return lpad(dayofmonth(day_of(time)).cast("string"), 2, "0")


def date_key(time: Column | str) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    day = day_of(time)
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def daypart(time: Column | str) -> Column:
    """Return the label of the six-hour daypart that contains ``time``."""
    daypart_index = (hour(time) / 6).cast("int")
    return coalesce(get(lit(list(DAYPARTS)), daypart_index), lit(UNKNOWN_DAYPART))


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``timestamp_ntz`` in UTC, or null outside the years 1 to 9999."""
    return when(
        millis.between(*MILLIS_RANGE),
        timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, rounded down."""
    return floor((end - start).cast("decimal(18,6)")).cast("bigint")


def window_start(time: Column, duration: timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window of length ``duration`` that contains ``time``."""
    seconds = seconds_between(timestamp_literal(EPOCH), time)
    return timestamp_add(
        "SECOND",
        seconds - pmod(seconds, int(duration.total_seconds())),
        timestamp_literal(EPOCH),
    )
