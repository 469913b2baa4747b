"""Date and timestamp arithmetic. Uses epoch microseconds so that results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    date_from_unix_date,
    date_sub,
    datediff,
    timestamp_micros,
    unix_micros,
    weekday,
    when,
)

from pagetempo.functions.numbers import floor_divide

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def time_slot(
    timestamp: Column | str, width_micros: int, utc_offset_hours: int = 0
) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the epoch."""
    return floor_divide(unix_micros(timestamp) + utc_offset_hours * HOUR, width_micros)


def slot_start(timestamp: Column | str, width_micros: int) -> Column:
    return timestamp_micros(time_slot(timestamp, width_micros) * width_micros)


def shifted(timestamp: Column | str, offset_micros: int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def date_at_offset(timestamp: Column | str, utc_offset_hours: int = 0) -> Column:
    """Return the date of a timestamp in UTC, or at a fixed UTC offset."""
    return date_from_unix_date(time_slot(timestamp, DAY, utc_offset_hours).cast("int"))


def week_start(date: Column | str) -> Column:
    return date_sub(date, weekday(date))


def weeks_between(start_monday: Column | str, date: Column | str) -> Column:
    """Return the week offset of `date` from the week beginning on `start_monday`."""
    return floor_divide(datediff(date, start_monday), 7).cast("int")


def format_compact_date(date: Column | str) -> Column:
    return date_format(date, "yyyyMMdd")


def parse_compact_date(text: Column) -> Column:
    """Parse a yyyyMMdd string as a date, returning null for any other input."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(r"\A[0-9]{8}\z"), iso_date.try_cast("date"))
