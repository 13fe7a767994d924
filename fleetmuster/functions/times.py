"""Date and time expressions. All timestamps are `timestamp_ntz` and independent of the session time zone.

Spark's `date_format`, `date_trunc` and `timestampdiff` are avoided because they convert through the session time
zone and would shift timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    datediff,
    format_string,
    lit,
    make_dt_interval,
    minute,
    regexp_replace,
    split,
    trim,
    when,
)

# Activity timestamp formats used by the feeds: 2025-09-30 14:05:09, 9/30/2025 2:05 PM and 9/30/2025.
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_US_TIME_PATTERN = (
    r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4})(?:( (?:0?[1-9]|1[0-2]):[0-5]\d) [AP]M)?\z"
)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a `timestamp_ntz` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def date_array_literal(dates: Iterable[date | None]) -> Column:
    """Build a date array from a single literal, so the expression tree does not grow with the number of dates."""
    dates_csv = lit(",".join(map(str, dates)))
    return array_remove(split(dates_csv, ","), "").try_cast("array<date>")


def activity_time(text: Column | str) -> Column:
    """Parse an activity timestamp. Blank values, malformed values and invalid dates become null."""
    trimmed = trim(text)
    # Reorder US dates to year-month-day for casting, then add 12 hours for PM and subtract 12 if the hour is 12.
    unadjusted_time = regexp_replace(trimmed, _US_TIME_PATTERN, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = trimmed.endswith("PM").cast("int") - trimmed.contains(
        " 12:"
    ).cast("int")
    us_time = unadjusted_time + make_dt_interval(hours=half_day_offset * 12)
    return when(
        trimmed.rlike(_ISO_TIME_PATTERN), trimmed.try_cast("timestamp_ntz")
    ).when(trimmed.rlike(_US_TIME_PATTERN), us_time)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("long")


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from `start` to `end`. 23:59 to 00:01 the next day counts as one day."""
    return datediff(end.cast("date"), start.cast("date"))


def format_12_hour_timestamp(timestamp: Column) -> Column:
    """Format `timestamp` with a 12-hour clock, e.g. 2025-01-10 03:59 PM. Nulls are preserved."""
    hour = F.hour(timestamp)
    am_pm = when(hour < 12, "AM").otherwise("PM")
    formatted_time = format_string(
        " %02d:%02d %s", (hour + 11) % 12 + 1, minute(timestamp), am_pm
    )
    return concat(timestamp.cast("date").cast("string"), formatted_time)
