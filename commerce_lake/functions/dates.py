"""Date arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_format``, ``unix_timestamp`` and ``timestamp_diff`` convert these timestamps via the session
time zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    get,
    lit,
    make_date,
    make_dt_interval,
    substring,
    year,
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
SECONDS_PER_DAY = 86_400


def timestamp_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; a date is treated as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours for timestamp arithmetic."""
    return make_dt_interval(hours=lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return wall-clock seconds since 1970-01-01."""
    return seconds_between(timestamp_literal(date(1970, 1, 1)), timestamp)


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def month_number(timestamp: Column | str) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year(timestamp) * 12 + F.month(timestamp) - 1


def month_start(month: Column) -> Column:
    """Return the first day of a ``month_number``."""
    return make_date(floor(month / 12), month % 12 + 1, lit(1))


def month_label(month: Column) -> Column:
    """Format a ``month_number`` as ``yyyy-MM``."""
    return substring(month_start(month).cast("string"), 1, 7)


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a weekday index (0 is Monday)."""
    return get(lit(list(WEEKDAYS)), weekday)
