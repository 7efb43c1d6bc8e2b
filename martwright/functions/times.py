"""Wall-clock timestamp arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` interpret naive timestamps in the
session time zone, which shifts values in a daylight saving gap. These expressions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return F.trunc(day_of(timestamp), "month")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_HOUR


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional days from ``start`` to ``end``, using 86,400 seconds per day."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(day_of(end), day_of(start))


def format_time(timestamp: ColumnOrName) -> Column:
    """Format ``timestamp`` as a string, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
