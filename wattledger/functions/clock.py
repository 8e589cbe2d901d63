"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` use the session time zone, which shifts
readings that fall into a daylight-saving gap. These helpers are independent of that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattledger.functions import ColumnOrName, as_column
from wattledger.functions.exact import integer_divide

# Durations in seconds.
QUARTER_HOUR = 900
HOUR = 3_600
DAY = 86_400

# A Monday at midnight that precedes every reading, so offsets from it are never negative.
ORIGIN = datetime(1, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_interval(seconds: Column | int) -> Column:
    """Convert whole seconds to an interval."""
    return F.expr("INTERVAL '1' SECOND") * seconds


def calendar_date(timestamp: ColumnOrName) -> Column:
    """Return the calendar date of ``timestamp``."""
    return as_column(timestamp).cast("date")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month."""
    return F.trunc(calendar_date(timestamp), "month")


def month_label(timestamp: ColumnOrName) -> Column:
    """Format the calendar month as ``yyyy-MM``."""
    return F.substring_index(calendar_date(timestamp).cast("string"), "-", 2)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated towards zero."""
    return (as_column(end) - as_column(start)).cast("long")


def seconds_since_origin(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since :data:`ORIGIN`."""
    return seconds_between(timestamp_literal(ORIGIN), timestamp)


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return integer_divide(seconds_since_origin(timestamp), bucket_seconds)


def time_bucket_start(bucket_index: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket from :func:`time_bucket_index`."""
    return timestamp_literal(ORIGIN) + seconds_interval(
        as_column(bucket_index) * bucket_seconds
    )
