"""Date and month expressions for trip timestamps and file keys.

Timestamps carry no zone (``timestamp_ntz``).  Truncation goes through
``date`` so that no session time zone or daylight-saving gap can shift a
month or day start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A file covers the month written as yyyy-MM right before a final ".csv".
FILE_MONTH_PATTERN = r"(\d{4})-(0[1-9]|1[0-2])\.csv$"


def file_month(key: Column) -> Column:
    """First day of the month named in an object key, or NULL.

    The month is the ``yyyy-MM`` immediately before a final ``.csv``; any
    prefix length is accepted.  Keys without that shape give NULL.
    """
    year = F.regexp_extract(key, FILE_MONTH_PATTERN, 1)
    month = F.regexp_extract(key, FILE_MONTH_PATTERN, 2)
    return F.when(year != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def parse_pickup(text: Column) -> Column:
    """Parse pickup text as a zone-less timestamp; malformed text raises."""
    return text.cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month at 00:00, as ``timestamp_ntz``."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def day_start(ts: Column) -> Column:
    """The timestamp's date at 00:00, as ``timestamp_ntz``."""
    return ts.cast("date").cast("timestamp_ntz")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (dates or timestamps)."""
    return ((F.year(later) - F.year(earlier)) * 12
            + (F.month(later) - F.month(earlier))).cast("long")
