"""Calendar helpers, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict ISO timestamp form of a payload record's date.
RECORD_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Width that padded day and month names are blank-filled to ("Wednesday" and
# "September" are the longest names).
PADDED_NAME_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week_sunday0(d: Column | str) -> Column:
    """Weekday number with Sunday 0 through Saturday 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def day_name(d: Column | str, padded: bool = False) -> Column:
    """Full English day name, optionally blank-padded to nine characters."""
    name = F.date_format(_col(d), "EEEE")
    return F.rpad(name, PADDED_NAME_WIDTH, " ") if padded else name


def month_name(d: Column | str, padded: bool = False) -> Column:
    """Full English month name, optionally blank-padded to nine characters."""
    name = F.date_format(_col(d), "MMMM")
    return F.rpad(name, PADDED_NAME_WIDTH, " ") if padded else name


def parse_date_strict(s: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` text to its day.

    Any other form raises under ANSI mode, failing the job rather than
    silently producing a null date.  Null text stays null.
    """
    return F.to_date(F.to_timestamp(_col(s), RECORD_TIMESTAMP_FORMAT))


def parse_date_prefix(s: Column | str) -> Column:
    """Read the first ten characters as a date, ignoring any time part."""
    return F.substring(_col(s), 1, 10).cast("date")


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (null if either is null)."""
    return F.datediff(_col(later), _col(earlier))
