"""Instants, local wall-clock times and whole-unit differences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsecity.session import LOCAL_TZ


def to_local(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Instant (timestamp) -> wall-clock time (timestamp_ntz) in zone ``tz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), ts.cast("timestamp_ntz"))


def from_local(wall: Column, tz: str = LOCAL_TZ) -> Column:
    """Wall-clock time (timestamp_ntz) in zone ``tz`` -> instant (timestamp)."""
    return F.convert_timezone(F.lit(tz), F.current_timezone(), wall.cast("timestamp_ntz")).cast("timestamp")


def local_date(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """Calendar date of an instant in zone ``tz``."""
    return F.to_date(to_local(ts, tz))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero (NULL if either is)."""
    return F.timestamp_diff("SECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def parse_wall(text: Column, pattern: str) -> Column:
    """Parse wall-clock text with a pattern; NULL when it does not parse."""
    return F.try_to_timestamp(text, F.lit(pattern)).cast("timestamp_ntz")


def file_load_time(file_name: Column) -> Column:
    """Load time from a ``yyyyMMdd_HHmmss_ffffff_*`` file-name prefix, as wall-clock time."""
    prefix = F.regexp_extract(file_name, r"^(\d{8}_\d{6}_\d{6})", 1)
    return F.when(prefix != "", F.try_to_timestamp(prefix, F.lit("yyyyMMdd_HHmmss_SSSSSS"))
                  .cast("timestamp_ntz"))
