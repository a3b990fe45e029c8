"""Calendars for joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_spine(keys: DataFrame, start: str, end: str, name: str = "date") -> DataFrame:
    """Every key row times every day from ``start`` to ``end`` inclusive.

    An empty range (start after end) yields no rows instead of a descending sequence.
    """
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    days = F.when(s <= e, F.sequence(s, e, F.expr("INTERVAL 1 DAY"))).otherwise(F.array())
    return keys.withColumn(name, F.explode(days))
