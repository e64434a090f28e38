"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d) -> Column:
    """yyyyMMdd as an integer."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(d: Column) -> Column:
    """ISO day of week, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday (Spark's dayofweek: Sunday 1, Saturday 7)."""
    return F.dayofweek(d).isin(1, 7)
