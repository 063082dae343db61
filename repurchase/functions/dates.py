"""Calendar arithmetic on zone-free timestamps (``timestamp_ntz``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: dt.date | Column) -> Column:
    """Midnight of a date as a zone-free timestamp; independent of the session zone."""
    value = day if isinstance(day, Column) else F.lit(day)
    return value.cast("date").cast("timestamp_ntz")


def purchase_day(ts: Column) -> Column:
    """The calendar date of a timestamp, dropping the time of day."""
    return F.to_date(ts)


def week_start(ts: Column) -> Column:
    """The Monday of the Monday-to-Sunday week holding a timestamp or date."""
    return F.trunc(F.to_date(ts), "week")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` as an int.

    Subtracting zone-free timestamps gives a day-time interval without any
    time-zone conversion; its day field is the count of whole days.
    """
    return F.extract(F.lit("DAY"), end - start).cast("int")
