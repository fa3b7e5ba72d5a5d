"""Arithmetic on wall-clock times (``timestamp_ntz``) that does not depend on the session time zone.

``timestamp_diff`` and ``date_trunc`` convert through that zone, so they are off by an hour around DST transitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def week_start(date: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return F.trunc(date.cast("date"), "week")
