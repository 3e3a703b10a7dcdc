"""Date expressions used by the tenure reports."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_of_date(value=None) -> Column:
    """Today's date, unless a date (or 'yyyy-MM-dd' text) is supplied.

    Passing the date explicitly makes a report reproducible; ``current_date``
    is folded to one constant per query, so every row sees the same day.
    """
    if value is None:
        return F.current_date()
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end`` (Spark's ``-`` on dates gives an interval)."""
    return F.datediff(end, start)
