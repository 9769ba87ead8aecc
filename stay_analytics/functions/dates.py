"""Day arithmetic on dates, kept exact with integer day numbers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_number(d: Column | str) -> Column:
    """Days since 1970-01-01 of a DATE column (an integer)."""
    return F.unix_date(F.col(d) if isinstance(d, str) else d)


def as_of_date(as_of: _dt.date | str | None) -> Column:
    """Date to measure up to, as a column; ``None`` reads the session's current date."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")
