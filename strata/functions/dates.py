"""Date rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._util import as_col


def int_to_date(col: Column | str) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    NULL, 0, or a value whose decimal text (sign included) is not eight
    characters gives NULL; an impossible calendar date (30 February) gives NULL
    instead of failing the load. Computed with integer arithmetic rather than
    text parsing; the conditions short-circuit, so ``make_date`` only sees
    valid parts.
    """
    c = as_col(col).cast("int")
    year = F.call_function("div", c, F.lit(10000))
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100))
    day = F.pmod(c, F.lit(100))
    # Positive eight-digit values only: exactly the integers whose text has eight characters.
    parts_ok = (c >= 10000000) & (c <= 99999999) & (month >= 1) & (month <= 12) & (day >= 1)
    month_end = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(parts_ok & (day <= month_end), F.make_date(year, month, day))


def null_if_after(col: Column | str, as_of: dt.date | Column) -> Column:
    """NULL for dates after ``as_of``; earlier dates, however old, are kept."""
    c = as_col(col)
    bound = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.when(c <= bound, c)


def years_between(start: Column | str, end: Column | str | dt.date) -> Column:
    """Calendar-year boundaries crossed: 31 Dec to 1 Jan counts one year."""
    e = F.lit(end) if isinstance(end, dt.date) else as_col(end)
    return F.year(e) - F.year(as_col(start))
