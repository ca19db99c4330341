"""Calendar expressions: every function takes and returns a Spark ``Column``.

All of them are built-in Catalyst expressions, so they stay inside whole-stage
code generation. NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def smart_date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyymmdd`` key of a date, as a bigint."""
    d = _col(d)
    return (F.year(d).cast("bigint") * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def quarter_label(d: ColumnOrName) -> Column:
    """``Qtr 1`` .. ``Qtr 4``."""
    return F.concat(F.lit("Qtr "), F.quarter(_col(d)).cast("string"))


def month_name(d: ColumnOrName) -> Column:
    """Full English month name, e.g. ``September``."""
    return F.date_format(_col(d), "MMMM")


def weekday_number(d: ColumnOrName) -> Column:
    """Sunday = 1 .. Saturday = 7."""
    return F.dayofweek(_col(d)).cast("bigint")


def weekday_name(d: ColumnOrName) -> Column:
    """Full English weekday name, e.g. ``Tuesday``."""
    return F.date_format(_col(d), "EEEE")


def calendar_week(d: ColumnOrName) -> Column:
    """Week of the year where week 1 holds 1 January and every Sunday starts a week (1..54)."""
    d = _col(d)
    jan1_weekday = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + jan1_weekday - 2) / 7) + 1).cast("bigint")


def iso_week(d: ColumnOrName) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(_col(d)).cast("bigint")


def year_start(d: ColumnOrName) -> Column:
    """1 January of the date's year."""
    return F.make_date(F.year(_col(d)), F.lit(1), F.lit(1))


def year_end(d: ColumnOrName) -> Column:
    """31 December of the date's year."""
    return F.make_date(F.year(_col(d)), F.lit(12), F.lit(31))
