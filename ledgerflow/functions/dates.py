"""Book date text to dates.

A date text is valid only when, after stripping white space, it is a four-digit year,
``-`` or ``/``, a one- or two-digit month, ``-`` or ``/``, and a one- or two-digit day
naming a real calendar date. ``2025-1-5`` and ``2025/01/15`` are valid; ``20250115``,
``15-01-2025``, ``2025-02-30`` and texts with a time part are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import strip_ws

_DATE_SHAPE = r"^([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})$"


def _from_parts(parts: Column) -> Column:
    """The date of (year, month, day) texts, or null when they name no calendar day.

    The month and day are checked against the month's length before ``make_date``, so an
    impossible date (or year 0) is null rather than an error, without a formatter per value.
    """
    year, month, day = parts[0].cast("int"), parts[1].cast("int"), parts[2].cast("int")
    month_ok = (year >= 1) & month.between(1, 12) & (day >= 1)
    length = F.dayofmonth(F.last_day(F.make_date(year, F.when(month_ok, month).otherwise(F.lit(1)), F.lit(1))))
    return F.when(month_ok & (day <= length), F.make_date(year, month, day))


def with_book_date(df: DataFrame, text_col: str, date_col: str) -> DataFrame:
    """Add the date a book date text names, or null when it is not a valid date.

    The text is split into its parts in one projection and the date built from them in
    the next, so the split runs once per value rather than once per use of a part.
    """
    tmp = f"__{date_col}_parts"
    s = strip_ws(F.col(text_col))
    df = df.withColumn(tmp, F.when(s.rlike(_DATE_SHAPE), F.split(s, "[-/]", -1)))
    df = df.withColumn(date_col, _from_parts(F.col(tmp)))
    return df.drop(tmp)


def parse_book_date(text: Column) -> Column:
    """Column form of the date rule, for a few values such as per-party first and last dates."""
    s = strip_ws(text)
    return F.when(s.rlike(_DATE_SHAPE), _from_parts(F.split(s, "[-/]", -1)))


def month_text(day: Column) -> Column:
    """Calendar month of a date as ``YYYY-MM``."""
    return F.date_format(day, "yyyy-MM")
