"""Date parsing and calendar attributes as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """A ``yyyy-MM-dd`` string as a date; anything else (junk, impossible
    dates such as 2023-02-30, padding) becomes NULL instead of failing.

    The pattern leaves a single reading, so a cast does, which is much
    faster than parsing by a format."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date")).otherwise(
        F.lit(None).cast("date")
    )


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` as an integer; NULL for a NULL date."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def year_month(c: Column | str) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def year_quarter(c: Column | str) -> Column:
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("-Q"), F.quarter(c).cast("string"))


def day_of_week(c: Column | str) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(c)).cast("int")


def day_name(c: Column | str) -> Column:
    return F.date_format(_col(c), "EEEE")


def month_name(c: Column | str) -> Column:
    return F.date_format(_col(c), "MMMM")


def month_abbr(c: Column | str) -> Column:
    return F.date_format(_col(c), "MMM")


def is_weekend(c: Column | str) -> Column:
    return day_of_week(c) >= 5


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so calendar months are consecutive integers."""
    return _col(year).cast("int") * 12 + _col(month).cast("int") - 1
