"""Date expressions: integer date keys, strict parsing, ISO weeks and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open end of an interval and start of first-load versions, as yyyyMMdd keys.
OPEN_END_KEY = 99991231
FIRST_START_KEY = 19000101


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """Date to an integer ``yyyyMMdd`` key (NULL stays NULL)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(c) -> Column:
    """Integer ``yyyyMMdd`` key back to a date; sentinels such as 0 or -1 give NULL."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def parse_iso_date(c) -> Column:
    """Strict ``yyyy-MM-dd`` text to a date; anything else, impossible days included, gives NULL."""
    s = _col(c)
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def period_days(c) -> tuple[Column, Column]:
    """First and last day of a period written ``yyyy-Www`` (ISO week), ``yyyy-MM`` or ``yyyy-MM-dd``.

    Any other text, and weeks or months that don't exist, give NULL.
    """
    s = _col(c)
    monday = F.date_add(week_monday(F.try_to_date(F.concat(F.substring(s, 1, 4), F.lit("-01-04")), "yyyy-MM-dd")),
                        (F.substring(s, 7, 2).try_cast("int") - 1) * 7)
    week = s.rlike(r"^\d{4}-W\d{2}\z")
    month = s.rlike(r"^\d{4}-\d{2}\z")
    first = (F.when(week, F.when(iso_week_label(monday) == s, monday))
             .when(month, F.try_to_date(F.concat(s, F.lit("-01")), "yyyy-MM-dd")).otherwise(parse_iso_date(s)))
    return first, F.when(week, F.date_add(first, 6)).when(month, F.last_day(first)).otherwise(first)


def date_as_written(c) -> Column:
    """Date part of ISO text with an offset, as written (the offset is not applied)."""
    return parse_iso_date(F.substring(_col(c), 1, 10))


def iso_year(c) -> Column:
    """ISO 8601 week-numbering year: the calendar year of the Thursday of the day's week."""
    d = _col(c)
    return F.year(F.date_add(d, 4 - iso_weekday(d)))


def iso_week_label(c) -> Column:
    """``yyyy-Www`` with ISO year and two-digit ISO week."""
    d = _col(c)
    return F.concat(iso_year(d).cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))


def iso_weekday(c) -> Column:
    """Monday 1 to Sunday 7."""
    return (F.dayofweek(_col(c)) + 5) % 7 + 1


def week_monday(c) -> Column:
    d = _col(c)
    return F.date_sub(d, iso_weekday(d) - 1)


def month_label(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM")


def quarter_label(c) -> Column:
    d = _col(c)
    return F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string"))


def year_label(c) -> Column:
    return F.year(_col(c)).cast("string")


def day_label(c) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd")


def month_start(c, months_back: int = 0) -> Column:
    """First day of the month ``months_back`` months before the date."""
    return F.add_months(F.trunc(_col(c), "month"), -months_back)
