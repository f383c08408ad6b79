"""Month columns. Months are ``yyyyMM`` strings throughout, as the search windows name them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_MONTH = "201501"
LAST_MONTH = "202110"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ym: str | Column) -> Column:
    """First day of a ``yyyyMM`` month as a date; null when the string is not such a month."""
    c = _col(ym)
    return F.when(is_valid_month(c), F.to_date(F.concat(c, F.lit("01")), "yyyyMMdd"))


def is_valid_month(ym: str | Column) -> Column:
    """True when the string is six digits with a month from 01 to 12."""
    c = _col(ym)
    return c.rlike("^[0-9]{6}$") & F.substring(c, 5, 2).cast("int").between(1, 12)


def months_between_inclusive(first: str, last: str) -> Column:
    """Array of ``yyyyMM`` strings from first to last inclusive, one per calendar month."""
    seq = F.sequence(
        F.to_date(F.lit(first + "01"), "yyyyMMdd"),
        F.to_date(F.lit(last + "01"), "yyyyMMdd"),
        F.expr("interval 1 month"),
    )
    return F.transform(seq, lambda d: F.date_format(d, "yyyyMM"))


def year_of(ym: str | Column) -> Column:
    return F.substring(_col(ym), 1, 4)


def month_of(ym: str | Column) -> Column:
    return F.substring(_col(ym), 5, 2)


def previous_month(as_of: _dt.date | str) -> str:
    """``yyyyMM`` of the month before the one containing as_of (a run parameter, never the clock)."""
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    last_day = as_of.replace(day=1) - _dt.timedelta(days=1)
    return last_day.strftime("%Y%m")


def month_after(ym: str) -> _dt.date:
    """First day of the month following a ``yyyyMM`` month."""
    y, m = int(ym[:4]), int(ym[4:])
    return _dt.date(y + (m == 12), m % 12 + 1, 1)


def calendar_months(first: str = FIRST_MONTH, last: str = LAST_MONTH) -> list[str]:
    """The months first..last as a Python list, for loops that run one job per group of months."""
    out, y, m = [], int(first[:4]), int(first[4:])
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = y + (m == 12), m % 12 + 1
    return out


def utc_midnight(day: str | Column) -> Column:
    """00:00 UTC at the start of a date, whatever the session time zone."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
