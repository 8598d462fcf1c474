"""Date and time expressions: business days, minute gaps, ship deadlines, weeks.

All of them are plain Column expressions, so they stay inside whole-stage
code generation.  Timestamps are zoneless, and none of these depends on the
session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderscope import config

_MONDAY = dt.date(1970, 1, 5)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(c: Column | str) -> Column:
    """The calendar date of a date or zoneless timestamp."""
    return F.to_date(_col(c))


def _weekdays_before(d: Column) -> Column:
    # Monday-to-Friday dates from a fixed Monday up to, not including, d.
    n = F.datediff(d, F.lit(_MONDAY))
    r = F.pmod(n, F.lit(7))
    return ((n - r) / 7).cast("int") * 5 + F.least(r, F.lit(5))


def business_days_between(a: Column | str, b: Column | str) -> Column:
    """Monday-to-Friday dates d with min(a, b) <= d < max(a, b); NULL if either is NULL.

    Holidays are not counted out.  Closed form, so it needs no calendar join.
    """
    return F.abs(_weekdays_before(as_date(b)) - _weekdays_before(as_date(a)))


def abs_days(a: Column | str, b: Column | str) -> Column:
    """|b - a| in whole days; timestamps count as their date."""
    return F.abs(F.datediff(as_date(b), as_date(a)))


def _minute_number(ts: Column) -> Column:
    return (F.datediff(F.to_date(ts), F.lit(_MONDAY)).cast("long") * 1440
            + F.hour(ts) * 60 + F.minute(ts))


def minutes_between(a: Column | str, b: Column | str) -> Column:
    """Minute boundaries crossed from a to b (both truncated to the minute), signed."""
    return _minute_number(_col(b)) - _minute_number(_col(a))


def day_start(c: Column | str) -> Column:
    """Midnight starting the day of a date or zoneless timestamp."""
    return as_date(c).cast("timestamp_ntz")


def ship_deadline(est_ship: Column | str) -> Column:
    """23:59:59 on the estimated ship day."""
    return day_start(est_ship) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                                     F.lit(config.END_OF_DAY_SECONDS))


def grace_deadline(est_ship: Column | str, all_days: bool = False) -> Column:
    """Monday noon (midnight + 84 h) for an estimate on a Friday, else NULL.

    With ``all_days`` another day's grace deadline is its ship deadline, so a
    line shipped on time also counts as on time with grace.
    """
    d = day_start(est_ship)
    friday = F.when(F.dayofweek(as_date(est_ship)) == 6,
                    d + F.make_dt_interval(F.lit(0), F.lit(config.FRIDAY_GRACE_HOURS)))
    return F.coalesce(friday, ship_deadline(est_ship)) if all_days else friday


def run_date(zone: str = "America/New_York") -> dt.date:
    """Today's date in the business time zone, for schedulers that pass ``as_of``."""
    from zoneinfo import ZoneInfo

    return dt.datetime.now(ZoneInfo(zone)).date()


def week_start(c: Column | str) -> Column:
    """The Sunday on or before a date."""
    d = as_date(c)
    return F.date_sub(d, F.dayofweek(d) - 1)


def month_start(c: Column | str) -> Column:
    return F.trunc(as_date(c), "month")


def fiscal_quarter(c: Column | str, year_start: dt.date) -> Column:
    """'1QTR'..'4QTR' for days 0-90, 91-181, 182-272 and the rest of the fiscal year; else NULL."""
    n = F.datediff(as_date(c), F.lit(year_start))
    last_day = config.fiscal_year(config.fiscal_start(year_start).year).days - 1
    out = None
    for i, name in enumerate(config.QUARTER_NAMES):
        end = last_day if name == config.QUARTER_NAMES[-1] else (i + 1) * config.QUARTER_DAYS - 1
        cond = n.between(i * config.QUARTER_DAYS, end)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def fiscal_year_start(c: Column | str) -> Column:
    """First day of the fiscal year that contains a date: the Sunday nearest to 1 February (see ``config.fiscal_year``)."""
    d = as_date(c)

    def start(year: Column) -> Column:
        return week_start(F.make_date(year, F.lit(2), F.lit(4)))

    this_year = start(F.year(d))
    return F.when(d >= this_year, this_year).otherwise(start(F.year(d) - 1))


def fiscal_week(c: Column | str) -> Column:
    """Week of the fiscal year, Sunday to Saturday, from 1."""
    return F.floor(F.datediff(as_date(c), fiscal_year_start(c)) / 7) + 1


def quarter_of_week(week: Column | str) -> Column:
    """'1QTR'..'4QTR' for 13 fiscal weeks each; the last also takes week 53."""
    number = F.least(F.ceil(_col(week) * 7 / config.QUARTER_DAYS), F.lit(len(config.QUARTER_NAMES)))
    return F.element_at(F.array(*map(F.lit, config.QUARTER_NAMES)), number.cast("int"))
