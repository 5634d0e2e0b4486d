"""Distance from a date to the nearest listed holiday.

Two measures: ``days`` is the true distance; ``period_days`` is the days part
of the calendar period between the holiday and the date (whole months are
ignored, so 2007-01-25 is 0 from 2007-12-25), which is the value the delay
models were built on.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The holiday list of the delay job, 2007 and 2008, kept exactly as published
# (some dates are not public holidays).
DEFAULT_HOLIDAYS = [
    "2007-01-01", "2007-01-15", "2007-02-19", "2007-05-28", "2007-06-07", "2007-07-04",
    "2007-09-03", "2007-10-08", "2007-11-11", "2007-11-22", "2007-12-25",
    "2008-01-01", "2008-01-21", "2008-02-18", "2008-05-22", "2008-05-26", "2008-07-04",
    "2008-09-01", "2008-10-13", "2008-11-11", "2008-11-27", "2008-12-25",
]

CAP = 3000


def _date_parts(d: Column) -> dict[str, Column]:
    """Per-row values every holiday term shares."""
    return {
        "months": F.year(d) * 12 + F.month(d),
        "day": F.dayofmonth(d),
        "month_len": F.dayofmonth(F.last_day(d)),
        "prev_month_len": F.dayofmonth(F.date_sub(F.trunc(d, "month"), 1)),
    }


def _period_days(parts: dict[str, Column], h: dt.date) -> Column:
    """Days part of the calendar period from holiday ``h`` to the date.

    With m whole calendar months between them and k = day(d) − day(h): when
    m > 0 and k < 0 the period borrows a month, leaving the days from
    h + (m − 1) months (clamped to the month end) to d, i.e. the rest of the
    previous month plus day(d); when m < 0 and k > 0 it gives back a month,
    leaving k − length of d's month; otherwise it is k.
    """
    m = parts["months"] - (h.year * 12 + h.month)
    k = parts["day"] - h.day
    borrowed = parts["day"] + parts["prev_month_len"] - F.least(parts["prev_month_len"],
                                                                 F.lit(h.day))
    return (F.when((m > 0) & (k < 0), borrowed)
            .when((m < 0) & (k > 0), k - parts["month_len"])
            .otherwise(k))


def period_days(d: Column, holidays: list[str] | None = None) -> Column:
    """Smallest |period days| to any holiday, capped at 3000."""
    hs = [dt.date.fromisoformat(h) for h in (holidays or DEFAULT_HOLIDAYS)]
    parts = _date_parts(d)
    return F.least(F.lit(CAP), *[F.abs(_period_days(parts, h)) for h in hs]).cast("int")


def _calendar_years(holidays: list[str]) -> tuple[int, int, dict[str, int]]:
    """First and last holiday year, and a common and a leap year on either side of them."""
    years = [int(h[:4]) for h in holidays]
    first, last = min(years), max(years)
    sides = {"before": range(first - 1, first - 10, -1), "after": range(last + 1, last + 10)}
    return first, last, {f"{side}_{kind}": next(y for y in span if calendar.isleap(y) == (kind == "leap"))
                         for side, span in sides.items() for kind in ("common", "leap")}


def calendar_date(d: Column, holidays: list[str] | None = None) -> Column:
    """The day of ``holiday_calendar`` whose period days are those of ``d``.

    In years without holidays only the lengths of months matter, and whether the
    holidays are past or to come. So one common and one leap year stand for all others.
    """
    first, last, stand_in = _calendar_years(holidays or DEFAULT_HOLIDAYS)
    y = F.year(d)
    leap = (y % 4 == 0) & ((y % 100 != 0) | (y % 400 == 0))
    year = (F.when(y < first, F.when(leap, stand_in["before_leap"]).otherwise(stand_in["before_common"]))
            .otherwise(F.when(leap, stand_in["after_leap"]).otherwise(stand_in["after_common"])))
    return F.when(y.between(first, last), d).otherwise(F.make_date(year, F.month(d), F.dayofmonth(d)))


def holiday_calendar(spark: SparkSession, holidays: list[str] | None = None) -> DataFrame:
    """``_calendar_date, period_days`` for every day that ``calendar_date`` returns."""
    _, _, stand_in = _calendar_years(holidays or DEFAULT_HOLIDAYS)
    first, last = dt.date(min(stand_in.values()), 1, 1), dt.date(max(stand_in.values()), 12, 31)
    epoch = dt.date(1970, 1, 1)
    days = spark.range((first - epoch).days, (last - epoch).days + 1, numPartitions=1)
    dates = days.select(F.date_from_unix_date(F.col("id").cast("int")).alias("_calendar_date"))
    return dates.select("_calendar_date", period_days(F.col("_calendar_date"), holidays).alias("period_days"))


def true_days(d: Column, holidays: list[str] | None = None) -> Column:
    """Smallest |d − h| in days to any holiday, capped at 3000."""
    hs = [dt.date.fromisoformat(h) for h in (holidays or DEFAULT_HOLIDAYS)]
    epoch_day = F.unix_date(d)
    return F.least(F.lit(CAP), *[F.abs(epoch_day - (h - dt.date(1970, 1, 1)).days)
                                 for h in hs]).cast("int")
