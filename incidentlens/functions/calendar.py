"""Date and clock parsing and the calendar fields derived from a date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date with a four-digit year; day and month may be unpadded.
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
# Hours and minutes as two runs of digits; values are not range-checked.
CLOCK = r"^([0-9]+):([0-9]+)$"


def split_date_time(col: Column) -> tuple[Column, Column]:
    """Split text at single spaces into its first two pieces (null when missing or empty)."""
    parts = F.split(col, " ")
    first, second = F.get(parts, 0), F.get(parts, 1)
    return F.when(first != "", first), F.when(second != "", second)


def parse_day_first(col: Column) -> Column:
    """``d/M/yyyy`` text to a date; impossible dates and other forms become null."""
    return F.when(col.rlike(DAY_FIRST_DATE), F.try_to_date(col, "d/M/yyyy"))


def occurred_date(raw: Column) -> Column:
    """Occurrence date of a raw ``OCCURRED_ON_DATE`` cell that is already trimmed."""
    return parse_day_first(split_date_time(raw)[0])


def clock_hour(time_text: Column) -> Column:
    return F.regexp_extract(time_text, CLOCK, 1).try_cast("int")


def clock_minute(time_text: Column) -> Column:
    return F.regexp_extract(time_text, CLOCK, 2).try_cast("int")


def week_of_year(date: Column) -> Column:
    """Seven-day block of the year counted from 1 January (not the ISO week)."""
    return (F.floor((F.dayofyear(date) - 1) / 7) + 1).cast("int")


def month_name(date: Column) -> Column:
    return F.date_format(date, "MMM")


def year_month(date: Column) -> Column:
    """Month label such as ``Sep 2019``; sort on ``month_start`` for time order."""
    return F.date_format(date, "MMM yyyy")


def month_start(date: Column) -> Column:
    return F.trunc(date, "month")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz")))


def ntz_from_epoch_seconds(seconds: Column) -> Column:
    """Wall-clock timestamp (no time zone) of a count of seconds since 1970-01-01 00:00.

    Built from calendar parts, so the result does not depend on the session
    time zone.
    """
    days = F.floor(seconds / 86400)
    rest = seconds - days * 86400
    day = F.date_from_unix_date(days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.floor(rest / 3600).cast("int"), F.floor((rest % 3600) / 60).cast("int"), (rest % 60).cast("decimal(16,6)"),
    )
