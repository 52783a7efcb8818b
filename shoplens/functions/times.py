"""Time parsing and calendar labelling, all in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shop action times: hours may have one digit.
ACTION_TIME_FORMAT = "yyyy-MM-dd H:mm:ss"
# Plain log times.
PLAIN_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Bracketed access-log times with their own offset, e.g. [22/Sep/2018:00:22:29 +0800].
BRACKET_TIME_FORMAT = "'['dd/MMM/yyyy:HH:mm:ss Z']'"
# Service log record times.
SERVICE_LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def parse_time(text: Column, fmt: str) -> Column:
    """Parse with a pattern; impossible or malformed values give NULL."""
    return F.try_to_timestamp(text, F.lit(fmt))


def action_ts(text: Column) -> Column:
    return parse_time(text, ACTION_TIME_FORMAT)


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_label(ts: Column, fmt: str) -> Column:
    """Format an instant in UTC (jobs run with a UTC session clock)."""
    return F.date_format(ts, fmt)


def day_start(ts: Column) -> Column:
    return F.date_trunc("day", ts)


def week_start(day: Column, first_day: str = "monday") -> Column:
    """Start date of the week holding ``day``; weeks start on Monday or Sunday."""
    if first_day == "monday":
        return F.date_sub(day, F.weekday(day))
    if first_day == "sunday":
        return F.date_sub(day, F.dayofweek(day) - 1)
    raise ValueError(f"unknown first day of week: {first_day}")


def ms_of_date(day: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC of a date."""
    return F.unix_millis(F.to_timestamp(day))


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def period_start(day: Column, grain: str, offset: int = 0, first_day: str = "monday") -> Column:
    """Start date of the day, week or month holding ``day``, moved by
    ``offset`` whole periods (negative for earlier ones)."""
    if grain == "day":
        return F.date_add(day, offset)
    if grain == "week":
        return F.date_add(week_start(day, first_day), 7 * offset)
    if grain == "month":
        return F.add_months(F.trunc(day, "MM"), offset)
    raise ValueError(f"unknown grain: {grain}")
