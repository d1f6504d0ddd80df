"""Calendar arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000

# Number of calendar months into a quarter after which it is reported.
MID_QUARTER_MONTHS = 2

_MONTHS_PER_PERIOD = {"Month": 1, "Quarter": 3, "Year": 12}


def period_start(day: Column | str, duration: str) -> Column:
    """Return the first day of the calendar Week (starting Monday), Month, Quarter or Year containing ``day``."""
    return F.trunc(day, duration)


def next_period_start(day: Column | str, duration: str) -> Column:
    """Return the first day after the calendar Week, Month, Quarter or Year containing ``day``."""
    start_date = period_start(day, duration)
    return (
        F.date_add(start_date, 7)
        if duration == "Week"
        else F.add_months(start_date, _MONTHS_PER_PERIOD[duration])
    )


def quarter_start(day: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return period_start(day, "Quarter")


def quarter_end(day: Column | str) -> Column:
    """Return the last day of the calendar quarter."""
    return F.date_sub(next_period_start(day, "Quarter"), 1)


def days_in_quarter(day: Column | str) -> Column:
    """Return the number of days in the calendar quarter."""
    return F.datediff(next_period_start(day, "Quarter"), quarter_start(day))


def calendar_day_of_quarter(day: Column | str) -> Column:
    """Return the day number within the calendar quarter, from 1 to at most 92."""
    return F.datediff(day, quarter_start(day)) + 1


def mid_quarter(start_date: Column | str) -> Column:
    """Return the first day of the third month of the calendar or fiscal quarter beginning on ``start_date``."""
    return F.add_months(start_date, MID_QUARTER_MONTHS)


def in_third_month(day: Column | str) -> Column:
    """Return true from the mid-quarter date through the end of the calendar quarter."""
    return F.datediff(day, mid_quarter(quarter_start(day))) >= 0


def midnight_utc(day: Column | str) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
