"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    pmod,
    unix_seconds,
    weekday,
    year,
)

_SECONDS_PER_DAY = 86_400
_SATURDAY = 6


def date_key(date_col: Column) -> Column:
    """Return the date as a YYYYMMDD integer."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_col) + 1


def is_weekend(date_col: Column) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return iso_weekday(date_col) >= _SATURDAY


def month_number(date_col: Column) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Return the first day of the month for an index produced by `month_number`."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, lit(12)) + 1, lit(1)
    )


def utc_day(timestamp_col: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / _SECONDS_PER_DAY).cast("int")
    )
