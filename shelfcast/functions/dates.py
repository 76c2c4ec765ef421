"""Calendar features and UTC timestamp helpers. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    format_string,
    lit,
    month,
    pmod,
    timestamp_seconds,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR
_SATURDAY = 5


def day_of_week(date_col: Column | str = "date") -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(date_col).cast("tinyint")


def explode_days_of_week() -> Column:
    """Generate one row per ``dayofweek`` value, so that results can include weekdays with no data."""
    return expr("explode(sequence(0Y, 6Y)) AS dayofweek")


def calendar_parts(date_col: Column | str = "date") -> dict[str, Column]:
    """Return calendar features keyed by name. The week is the ISO week, but the year is the calendar year."""
    return {
        "year": year(date_col).cast("smallint"),
        "month": month(date_col).cast("tinyint"),
        "dayofmonth": dayofmonth(date_col).cast("tinyint"),
        "dayofweek": day_of_week(date_col),
        "weekofyear": weekofyear(date_col).cast("smallint"),
        "weekend": (weekday(date_col) >= _SATURDAY).cast("tinyint"),
    }


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC with second precision, e.g. ``20170901T093000Z``."""
    date_col = utc_date(timestamp)
    second_of_day = pmod(unix_seconds(timestamp), lit(_SECONDS_PER_DAY))
    date_parts = year(date_col), month(date_col), dayofmonth(date_col)
    time_parts = (
        floor(second_of_day / _SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return when(
        date_col.isNotNull(),
        format_string("%04d%02d%02dT%02d%02d%02dZ", *date_parts, *time_parts),
    )
