"""Calendar attributes of a purchase date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    element_at,
    floor,
    lit,
    month,
    pmod,
    unix_seconds,
    weekday,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Season names for December-February, March-May, June-August and September-November.
SEASONS = {
    "south": ("Summer", "Autumn", "Winter", "Spring"),
    "north": ("Winter", "Spring", "Summer", "Autumn"),
}


def date_literal(day: date | None) -> Column:
    """Return a date literal. ``None`` becomes a null date, so comparisons to it are never true."""
    return lit(day).cast("date")


def year_month(day: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def weekday_number(day: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(day) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name for an ISO weekday number."""
    return element_at(lit(list(DAY_NAMES)), iso_weekday)


def season_code(day: Column | str) -> Column:
    """Return 1 for December-February, 2 for March-May, 3 for June-August and 4 otherwise."""
    return (month(day) % 12 / 3).cast("int") + 1


def season(day: Column | str, hemisphere: str = "south") -> Column:
    """Return the season name for a date in the given hemisphere."""
    return element_at(lit(list(SEASONS[hemisphere])), season_code(day))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour (0-23) of a timestamp, regardless of the session time zone."""
    return (pmod(unix_seconds(timestamp), 86_400) / 3_600).cast("int")
