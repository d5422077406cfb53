"""Date and time helpers for timezone-naive timestamps.

The station's timestamps have no time zone. ``date_format`` and ``timestamp_diff`` convert through
the session time zone and shift times that fall in a daylight-saving gap, so this module avoids
them for values with a time component.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DatetimeLike = datetime | str


def to_datetime(value: DatetimeLike) -> datetime:
    """Accept a datetime, or text such as ``07/03/2025`` (midnight) or ``07/03/2025 18:05:00``."""
    if isinstance(value, datetime):
        return value
    return datetime.strptime(value, "%d/%m/%Y %H:%M:%S" if " " in value else "%d/%m/%Y")


def format_datetime(value: DatetimeLike) -> str:
    """Format a datetime as ``dd/MM/yyyy HH:mm:ss``, omitting the time at midnight."""
    return f"{to_datetime(value):%d/%m/%Y %H:%M:%S}".removesuffix(" 00:00:00")


def moment(value: DatetimeLike) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{to_datetime(value).isoformat(' ')}'")


def departs_between(start: DatetimeLike, end: DatetimeLike) -> Column:
    """Match trips departing between ``start`` and ``end``, inclusive.

    A date-only ``end`` is treated as midnight, so the rest of that day is excluded.
    """
    return F.col("trip_date_time").between(moment(start), moment(end))


def departure_month() -> list[Column]:
    """Return the departure ``year`` and ``month`` columns."""
    return [
        F.expr("year(trip_date_time) AS year"),
        F.expr("month(trip_date_time) AS month"),
    ]


def month_key() -> Column:
    """Return the departure month as a key like ``2025-03``."""
    return F.expr(
        "format_string('%04d-%02d', year(trip_date_time), month(trip_date_time))"
    )


def enclosing_periods(month: Column) -> Column:
    """Return the rollup periods for a month key, e.g. ``2025-03``, ``2025`` and ``all``."""
    return F.array(month, F.substring_index(month, "-", 1), F.lit("all"))


def month_name(month: str) -> Column:
    """Return the full English name for a month number."""
    return F.expr(f"date_format(make_date(2000, {month}, 15), 'MMMM')")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (end - start).cast("decimal(20,6)")


def format_time_of_day(column: str) -> Column:
    """Format a timestamp as ``HH:mm:ss``, dropping fractional seconds."""
    return F.expr(f"left(substring_index(string({column}), ' ', -1), 8)")
