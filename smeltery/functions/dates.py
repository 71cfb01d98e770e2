"""Date and time expressions, all independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import day, expr, floor, month, trunc, when, year

from smeltery.functions.quoting import identifier, literal


def date_literal(value: date) -> Column:
    """Build a ``DATE`` literal from a date or the date part of a datetime."""
    return expr(f"DATE '{value.isoformat()[:10]}'")


def timestamp_literal(value: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a datetime's wall-clock time."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")


def parse_int_date(column: str, strict: bool = False) -> Column:
    """Parse a ``yyyymmdd`` integer as a date, returning null for invalid dates.

    With ``strict``, an invalid eight-character value raises instead: it was intended as a date,
    unlike the zeros and short placeholders that mean "unknown". Date parts are extracted
    arithmetically, which is several times faster than formatting and parsing a string.
    """
    value = identifier(column)
    year_month = f"{value} div 10000, {value} div 100 % 100"
    # Exceptions are expensive, so only pass valid dates to make_date.
    valid_month = f"{value} >= 10000101 AND {value} <= 99991231 AND ({value} - 101) % 10000 <= 1130"
    valid_day = f"({value} - 1) % 100 < day(last_day(make_date({year_month}, 1)))"
    parsed = f"if({valid_month}, if({valid_day}, make_date({year_month}, {value} % 100), NULL), NULL)"
    if not strict:
        return expr(parsed)
    error = (
        f"raise_error(concat({literal(column)}, ' is no real day: ', string({value})))"
    )
    return expr(f"coalesce({parsed}, if(length(string({value})) = 8, {error}, NULL))")


def null_if_future(date_column: Column, as_of: date) -> Column:
    """Replace dates after ``as_of`` with null."""
    return when(date_column <= date_literal(as_of), date_column)


def month_start(date_column: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_column, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Compute age at ``as_of``, or null before birth.

    A 29 February birthday falls on 1 March in non-leap years.
    """

    def to_yyyymmdd(date_column: Column | str) -> Column:
        return (
            year(date_column).cast("bigint") * 10000
            + month(date_column) * 100
            + day(date_column)
        )

    elapsed = to_yyyymmdd(as_of) - to_yyyymmdd(birth_date)
    return when(elapsed >= 0, floor(elapsed / 10000).cast("int"))
