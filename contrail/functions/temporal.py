"""Timestamps, date keys and calendar attributes as Column expressions.

Flight clocks are integers ``HHmm`` without leading zeros (5 is 00:05). A clock that is not a
real time of day (2400, minute 75, negative, five digits) or a date that does not exist
(31 February) yields NULL rather than an error, whatever the ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_clock(hhmm: Column | str) -> Column:
    """True when ``hhmm`` is a time of day: hour 0-23 and minute 0-59."""
    c = _col(hhmm)
    return c.between(0, 2359) & (F.pmod(c, F.lit(100)) < 60)


def clock_minutes(hhmm: Column | str) -> Column:
    """Minutes after midnight of a valid ``HHmm`` clock, NULL otherwise."""
    c = _col(hhmm)
    return F.when(valid_clock(c), F.floor(c / 100) * 60 + F.pmod(c, F.lit(100))).cast("int")


def possible_year(year: Column | str) -> Column:
    """``year`` if it has up to four digits, else NULL: a mistyped one can overflow a timestamp."""
    y = _col(year)
    return F.when(y.between(1, 9999), y)


def timestamp_from_parts(year, month, day, hhmm) -> Column:
    """``TIMESTAMP_NTZ`` from date parts and an ``HHmm`` clock; NULL when not a real instant."""
    clock = _col(hhmm)
    return F.when(
        valid_clock(clock),
        F.try_make_timestamp_ntz(
            possible_year(year), _col(month), _col(day), F.floor(clock / 100).cast("int"),
            F.pmod(clock, F.lit(100)), F.lit(0),
        ),
    )


def date_from_parts(year, month, day) -> Column:
    """The date of its three parts; NULL when there is no such day."""
    return F.to_date(timestamp_from_parts(year, month, day, F.lit(0)))


def clock_on_date(anchor: Column | str, hhmm: Column | str) -> Column:
    """The ``hhmm`` clock on the calendar date of ``anchor``.

    The result never rolls over to the next day, so an overnight arrival lands before its
    departure; it is a wall-clock reading, not an instant.
    """
    a = _col(anchor)
    return timestamp_from_parts(F.year(a), F.month(a), F.dayofmonth(a), hhmm)


def add_minutes(ts: Column | str, minutes: Column | str) -> Column:
    """``ts`` plus a signed number of minutes; NULL in either gives NULL."""
    return F.timestamp_add("MINUTE", _col(minutes), _col(ts))


def date_key(day: Column | str) -> Column:
    """Integer ``yyyyMMdd`` of a date or timestamp."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(day: Column | str) -> Column:
    """Integer ``yyyyMM`` of a date or timestamp."""
    d = _col(day)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def previous_month_key(key: Column | str) -> Column:
    """The ``yyyyMM`` key one calendar month earlier (December before January)."""
    k = _col(key)
    return F.when(k % 100 == 1, k - 89).otherwise(k - 1).cast("int")


def date_spine(bounds: DataFrame, start: str, end: str, name: str = "FULL_DATE") -> DataFrame:
    """One row per date from ``to_date(start)`` to ``to_date(end)``, both included.

    ``bounds`` is a one-row aggregate; the sequence is generated from it inside the plan, so
    the bounds never pass through the Python driver. NULL bounds give no rows.
    """
    return bounds.select(
        F.explode(F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))).alias(name)
    )


def calendar_attributes(df: DataFrame, day: str = "FULL_DATE") -> DataFrame:
    """Adds the calendar columns of a date: Sunday is day 1, weeks are ISO 8601 weeks."""
    d = F.col(day)
    return df.withColumns(
        {
            "DATE_KEY": date_key(d),
            "DAY_OF_WEEK": F.dayofweek(d),
            "DAY_NAME": F.date_format(d, "EEEE"),
            "DAY_OF_MONTH": F.dayofmonth(d),
            "WEEK_OF_YEAR": F.weekofyear(d),
            "MONTH": F.month(d),
            "QUARTER": F.quarter(d),
            "YEAR": F.year(d),
        }
    )


def iso_weekday(day: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.pmod(F.dayofweek(_col(day)) + 5, F.lit(7)) + 1
