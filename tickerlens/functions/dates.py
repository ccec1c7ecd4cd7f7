"""Date and time expressions. All of them give the same answer in any session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def as_date(value) -> Column:
    """A literal date from a ``datetime.date`` or ``yyyy-MM-dd`` text, or a Column unchanged."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def trade_date(bar_time: Column) -> Column:
    """Calendar date written in the first ten characters of a bar time, or null."""
    head = F.substring(bar_time, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def bar_instant(bar_time: Column) -> Column:
    """The instant a bar time such as ``2019-03-08 00:00:00-05:00`` denotes, offset applied."""
    return F.try_to_timestamp(bar_time, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


# Days from 1970-01-01 back to 0001-01-01, the earliest date every client can represent.
FIRST_UNIX_DAY = -719162


def utc_date_minus_micros(ts: Column, micros: Column) -> Column:
    """UTC calendar date of ``ts`` moved back by a number of microseconds; null on overflow or
    before year 1."""
    shifted = F.try_subtract(F.unix_micros(ts), micros)
    days = F.floor(shifted / F.lit(MICROS_PER_DAY))
    return F.when(days >= FIRST_UNIX_DAY, F.date_from_unix_date(days.cast("int")))


def micros_between(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def published_date(text: Column, searched_at: Column) -> Column:
    """Resolve a news hit's publication text to a date.

    ``Mar 5, 2024`` gives that date; ``N mins ago`` and ``N hours ago`` the UTC
    date of the search time minus that span; ``1 day ago`` and ``N days ago``
    the UTC date of the search time minus N days. Leading and trailing spaces
    are ignored; anything else, or a span too large to subtract, gives null.
    """
    t = F.trim(text)
    n = F.regexp_extract(t, r"^(\d+) ", 1).try_cast("bigint")

    def back(unit_micros: int) -> Column:
        return utc_date_minus_micros(searched_at, F.try_multiply(n, F.lit(unit_micros)))

    return (
        F.when(t.rlike(r"^\d+ mins ago$"), back(MICROS_PER_MINUTE))
        .when(t.rlike(r"^\d+ hours ago$"), back(MICROS_PER_HOUR))
        .when(t.rlike(r"^(1 day|\d+ days) ago$"), back(MICROS_PER_DAY))
        .when(t.rlike(r"^[A-Z][a-z]{2} \d{1,2}, \d{4}$"), F.try_to_date(t, "MMM d, yyyy"))
    )


def mark_date(text: Column) -> Column:
    """A stored sentiment mark's date: ``yyyy-MM-dd`` or ``M/d/yyyy``; null otherwise."""
    iso = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    us = F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(text, "M/d/yyyy"))
    return F.coalesce(iso, us)


def weekday_dates(start: Column, end: Column) -> Column:
    """Array of the Monday-to-Friday dates in ``[start, end]``; empty when start > end."""
    days = F.sequence(start, end, F.expr("interval 1 day"))
    return F.when(start <= end, F.filter(days, lambda d: F.weekday(d) < 5)).otherwise(
        F.array().cast("array<date>")
    )


def day_range(start: Column, end: Column) -> Column:
    """Array of every calendar date in ``[start, end]``; empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>")
    )
