"""Calendar helpers: weekday calendars, business-day offsets, weekly labels.

All are Catalyst expressions (no Python), so they stay inside whole-stage codegen.
Spark's ``weekday`` is 0 for Monday through 6 for Sunday.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekdays_between(start: Column, end: Column) -> Column:
    """Array of Monday-to-Friday dates in ``[start, end]``; empty when reversed.

    ``sequence`` counts down on a reversed range, so it is guarded explicitly.
    """
    days = F.sequence(start, end)
    return F.when(
        start <= end, F.filter(days, lambda d: F.weekday(d) < 5)
    ).otherwise(F.array().cast("array<date>"))


def roll_back_to_friday(d: Column) -> Column:
    """A Saturday or Sunday becomes the Friday before; weekdays are unchanged."""
    return F.date_sub(d, F.greatest(F.weekday(d) - 4, F.lit(0)))


def roll_forward_to_monday(d: Column) -> Column:
    """A Saturday or Sunday becomes the Monday after; weekdays are unchanged."""
    return F.date_add(d, F.when(F.weekday(d) >= 5, 7 - F.weekday(d)).otherwise(0))


def business_day_after(d: Column, k: Column | int) -> Column:
    """The k-th Monday-to-Friday date after ``d`` (k >= 1), holidays ignored.

    A weekend ``d`` first rolls to Monday, which then counts as the start and is
    excluded.  With rolled start ``b``: ``b + k + 2 * floor((weekday(b) + k) / 5)``.
    """
    b = roll_forward_to_monday(d)
    k = F.lit(k) if isinstance(k, int) else k
    return F.date_add(b, (k + 2 * F.floor((F.weekday(b) + k) / 5)).cast("int"))


def business_days_after(d: Column, n: int) -> Column:
    """Array of the next ``n`` business days after ``d`` (see ``business_day_after``)."""
    return F.transform(F.sequence(F.lit(1), F.lit(n)), lambda k: business_day_after(d, k))


def week_ending_friday(d: Column) -> Column:
    """The first Friday on or after ``d`` (Saturday-to-Friday weeks)."""
    return F.next_day(F.date_sub(d, 1), "FRI")


def parse_yyyymmdd(text: Column) -> Column:
    """Strict ``yyyyMMdd`` text to date; anything else is null."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
