"""Booking-period keys and labels: weekly, ten-day, fifteen-day, monthly, financial year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_KINDS = ("weekly", "ten_day", "fifteen_day", "monthly", "financial_year")


def period_key_label(d: Column, kind: str) -> tuple[Column, Column]:
    """(period_key date, period label) of date column ``d``.

    weekly: Monday of the week, 'Wk 06 Apr 26'; ten_day: day 1/11/21, 'Oct 25 11-20';
    fifteen_day: day 1/16, 'Oct 25 16-EOM'; monthly: first day, 'Apr 2026';
    financial_year: 1 April starting the April-March year, 'FY 2025-26'.
    """
    day = F.dayofmonth(d)
    if kind == "weekly":
        key = F.date_trunc("week", d).cast("date")
        return key, F.concat(F.lit("Wk "), F.date_format(key, "dd MMM yy"))
    if kind == "ten_day":
        start = F.when(day <= 10, 1).when(day <= 20, 11).otherwise(21)
        key = F.make_date(F.year(d), F.month(d), start)
        suffix = F.when(day <= 10, " 01-10").when(day <= 20, " 11-20").otherwise(" 21-EOM")
        return key, F.concat(F.date_format(key, "MMM yy"), suffix)
    if kind == "fifteen_day":
        start = F.when(day <= 15, 1).otherwise(16)
        key = F.make_date(F.year(d), F.month(d), start)
        suffix = F.when(day <= 15, " 01-15").otherwise(" 16-EOM")
        return key, F.concat(F.date_format(key, "MMM yy"), suffix)
    if kind == "monthly":
        key = F.trunc(d, "month")
        return key, F.date_format(key, "MMM yyyy")
    if kind == "financial_year":
        first_year = F.year(d) - F.when(F.month(d) < 4, 1).otherwise(0)
        key = F.make_date(first_year, F.lit(4), F.lit(1))
        label = F.concat(F.lit("FY "), first_year.cast("string"), F.lit("-"),
                         F.lpad(((first_year + 1) % 100).cast("string"), 2, "0"))
        return key, label
    raise ValueError(f"unknown period kind {kind!r}; expected one of {PERIOD_KINDS}")


def week_ending_sunday(d: Column) -> Column:
    """The Sunday on or after date ``d``."""
    return F.next_day(F.date_sub(d, 1), "Sunday")
