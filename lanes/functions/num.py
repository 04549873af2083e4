"""Numeric column helpers: half-even rounding, safe ratios and first-wins argmax."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rnd(c: Column | str, digits: int = 2) -> Column:
    """Round half to even at ``digits`` decimals, the way ``x.round(n)`` works on doubles.

    ``rint(x * 10^n) / 10^n`` keeps binary doubles as they are (1.015 -> 1.01),
    unlike ``bround`` which goes through an exact decimal first.
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def pct(num: Column, den: Column) -> Column:
    """100 * num / den as double; NULL when den is 0 or NULL."""
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (zone-less timestamps), whatever the session's time zone."""
    return (end - start).cast("interval second").cast("bigint")


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` (zone-less timestamps), exact to the second."""
    return seconds_between(start, end) / F.lit(3600.0)


def first_argmax(values: list[Column], labels: list[str]) -> tuple[Column, Column]:
    """(label, value) of the largest non-NULL value, earliest on ties; NULLs when all are NULL."""
    arr = F.array(*values)
    best = F.array_max(arr)
    pos = F.array_position(arr, best)
    label = F.when(best.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), pos.cast("int")))
    return label, best
