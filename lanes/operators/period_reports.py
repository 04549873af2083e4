"""Period reports (weekly, ten-day, fifteen-day, monthly, financial year) and period comparisons."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import rnd
from lanes.functions.periods import period_key_label
from lanes.operators.enrich import ntz
from lanes.operators.summary import summarize

COMPARED = ["volume", "actual_pct", "target_pct", "variation_pct", "delay_pct"]


def period_summary(prepared: DataFrame, kind: str) -> DataFrame:
    """Service summary per booking period of ``kind``, ordered by period start."""
    key, label = period_key_label(F.col("booking_date"), kind)
    keyed = prepared.withColumns({"period_key": key, "period": label})
    return summarize(keyed, ["period_key", "period"]).orderBy("period_key")


def compare_slices(prepared: DataFrame, current: tuple[Column, Column], previous: tuple[Column, Column],
                   by: list[str] | None = None, scope: str = "Overall") -> DataFrame:
    """Compare two booking-time slices [start, end) in one scan.

    Each consignment is tagged with every slice it falls in (it may fall in both),
    summarised per (slice, keys) and folded into _current / _previous columns;
    a side absent for a key stays NULL and counts as 0 in the _change columns.
    """
    keys = list(by) if by else ["scope"]
    src = prepared if by else prepared.withColumn("scope", F.lit(scope))
    t = F.col("booking_dt")
    tags = F.filter(F.array(F.when((t >= current[0]) & (t < current[1]), F.lit("current")),
                            F.when((t >= previous[0]) & (t < previous[1]), F.lit("previous"))),
                    lambda x: x.isNotNull())
    within = ((t >= current[0]) & (t < current[1])) | ((t >= previous[0]) & (t < previous[1]))
    tagged = src.filter(within).withColumn("slice", F.explode(tags))
    s = summarize(tagged, ["slice"] + keys)
    folded = s.groupBy(*keys).agg(*[
        F.first(F.when(F.col("slice") == side, F.col(m)), ignorenulls=True).alias(f"{m}_{side}")
        for side in ("current", "previous") for m in COMPARED
    ])
    ordered = []
    for m in COMPARED:
        ordered += [f"{m}_current", f"{m}_previous"]
    changes = [rnd(F.coalesce(F.col(f"{m}_current").cast("double"), F.lit(0.0))
                   - F.coalesce(F.col(f"{m}_previous").cast("double"), F.lit(0.0))).alias(f"{m}_change")
               for m in COMPARED]
    return folded.select(*keys, *ordered, *changes)


def day_range(start: dt.date, end_inclusive: dt.date) -> tuple[Column, Column]:
    """[start 00:00, day after end 00:00) as zone-less timestamps."""
    return (ntz(dt.datetime.combine(start, dt.time())),
            ntz(dt.datetime.combine(end_inclusive + dt.timedelta(days=1), dt.time())))


def month_over_month(asof: dt.datetime) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
    """Calendar month of the snapshot and the month before it, as inclusive date ranges."""
    first = asof.date().replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    prev_first = (first - dt.timedelta(days=1)).replace(day=1)
    return (first, nxt - dt.timedelta(days=1)), (prev_first, first - dt.timedelta(days=1))


def last_n_days(asof: dt.datetime, n: int = 30) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]]:
    """The n days ending on the snapshot date and the n days before them."""
    end = asof.date()
    start = end - dt.timedelta(days=n - 1)
    return (start, end), (start - dt.timedelta(days=n), start - dt.timedelta(days=1))
