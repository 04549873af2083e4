"""Journey stages: stage hours, route stage medians and the delay point of each consignment.

Stage k runs from a start milestone to an end milestone.  An open stage (start reached,
end not yet) is measured up to the snapshot.  Route medians use completed stages only
and always the whole table, before any report filter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.config import DEFAULT_RULES, Rules
from lanes.functions.num import first_argmax, hours_between, rnd, seconds_between
from lanes.operators.enrich import ntz

# (stage number, name, start milestone, end milestone), in journey order.
STAGES = [
    (1, "Booking to Collection", "booking_dt", "collection_dt"),
    (2, "Dispatch", "collection_dt", "dispatch_dt"),
    (3, "Main Hub", "dispatch_dt", "hub_dispatch_dt"),
    (4, "Transit/Via", "hub_dispatch_dt", "dest_arrival_dt"),
    (5, "Final Arrival", "dest_arrival_dt", "dest_received_dt"),
    (6, "Delivery", "dest_received_dt", "delivery_dt"),
]
STAGE_NAMES = [s[1] for s in STAGES]
NO_POINT = "Within stage norms"
# Stages before the consignment leaves the main hub.
PRE_HUB_STAGES = STAGE_NAMES[:3]


def stage_hours(k: int, asof: dt.datetime) -> Column:
    """Hours of stage k: start to end (or to the snapshot while open); NULL before it starts."""
    _, _, start, end = STAGES[k - 1]
    return F.when(F.col(start).isNotNull(),
                  hours_between(F.col(start), F.coalesce(F.col(end), ntz(asof))))


def completed_seconds(k: int) -> Column:
    """Whole seconds of stage k when both its milestones are present, else NULL."""
    _, _, start, end = STAGES[k - 1]
    return F.when(F.col(start).isNotNull() & F.col(end).isNotNull(),
                  seconds_between(F.col(start), F.col(end)))


def route_stage_medians(cons: DataFrame) -> DataFrame:
    """Per (source, destination): s{k}_med (interpolated median hours of completed stages,
    2 decimals half-even) and s{k}_completed counts.

    The median runs on whole seconds: Spark's percentile buffer keeps one counter per
    distinct value, so even a route holding a third of all rows needs memory only for
    its distinct durations, and partial aggregation runs before the shuffle.
    """
    secs = cons.select("source", "destination",
                       *[completed_seconds(k).alias(f"_s{k}") for k, *_ in STAGES])
    aggs = []
    for k, *_ in STAGES:
        aggs.append(rnd(F.median(f"_s{k}") / F.lit(3600.0), 2).alias(f"s{k}_med"))
    for k, *_ in STAGES:
        aggs.append(F.count(f"_s{k}").alias(f"s{k}_completed"))
    return secs.groupBy("source", "destination").agg(*aggs)


def route_stage_medians_by_month(cons: DataFrame) -> DataFrame:
    """Unrounded median hours of completed stages per route and booking month."""
    secs = cons.select("source", "destination", F.trunc("booking_dt", "month").alias("booking_month"),
                       *[completed_seconds(k).alias(f"_s{k}") for k, *_ in STAGES])
    return secs.groupBy("source", "destination", "booking_month").agg(
        *[(F.median(f"_s{k}") / F.lit(3600.0)).alias(f"s{k}_med") for k, *_ in STAGES],
        *[F.count(f"_s{k}").alias(f"s{k}_completed") for k, *_ in STAGES])


def route_stage_medians_approx(cons: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Like :func:`route_stage_medians` with ``percentile_approx`` (rank error <= n/accuracy),
    in hours, unrounded: constant memory per route whatever the number of distinct values."""
    hrs = cons.select("source", "destination",
                      *[(completed_seconds(k) / F.lit(3600.0)).alias(f"_h{k}") for k, *_ in STAGES])
    aggs = [F.percentile_approx(f"_h{k}", 0.5, accuracy).alias(f"s{k}_med") for k, *_ in STAGES]
    aggs += [F.count(f"_h{k}").alias(f"s{k}_completed") for k, *_ in STAGES]
    return hrs.groupBy("source", "destination").agg(*aggs)


def with_stage_hours(df: DataFrame, asof: dt.datetime) -> DataFrame:
    return df.withColumns({f"s{k}_hrs": stage_hours(k, asof) for k, *_ in STAGES})


def stage_threshold(med: Column, rules: Rules) -> Column:
    """Least excess over the median that counts as a delay at a stage."""
    return F.greatest(F.lit(float(rules.min_stage_excess_hours)),
                      med * F.lit(rules.min_stage_excess_pct / 100.0))


def with_delay_points(df: DataFrame, medians: DataFrame, asof: dt.datetime,
                      rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add s{k}_hrs, s{k}_med, delay_point and delay_point_hours.

    excess_k = hours_k - med_k counts when it reaches max(min hours, pct * med_k); the stage
    with the largest counted excess is the delay point, the earlier stage on ties.
    """
    meds = medians.select("source", "destination", *[f"s{k}_med" for k, *_ in STAGES])
    joined = with_stage_hours(df, asof).join(meds, ["source", "destination"], "left")
    excesses = []
    for k, *_ in STAGES:
        hrs, med = F.col(f"s{k}_hrs"), F.col(f"s{k}_med")
        ex = hrs - med
        excesses.append(F.when(hrs.isNotNull() & med.isNotNull() & (ex >= stage_threshold(med, rules)), ex))
    label, best = first_argmax(excesses, STAGE_NAMES)
    return joined.withColumns({
        "delay_point": F.coalesce(label, F.lit(NO_POINT)),
        "delay_point_hours": rnd(best, 1),
    })


def delay_points(cons: DataFrame, asof: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Consignments with their delay point, medians taken over the same (unfiltered) table."""
    return with_delay_points(cons, route_stage_medians(cons), asof, rules)
