"""Delay-point and reason reports, delayed consignment list, journeys and stage segments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanes.config import DEFAULT_RULES, Rules
from lanes.functions.num import count_if, hours_between, rnd
from lanes.functions.topk import most_frequent
from lanes.operators.enrich import ntz
from lanes.operators.service_reports import by_customer
from lanes.operators.stages import NO_POINT, PRE_HUB_STAGES, STAGE_NAMES, STAGES, stage_threshold
from lanes.operators.summary import summarize

POINT_ORDER = STAGE_NAMES + [NO_POINT]


def stage_delay_summary(points: DataFrame) -> DataFrame:
    """All seven delay points (six stages, then 'Within stage norms') over delayed consignments.

    One global aggregate with a conditional measure per point, turned into seven rows,
    so empty points still appear with zeros and no spine join is needed.
    """
    delayed = F.col("delayed")
    aggs = [F.count(F.lit(1)).alias("_volume"), count_if(delayed).alias("_delayed")]
    for i, name in enumerate(POINT_ORDER):
        hit = delayed & (F.col("delay_point") == F.lit(name))
        aggs += [count_if(hit).alias(f"_n{i}"),
                 F.avg(F.when(hit, F.col("delay_point_hours"))).alias(f"_h{i}"),
                 F.avg(F.when(hit, F.col("delay_days"))).alias(f"_d{i}")]
    one = points.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("delay_point"), F.lit(i + 1).alias("stage_order"),
                 F.col(f"_n{i}").alias("n"), F.col(f"_h{i}").alias("h"), F.col(f"_d{i}").alias("d"))
        for i, name in enumerate(POINT_ORDER)]))
    long = one.select("_volume", "_delayed", rows.alias("r"))
    return long.select(
        F.col("r.delay_point").alias("delay_point"),
        F.col("r.stage_order").cast("int").alias("stage_order"),
        F.col("r.n").cast("bigint").alias("delayed_lrs"),
        F.coalesce(rnd(F.col("r.h"), 1), F.lit(0.0)).alias("avg_excess_hours"),
        F.coalesce(rnd(F.col("r.d"), 2), F.lit(0.0)).alias("avg_delay_days"),
        rnd(F.lit(100.0) * F.col("r.n") / F.greatest(F.col("_delayed"), F.lit(1))).alias("pct_of_delayed"),
        rnd(F.lit(100.0) * F.col("r.n") / F.greatest(F.col("_volume"), F.lit(1))).alias("pct_of_volume"),
    )


def _nonempty(c: str):
    return F.when(F.coalesce(F.col(c), F.lit("")) != "", F.col(c))


def reasons(points: DataFrame, keys: list[str], share_within: list[str] | None) -> DataFrame:
    """Delayed consignments per keys + reason with dominant non-empty remarks.

    ``share_within`` = keys whose total is the denominator of pct_of_delayed
    (empty list: all delayed consignments).
    """
    d = points.filter(F.col("delayed")).withColumn("delay_reason", F.col("delay_reason_disp"))
    gkeys = keys + ["delay_reason"]
    counts = d.groupBy(*gkeys).agg(F.count(F.lit(1)).alias("delayed_lrs"))
    cond = most_frequent(d, gkeys, _nonempty("condition_remark"), "condition_remark")
    oper = most_frequent(d, gkeys, _nonempty("operational_remark"), "operational_remark")
    if share_within:
        total = F.sum("delayed_lrs").over(Window.partitionBy(*share_within))
    else:
        total = F.lit(d.agg(F.count(F.lit(1))).scalar())
    out = counts.join(cond, gkeys, "left").join(oper, gkeys, "left")
    return out.select(
        *gkeys, "delayed_lrs",
        rnd(F.lit(100.0) * F.col("delayed_lrs") / total).alias("pct_of_delayed"),
        F.coalesce(F.col("condition_remark"), F.lit("")).alias("condition_remark"),
        F.coalesce(F.col("operational_remark"), F.lit("")).alias("operational_remark"),
    )


def reason_summary(points: DataFrame) -> DataFrame:
    return reasons(points, [], None)


def reason_by_point(points: DataFrame) -> DataFrame:
    return reasons(points, ["delay_point"], ["delay_point"])


def prehub_reasons(points: DataFrame) -> DataFrame:
    pre = points.filter(F.col("delay_point").isin(PRE_HUB_STAGES))
    return reasons(pre, ["main_hub"], ["main_hub"])


def _delayed_consignments(points: DataFrame) -> DataFrame:
    return (points.filter(F.col("delayed"))
                  .select("lr_no", "route", "via", "business", "consignor", "consignee", "booking_dt", "status",
                          "target_days", "actual_days", "delay_days", "delay_point",
                          F.col("delay_reason_disp").alias("delay_reason"),
                          F.coalesce("condition_remark", F.lit("")).alias("condition_remark"),
                          F.coalesce("operational_remark", F.lit("")).alias("operational_remark")))


def delayed_lr_list(points: DataFrame) -> DataFrame:
    """Every delayed consignment, most delayed first."""
    return _delayed_consignments(points).orderBy(F.col("delay_days").desc(), F.col("lr_no").asc())


def customer_delays(points: DataFrame) -> DataFrame:
    """Delayed consignments of every customer, sorted by customer across files.

    Parquet's statistics then let a reader of one customer skip all other files and row groups.
    """
    delayed = _delayed_consignments(points)
    order = [F.col("customer_type"), F.col("customer"), F.col("delay_days").desc(), F.col("lr_no")]
    rows = by_customer(delayed).select("customer_type", "customer", *delayed.columns)
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


ROUTE_DRILLDOWN_INPUTS = ["route", "lr_no", "delay_point", "delay_days", "delay_reason_disp", "delivered", "on_track",
                          "delayed", "target_days", "target_service_pct", "weight_kg", "actual_days"]


def route_delay_drilldown(points: DataFrame, min_volume: int = 30) -> DataFrame:
    """Delayed consignments of busy routes, from the route furthest below target on, by delay point.

    Only routes, one row each, are ranked in one task.
    """
    routes = summarize(points, ["route"]).filter((F.col("volume") >= min_volume) & (F.col("delayed") > 0))
    rank = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("variation_pct", "route"))
    routes = routes.select(
        "route", rank.cast("int").alias("route_rank"), F.col("volume").alias("route_volume"),
        F.col("delayed").alias("route_delayed"), F.col("variation_pct").alias("route_variation_pct"))
    delayed = points.filter(F.col("delayed"))
    shares = delayed.groupBy("route", "delay_point").agg(
        F.count(F.lit(1)).alias("point_delayed"), F.avg("delay_days").alias("point_avg_delay_days"))
    listed = delayed.select("route", "delay_point", "lr_no", "delay_days", F.col("delay_reason_disp").alias("delay_reason"))
    return listed.join(shares.join(routes, "route"), ["route", "delay_point"]).select(
        "route_rank", "route", "route_volume", "route_delayed", "route_variation_pct", "delay_point", "point_delayed",
        (F.lit(100.0) * F.col("point_delayed") / F.col("route_delayed")).alias("point_share_pct"),
        "point_avg_delay_days", "lr_no", "delay_days", "delay_reason",
    ).orderBy("route_rank", F.col("point_delayed").desc(), "delay_point", F.col("delay_days").desc(), "lr_no")


# Journey milestones in order: (sequence, name, column).
JOURNEY = [
    (1, "Booking", "booking_dt"), (2, "Collection", "collection_dt"), (3, "Source Dispatch", "dispatch_dt"),
    (4, "Main Hub Receipt", "hub_receipt_dt"), (5, "Main Hub Dispatch", "hub_dispatch_dt"),
    (6, "Via Arrival", "via_arrival_dt"), (7, "Via Dispatch", "via_dispatch_dt"),
    (8, "Destination Arrival", "dest_arrival_dt"), (9, "Destination Received", "dest_received_dt"),
    (10, "Delivery", "delivery_dt"),
]
# Milestone sequence closing each stage 1..6.
STAGE_CLOSED_BY = {2: 1, 3: 2, 5: 3, 8: 4, 9: 5, 10: 6}


def lr_journey(with_medians: DataFrame) -> DataFrame:
    """One row per consignment and milestone (via rows left out when NULL on direct routes).

    Everything is computed across the columns of one consignment's row before it is
    turned into ten rows, so the journey needs no window and no shuffle.
    """
    structs = []
    for seq, name, col in JOURNEY:
        ts = F.col(col)
        earlier = [F.col(c) for s, _, c in reversed(JOURNEY) if s < seq]
        prev = F.coalesce(*earlier) if len(earlier) > 1 else (earlier[0] if earlier else F.lit(None).cast("timestamp_ntz"))
        since = rnd(hours_between(prev, ts), 1) if earlier else F.lit(None).cast("double")
        k = STAGE_CLOSED_BY.get(seq)
        if k:
            _, stage_name, start, end = STAGES[k - 1]
            med = F.col(f"s{k}_med")
            excess = F.when(ts.isNotNull() & med.isNotNull(),
                            rnd(hours_between(F.col(start), F.col(end)) - med, 1))
            stage, median = F.lit(stage_name), med
        else:
            stage, median, excess = F.lit(""), F.lit(None).cast("double"), F.lit(None).cast("double")
        keep = F.lit(True) if seq not in (6, 7) else ~(ts.isNull() & (F.col("via") == "Direct"))
        structs.append(F.struct(
            F.lit(seq).alias("seq"), F.lit(name).alias("milestone"), ts.alias("ts"),
            ts.isNotNull().alias("reached"), F.when(ts.isNotNull(), since).alias("hours_since_previous"),
            stage.alias("stage"), median.cast("double").alias("route_median_hrs"),
            excess.cast("double").alias("excess_hrs"), keep.alias("keep")))
    rows = with_medians.select("lr_no", F.explode(F.array(*structs)).alias("m"))
    return rows.filter(F.col("m.keep")).select(
        "lr_no", F.col("m.seq").cast("int").alias("seq"), "m.milestone", "m.ts", "m.reached",
        "m.hours_since_previous", "m.stage", "m.route_median_hrs", "m.excess_hrs")


def stage_segments(with_medians: DataFrame, asof: dt.datetime, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per consignment and started stage: start, end (snapshot while open), hours and label."""
    structs = []
    for k, name, start, end in STAGES:
        seg_end = F.coalesce(F.col(end), ntz(asof))
        hrs = hours_between(F.col(start), seg_end)
        med = F.col(f"s{k}_med")
        late = med.isNotNull() & ((hrs - med) >= stage_threshold(med, rules))
        structs.append(F.struct(
            F.lit(k).alias("stage_no"), F.lit(name).alias("stage"), F.col(start).alias("seg_start"),
            seg_end.alias("seg_end"), rnd(hrs, 2).alias("hours"),
            F.when(F.coalesce(late, F.lit(False)), F.lit("Delayed")).otherwise(F.lit("Normal")).alias("label")))
    rows = with_medians.select("lr_no", F.explode(F.array(*structs)).alias("s"))
    return rows.filter(F.col("s.seg_start").isNotNull()).select(
        "lr_no", F.col("s.stage_no").cast("int").alias("stage_no"), "s.stage", "s.seg_start", "s.seg_end",
        "s.hours", "s.label")
