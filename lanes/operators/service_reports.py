"""Service reports built on the service summary: places, routes, rankings, targets what-if,
pivots, via frequency, destination delivery, filters, lookups and customer views."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.functions.num import count_if, hours_between, pct, rnd
from lanes.functions.topk import dense_rank_values, most_frequent
from lanes.operators.enrich import actual_days_col, prepare, route_col
from lanes.operators.summary import SUMMARY_COLUMNS, explode_dimensions, summarize, summarize_dimensions


def place_dimensions() -> dict:
    return {"Source": F.col("source"), "Destination": F.col("destination"), "Via": F.col("via")}


def service_by_place(prepared: DataFrame) -> DataFrame:
    """Summary by source, by destination and by via, in one scan."""
    return summarize_dimensions(prepared, place_dimensions())


def service_by_route(prepared: DataFrame) -> DataFrame:
    return summarize(prepared, ["route", "source", "destination", "via"])


def furthest_from_target(prepared: DataFrame, min_volume: int, top: int = 10) -> DataFrame:
    """Per side, the ``top`` routes of enough volume with the lowest and the highest variation."""
    routes = summarize(prepared, ["route"]).filter(F.col("volume") >= min_volume)
    sides = []
    for side, order in (("Below", F.col("variation_pct").asc()), ("Above", F.col("variation_pct").desc())):
        # The limit leaves at most ``top`` rows to number in one task.
        most = routes.orderBy(order, "route").limit(top).withColumn("side", F.lit(side))
        sides.append(most.withColumn("rank", F.row_number().over(Window.partitionBy("side").orderBy(order, "route")).cast("int")))
    return sides[0].unionByName(sides[1]).select("side", "rank", "route", "volume", "target_pct", "actual_pct", "variation_pct", "delay_pct")


def status_counts(cons: DataFrame) -> DataFrame:
    return cons.groupBy("status").agg(F.count(F.lit(1)).alias("consignments"))


def sensitivity(cons: DataFrame, asof: dt.datetime, days: list[int], group: Column | None = None) -> DataFrame:
    """Service % under fixed targets of each of ``days``, per group (or 'All').

    Consignments are first reduced to counts per (group, actual_days); only those
    few rows meet the list of targets, never the consignments themselves.
    """
    g = group if group is not None else F.lit("All")
    counts = (cons.select(g.alias("group_name"), actual_days_col(asof).alias("actual_days"))
                  .filter(F.col("group_name").isNotNull())
                  .groupBy("group_name", "actual_days").agg(F.count(F.lit(1)).alias("n")))
    if group is None:  # a network without consignments still has its row per target
        none = cons.sparkSession.range(1).select(F.lit("All").alias("group_name"), F.lit(0).alias("actual_days"), F.lit(0).cast("bigint").alias("n"))
        counts = counts.unionByName(none)
    per_target = counts.withColumn("target_days", F.explode(F.array(*[F.lit(int(d)) for d in days])))
    agg = per_target.groupBy("group_name", "target_days").agg(
        F.sum("n").alias("volume"),
        F.sum(F.when(F.col("actual_days") > F.col("target_days"), F.col("n")).otherwise(0)).alias("delayed"),
    )
    den = F.greatest(F.col("volume"), F.lit(1)).cast("double")
    return agg.select(
        "group_name", "target_days", F.col("volume").cast("bigint").alias("volume"),
        F.col("delayed").cast("bigint").alias("delayed"),
        rnd(F.lit(100.0) * (F.lit(1.0) - F.col("delayed") / den)).alias("service_pct"),
        rnd(F.lit(100.0) * F.col("delayed") / den).alias("delay_pct"),
    )


def service_by_target_days_pivot(cons: DataFrame, asof: dt.datetime, days: list[int]) -> DataFrame:
    """Per destination: volume and service % under each fixed N-day target, one column per N."""
    actual = actual_days_col(asof)
    late = [count_if(actual > F.lit(d)).alias(f"_late{d}") for d in days]
    agg = cons.groupBy("destination").agg(F.count(F.lit(1)).alias("volume"), *late)
    vol = F.col("volume").cast("double")
    return agg.select("destination", "volume",
                      *[rnd(F.lit(100.0) * (F.lit(1.0) - F.col(f"_late{d}") / vol)).alias(f"svc_{d}_day_pct")
                        for d in days])


def _column_name(value: str) -> str:
    return re.sub(r"\s", "_", value.lower())


def variation_matrix(prepared: DataFrame) -> DataFrame:
    """Source x destination matrix of the route's rounded variation %.

    The pivot's column list is the set of destinations (one output column each).
    """
    by_route = summarize(prepared, ["source", "destination"]).select("source", "destination", "variation_pct")
    dests = [r[0] for r in prepared.select("destination").distinct().orderBy("destination").collect()]
    names = {d: _column_name(d) for d in dests}
    wide = (by_route.withColumn("_col", F.col("destination"))
                    .groupBy("source").pivot("_col", dests).agg(F.first("variation_pct")))
    return wide.select("source", *[F.col(f"`{d}`").alias(names[d]) for d in dests])


def month_pivot(prepared: DataFrame, measure: str = "actual_pct") -> DataFrame:
    """Source x booking-month matrix of one summary measure, months chronological ('yyyy_MM')."""
    with_month = prepared.withColumn("_month", F.date_format("booking_date", "yyyy_MM"))
    by_month = summarize(with_month, ["source", "_month"]).select("source", "_month", measure)
    months = [r[0] for r in with_month.select("_month").distinct().orderBy("_month").collect()]
    return by_month.groupBy("source").pivot("_month", months).agg(F.first(measure))


def delay_ranking(prepared: DataFrame) -> DataFrame:
    """Sources and destinations ranked by delay % and by delayed count (dense, descending)."""
    dims = {"Source": F.col("source"), "Destination": F.col("destination")}
    s = summarize_dimensions(prepared, dims).select("dimension", "value", "volume", "delayed", "delay_pct")
    s = dense_rank_values(s, "delay_pct", "rank_by_delay_pct", ascending=False, partition=["dimension"])
    s = dense_rank_values(s, "delayed", "rank_by_delayed", ascending=False, partition=["dimension"])
    return s.select("dimension", "value", "volume", "delayed", "delay_pct",
                    F.col("rank_by_delay_pct").cast("int"), F.col("rank_by_delayed").cast("int"))


def target_group_performance(prepared: DataFrame) -> DataFrame:
    return summarize(prepared.withColumn("target_group", F.col("target_days").cast("int")),
                     ["target_group", "source", "business"])


def worst_places_with_point(points: DataFrame, min_volume: int = 20, top: int = 10) -> DataFrame:
    """Ten worst destinations, sources and vias by delay %, with their most common delay point."""
    dims = {"Destination": F.col("destination"), "Source": F.col("source"), "Via": F.col("via")}
    exploded = explode_dimensions(points, dims)
    s = summarize(exploded, ["dimension", "value"]).filter(F.col("volume") >= min_volume)
    w = Window.partitionBy("dimension").orderBy(F.col("delay_pct").desc(), F.col("value").asc())
    worst = s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= top)
    major = most_frequent(exploded.filter(F.col("delayed")), ["dimension", "value"],
                          F.col("delay_point"), "major_delay_point")
    return (worst.join(major, ["dimension", "value"], "left")
                 .select("dimension", "value", "volume", "delayed", "delay_pct", "major_delay_point"))


def via_frequency(prepared: DataFrame) -> DataFrame:
    """Per via: summary plus distinct booking days and consignments per active day."""
    s = summarize(prepared, ["via"], [F.count_distinct("booking_date").alias("active_days")])
    return s.withColumn("lrs_per_day", rnd(F.col("volume") / F.col("active_days").cast("double"), 1))


def destination_delivery(prepared: DataFrame) -> DataFrame:
    """Per destination over delivered consignments: delivery days, consignees, on-time share."""
    d = prepared.filter(F.col("delivered"))
    agg = d.groupBy("destination").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.count_distinct(F.to_date("delivery_dt")).alias("delivery_days"),
        F.count_distinct("consignee").alias("consignees"),
        count_if(F.col("on_track")).alias("on_time"),
        F.avg(hours_between(F.col("dest_received_dt"), F.col("delivery_dt"))).alias("_stage_hrs"),
    )
    return agg.select(
        "destination", "delivered", "delivery_days", "consignees", "on_time",
        rnd(F.col("delivered") / F.col("delivery_days").cast("double"), 1).alias("per_day"),
        rnd(F.lit(100.0) * F.col("on_time") / F.col("delivered").cast("double")).alias("on_time_pct"),
        rnd(F.col("_stage_hrs")).alias("avg_delivery_stage_hrs"),
    )


def split_tokens(query: str) -> list[str]:
    """Consignment-number tokens of a free-text query: split on commas and white space."""
    return [t for t in re.split(r"[,\s]+", query.strip()) if t]


def apply_filters(prepared: DataFrame, date_range: tuple[dt.date, dt.date] | None = None,
                  dims: dict[str, list] | None = None, target_days: list[int] | None = None,
                  lr_query: str | None = None) -> DataFrame:
    """Dashboard filters, all of which must hold; an empty list means no filter.

    date_range is inclusive on the booking date; lr_query tokens match literally,
    ignoring case, anywhere in the consignment number (any token suffices).
    """
    out = prepared
    if date_range is not None:
        out = out.filter(F.col("booking_date").between(F.lit(date_range[0].isoformat()).cast("date"),
                                                       F.lit(date_range[1].isoformat()).cast("date")))
    for col, values in (dims or {}).items():
        if values:
            out = out.filter(F.col(col).isin(list(values)))
    if target_days:
        out = out.filter(F.col("target_days").isin([int(x) for x in target_days]))
    tokens = split_tokens(lr_query or "")
    if tokens:
        cond = None
        for t in tokens:
            c = F.lower(F.col("lr_no")).contains(F.lit(t.lower()))
            cond = c if cond is None else (cond | c)
        out = out.filter(cond)
    return out


def lr_lookup(cons: DataFrame, query: str, suggestions: int = 10) -> DataFrame:
    """Exact consignment match, else the first ``suggestions`` numbers containing the query."""
    q = query.strip().upper()
    exact = cons.filter(F.col("lr_no") == F.lit(q)).select(F.lit(0).alias("_tier"), F.lit("exact").alias("match_type"), "lr_no")
    near = (cons.filter(F.upper("lr_no").contains(F.lit(q))).select("lr_no")
                .orderBy("lr_no").limit(suggestions)
                .select(F.lit(1).alias("_tier"), F.lit("suggestion").alias("match_type"), "lr_no"))
    both = exact.unionByName(near)
    return (both.withColumn("_best", F.min("_tier").over(Window.partitionBy(F.lit(1))))
                .filter(F.col("_tier") == F.col("_best")).select("match_type", "lr_no"))


def customer_dimensions() -> dict[str, Column]:
    return {
        "Source": F.col("source"), "Destination": F.col("destination"), "Route": route_col(),
        "Via": F.col("via"), "Business": F.col("business"),
        "Month": F.date_format("booking_date", "yyyy-MM"),
    }


def customer_drilldown(prepared: DataFrame, consignor: str) -> DataFrame:
    """One consignor's summary by source, destination, route, via, business and booking month."""
    mine = prepared.filter(F.col("consignor") == F.lit(consignor))
    return summarize_dimensions(mine, customer_dimensions())


def by_customer(rows: DataFrame) -> DataFrame:
    """Each row once for its consignor and once for its consignee: adds customer_type and customer."""
    customers = F.explode(F.array(*[F.struct(F.lit(c.capitalize()).alias("customer_type"), F.col(c).alias("customer"))
                                    for c in ("consignor", "consignee")]))
    return rows.withColumn("_who", customers).select("*", "_who.*").drop("_who")


def customer_profiles(prepared: DataFrame) -> DataFrame:
    """Summary of every consignor and consignee, overall and by each customer dimension, in one scan."""
    dims = {"Overall": F.lit("Overall"), **customer_dimensions()}
    return summarize(explode_dimensions(by_customer(prepared), dims), ["customer_type", "customer", "dimension", "value"])


def target_proposal(prepared: DataFrame, min_volume: int = 30) -> DataFrame:
    """Per busy route, the fewest target days at which enough of its consignments would be on time.

    Consignments are first counted per route and actual days, so the running shares go over a route's
    distinct days and not over its consignments.
    """
    keys = ["source", "destination", "target_days", "target_service_pct"]
    days = F.when(F.col("actual_days").isNotNull(), F.greatest(F.lit(1), F.col("actual_days")))
    counted = prepared.groupBy(*keys, days.alias("days")).agg(
        F.count(F.lit(1)).alias("n"), count_if(F.col("actual_days") <= F.col("target_days")).alias("on_time"))
    route = Window.partitionBy("source", "destination")
    upto = route.orderBy(F.col("days").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    share = F.lit(100.0) * F.sum("n").over(upto) / F.sum("n").over(route)
    target = F.col("target_service_pct")
    reached = (F.col("share") >= target) & F.col("days").isNotNull()
    routes = counted.withColumn("share", share).groupBy(*keys).agg(
        F.sum("n").alias("volume"), (F.lit(100.0) * F.sum("on_time") / F.sum("n")).alias("actual_pct"),
        F.min(F.when(reached, F.col("days"))).alias("_days"), F.min(F.when(reached, F.col("share"))).alias("_pct"),
        F.coalesce(F.max(F.when(F.col("days") == 1, F.col("share"))), F.lit(0.0)).alias("_first_day"))
    return routes.filter(F.col("volume") >= min_volume).select(
        "source", "destination", "volume", "target_days", "target_service_pct", "actual_pct",
        F.when(target <= 0, F.lit(1)).otherwise(F.col("_days")).cast("int").alias("proposed_days"),
        F.when(target <= 0, F.col("_first_day")).otherwise(F.col("_pct")).alias("proposed_pct"))


def customer_ranking(prepared: DataFrame, min_volume: int = 30) -> DataFrame:
    """Consignors with at least ``min_volume`` consignments, dense-ranked worst variation first."""
    s = summarize(prepared, ["consignor"]).filter(F.col("volume") >= min_volume)
    ranked = dense_rank_values(s, "variation_pct", "rank", ascending=True)
    return ranked.select("consignor", *SUMMARY_COLUMNS, F.col("rank").cast("int"))


def service_change(older: DataFrame, older_asof: dt.datetime, newer: DataFrame, newer_asof: dt.datetime, targets: DataFrame) -> DataFrame:
    """Service per route of two states of the consignments, each judged at its own time, and how many are newly delayed.

    Both states are narrowed to one row per consignment before they meet. Routes are those of the newer state.
    """
    judged = lambda cons, asof: prepare(cons, targets, asof).select(
        "lr_no", "source", "destination", (F.col("delayed") & F.col("booking_dt").isNotNull()).alias("delayed"))
    before = judged(older, older_asof).select("lr_no", F.lit(1).alias("known"), F.col("delayed").alias("was_delayed"))
    both = judged(newer, newer_asof).join(before, "lr_no", "left")
    was = F.coalesce("was_delayed", F.lit(False))
    sums = both.groupBy("source", "destination").agg(
        F.count("known").alias("volume_before"), F.count(F.lit(1)).alias("volume_now"), F.count_if(was).alias("delayed_before"),
        F.count_if("delayed").alias("delayed_now"), F.count_if(F.col("delayed") & ~was).alias("newly_delayed"))
    return sums.select("*", *[pct(F.col(f"volume_{t}") - F.col(f"delayed_{t}"), F.col(f"volume_{t}")).alias(f"actual_pct_{t}") for t in ("before", "now")])
