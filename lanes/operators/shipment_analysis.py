"""Delay analytics over cleaned shipments: KPIs, causes, segments, drivers, route /
warehouse / carrier performance, condition rates, trends, distributions and impact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.functions.num import count_if, rnd
from lanes.functions.periods import week_ending_sunday
from lanes.functions.topk import most_frequent
from lanes.operators.summary import explode_dimensions



def is_delayed() -> Column:
    return F.col("delay_flag") == 1
SEGMENT_COLUMNS = ["carrier", "origin_warehouse", "shipping_mode", "weather_condition", "traffic_level"]
# Driver candidates in tie-break order: (column, label).
DRIVER_CANDIDATES = [
    ("warehouse_capacity_utilization", "Warehouse capacity utilization"),
    ("number_of_handoffs", "Number of handoffs"),
    ("distance_km", "Distance"),
    ("pickup_delay_hours", "Pickup delay"),
]
TRAFFIC_LEVELS = ["Low", "Medium", "High", "Severe"]
ADDRESS_LEVELS = ["Good", "Average", "Poor"]
CORRELATED = ["package_weight", "distance_km", "warehouse_capacity_utilization", "number_of_handoffs",
              "transit_time_hours", "delay_hours"]
BOX_MEASURES = ["warehouse_capacity_utilization", "number_of_handoffs"]
COST_PER_DELAYED = 300.0
SLA_HOURS = 24.0


def _rate() -> Column:
    return F.lit(100.0) * F.avg(F.col("delay_flag"))


def network_rate(ships: DataFrame) -> Column:
    """100 x mean delay flag over all shipments, as a scalar subquery."""
    return ships.agg(_rate()).scalar()


def _kpi_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total"), F.sum("delay_flag").alias("_delayed"),
        F.avg(F.when(is_delayed(), F.col("delay_hours"))).alias("_avg_h"),
        F.median(F.when(is_delayed(), F.col("delay_hours"))).alias("_med_h"),
        F.avg("actual_delivery_days").alias("_days"), F.sum("delay_hours").alias("_sum_h")]


def _kpi_columns() -> list[Column]:
    """KPIs from the totals; zeros where there are no shipments."""
    zero = F.lit(0.0)
    total = F.coalesce(F.col("total"), F.lit(0))
    delayed = F.coalesce(F.col("_delayed"), F.lit(0)).cast("bigint")
    share = F.when(total > 0, delayed / total.cast("double"))
    return [
        total.cast("bigint").alias("total"), delayed.alias("delayed"),
        F.coalesce(rnd(F.when(total > 0, F.lit(100.0) * delayed / total.cast("double"))), zero).alias("delay_rate"),
        F.coalesce(rnd(F.col("_avg_h")), zero).alias("avg_delay_hours"),
        F.coalesce(rnd(F.col("_med_h")), zero).alias("median_delay_hours"),
        F.coalesce(rnd(F.lit(100.0) * (F.lit(1.0) - share)), zero).alias("on_time_pct"),
        F.coalesce(rnd(F.col("_days")), zero).alias("avg_delivery_days"),
        F.coalesce(F.rint(F.col("_sum_h")), zero).alias("total_delay_hours")]


def kpis(ships: DataFrame) -> DataFrame:
    """One row of delay KPIs (zeros for an empty input)."""
    return ships.agg(*_kpi_totals()).select(*_kpi_columns())


FILTER_COLUMNS = ["origin_city", "destination_city", "origin_region", "carrier", "shipping_mode", "service_type",
                  "origin_warehouse", "delay_category", "customer_priority", "weather_condition"]


def filtered_report(ships: DataFrame, first: dt.date, last: dt.date, chosen: dict[str, list[str]]) -> DataFrame:
    """Delay KPIs of shipments ordered from ``first`` to ``last`` that pass all filters, overall and per value
    of each filter column.  ``chosen`` lists the accepted values of a column; an empty list accepts all."""
    kept = ships.filter(F.to_date("order_date").between(F.lit(first), F.lit(last)))
    for column, values in chosen.items():
        if values:
            kept = kept.filter(F.col(column).isin(values))
    overall = ships.sparkSession.createDataFrame([("Overall", "Overall")], "dimension string, value string")
    found = explode_dimensions(kept, {"Overall": F.lit("Overall"), **{c: F.col(c) for c in FILTER_COLUMNS}})
    found = found.groupBy("dimension", "value").agg(*_kpi_totals())
    return overall.join(found, ["dimension", "value"], "full").select("dimension", "value", *_kpi_columns())


def delay_by_cause(ships: DataFrame) -> DataFrame:
    """Delayed shipments and delay hours per category with their shares."""
    agg = ships.filter(is_delayed()).groupBy("delay_category").agg(
        F.count(F.lit(1)).alias("shipments"), F.sum("delay_hours").alias("_h"))
    every = Window.partitionBy(F.lit(1))
    hours = rnd(F.col("_h"), 1)
    return agg.select(
        "delay_category", "shipments",
        rnd(F.lit(100.0) * F.col("shipments") / F.sum("shipments").over(every)).alias("share_of_delayed_pct"),
        hours.alias("total_delay_hours"),
        rnd(F.lit(100.0) * hours / F.sum(hours).over(every)).alias("share_of_hours_pct"),
    ).orderBy(F.col("shipments").desc(), "delay_category")


def _segments(ships: DataFrame, columns: list[str]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("segment_column"), F.col(c).cast("string").alias("segment_value"))
                    for c in columns])
    return (ships.select("delay_flag", "delay_category", F.explode(arr).alias("s"))
                 .select("s.*", "delay_flag", "delay_category").filter(F.col("segment_value").isNotNull()))


def segment_decomposition(ships: DataFrame) -> DataFrame:
    """Delay rate of every value of the segment columns against the network rate."""
    seg = _segments(ships, SEGMENT_COLUMNS)
    agg = seg.groupBy("segment_column", "segment_value").agg(F.count(F.lit(1)).alias("n"), _rate().alias("_r"))
    causes = most_frequent(seg.filter(is_delayed()), ["segment_column", "segment_value"], F.col("delay_category"), "top_cause")
    net = network_rate(ships)
    return agg.join(causes, ["segment_column", "segment_value"], "left").select(
        "segment_column", "segment_value", "n", rnd(F.col("_r")).alias("segment_rate"), rnd(net).alias("network_rate"),
        rnd(F.col("_r") - net).alias("delta_pct_points"),
        rnd(F.when(net != 0, F.col("_r") / net)).alias("relative_ratio"), "top_cause")


def strongest_driver(ships: DataFrame, min_rows: int = 30) -> DataFrame:
    """Per carrier, the candidate with the largest standardised gap between delayed and on-time means."""
    aggs = [F.count(F.lit(1)).alias("_n"), F.min("delay_flag").alias("_fmin"), F.max("delay_flag").alias("_fmax")]
    for i, (c, _) in enumerate(DRIVER_CANDIDATES):
        aggs += [F.avg(F.when(is_delayed(), F.col(c))).alias(f"_m1_{i}"),
                 F.avg(F.when(F.col("delay_flag") == 0, F.col(c))).alias(f"_m0_{i}"),
                 F.stddev_samp(c).alias(f"_sd_{i}")]
    agg = ships.filter(F.col("carrier").isNotNull()).groupBy("carrier").agg(*aggs)
    gaps = [F.abs(F.col(f"_m1_{i}") - F.col(f"_m0_{i}")) / (F.col(f"_sd_{i}") + F.lit(1e-9))
            for i in range(len(DRIVER_CANDIDATES))]
    positive = F.array(*[F.when(g > 0, g) for g in gaps])
    best = F.array_max(positive)
    label = F.element_at(F.array(*[F.lit(lbl) for _, lbl in DRIVER_CANDIDATES]),
                         F.array_position(positive, best).cast("int"))
    enough = (F.col("_n") >= min_rows) & (F.col("_fmin") != F.col("_fmax"))
    return agg.select(
        "carrier",
        F.when(~enough, F.lit("Insufficient data"))
         .when(best.isNull(), F.lit("No dominant driver detected")).otherwise(label).alias("driver"),
        F.when(enough, best).alias("gap"),
    )


def route_performance(ships: DataFrame) -> DataFrame:
    agg = ships.groupBy("origin_city", "destination_city").agg(
        F.count(F.lit(1)).alias("shipments"), _rate().alias("_r"), F.avg("delay_hours").alias("_h"),
        F.avg("transit_time_hours").alias("_t"))
    rate = rnd(F.col("_r"))
    return agg.select(
        "origin_city", "destination_city",
        F.concat(F.col("origin_city"), F.lit(" -> "), F.col("destination_city")).alias("route"),
        "shipments", rate.alias("delay_rate_pct"), rnd(F.col("_h")).alias("avg_delay_hours"),
        rnd(F.col("_t")).alias("avg_transit_hours"), rnd(F.lit(100.0) - rate).alias("on_time_pct"))


def warehouse_performance(ships: DataFrame) -> DataFrame:
    agg = ships.groupBy(F.col("origin_warehouse").alias("warehouse")).agg(
        F.count(F.lit(1)).alias("shipments_processed"), F.avg("warehouse_processing_time_hours").alias("_p"),
        F.avg("warehouse_capacity_utilization").alias("_u"), _rate().alias("_r"), F.avg("delay_hours").alias("_h"))
    return agg.select("warehouse", "shipments_processed", rnd(F.col("_p")).alias("avg_processing_hours"),
                      rnd(F.col("_u")).alias("avg_capacity_utilization_pct"), rnd(F.col("_r")).alias("delay_rate_pct"),
                      rnd(F.col("_h")).alias("avg_delay_hours"))


def carrier_performance(ships: DataFrame, min_shipments: int = 200) -> DataFrame:
    agg = ships.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("shipments"), _rate().alias("_r"), F.avg("delay_hours").alias("_h"),
        F.avg("transit_time_hours").alias("_t"))
    rate = rnd(F.col("_r"))
    return agg.select("carrier", "shipments", rate.alias("delay_rate_pct"), rnd(F.lit(100.0) - rate).alias("on_time_pct"),
                      rnd(F.col("_h")).alias("avg_delay_hours"), rnd(F.col("_t")).alias("avg_transit_hours"),
                      (F.col("shipments") >= min_shipments).alias("sufficient_sample"))


def delay_rate_by_condition(ships: DataFrame) -> DataFrame:
    """Delay rate per traffic level and address quality (fixed orders, empty levels kept)
    and per weather value present (ordered by rate, then value)."""
    fixed = [("traffic_level", TRAFFIC_LEVELS), ("address_quality", ADDRESS_LEVELS)]
    aggs = []
    for c, levels in fixed:
        for i, lvl in enumerate(levels):
            hit = F.col(c) == lvl
            aggs += [count_if(hit).alias(f"_{c}_{i}_n"), F.avg(F.when(hit, F.col("delay_flag"))).alias(f"_{c}_{i}_r")]
    one = ships.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("condition"), F.lit(lvl).alias("level"), F.lit(i + 1).alias("level_order"),
                 F.col(f"_{c}_{i}_n").alias("shipments"),
                 rnd(F.lit(100.0) * F.col(f"_{c}_{i}_r")).alias("delay_rate_pct"))
        for c, levels in fixed for i, lvl in enumerate(levels)]))
    fixed_rows = one.select(rows.alias("r")).select("r.*")
    weather = ships.filter(F.col("weather_condition").isNotNull()).groupBy(F.col("weather_condition").alias("level")).agg(
        F.count(F.lit(1)).alias("shipments"), _rate().alias("_r"))
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("_r").desc(), F.col("level"))
    weather_rows = weather.select(F.lit("weather_condition").alias("condition"), "level",
                                  F.row_number().over(w).alias("level_order"), "shipments",
                                  rnd(F.col("_r")).alias("delay_rate_pct"))
    return fixed_rows.unionByName(weather_rows).select(
        "condition", "level", F.col("level_order").cast("int"), F.col("shipments").cast("bigint"), "delay_rate_pct")


def correlation_matrix(ships: DataFrame) -> DataFrame:
    """Pearson correlation of each ordered pair of the measures (pairwise complete rows); NULL for a constant one."""
    aggs = []
    for i, a in enumerate(CORRELATED):
        for b in CORRELATED[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull()
            spread = F.sqrt(F.var_pop(F.when(both, x)) * F.var_pop(F.when(both, y)))
            aggs.append((F.covar_pop(x, y) / F.nullif(spread, F.lit(0.0))).alias(f"{a}__{b}"))
    one = ships.agg(*aggs)
    pairs = []
    for i, a in enumerate(CORRELATED):
        for j, b in enumerate(CORRELATED):
            key = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  rnd(F.col(key)).alias("corr")))
    return one.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def weekly_trend(ships: DataFrame) -> DataFrame:
    """Shipments and delay rate per Sunday-ending week, every week from first to last listed."""
    weekly = ships.filter(F.col("order_date").isNotNull()).withColumn(
        "week_ending", week_ending_sunday(F.to_date("order_date")))
    agg = weekly.groupBy("week_ending").agg(F.count(F.lit(1)).alias("shipments"), _rate().alias("_r"))
    span = agg.agg(F.min("week_ending").alias("lo"), F.max("week_ending").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_ending"))
    return (spine.join(agg, "week_ending", "left")
                 .select("week_ending", F.coalesce(F.col("shipments"), F.lit(0)).cast("bigint").alias("shipments"),
                         rnd(F.col("_r")).alias("delay_rate_pct"))
                 .orderBy("week_ending"))


def delay_histogram(ships: DataFrame, bins: int = 40) -> DataFrame:
    """Outcome counts plus an equal-width histogram of delayed shipments' delay hours."""
    outcome = ships.agg(count_if(F.col("delay_flag") != 1).alias("on_time"), count_if(is_delayed()).alias("late"))
    outcome_rows = outcome.select(F.explode(F.array(
        F.struct(F.lit(0).alias("bin"), F.lit("On Time").alias("label"), F.col("on_time").alias("shipments")),
        F.struct(F.lit(1).alias("bin"), F.lit("Delayed").alias("label"), F.col("late").alias("shipments")),
    )).alias("r")).select(F.lit("outcome").alias("kind"), "r.bin", "r.label", F.lit(None).cast("double").alias("lower"),
                          F.lit(None).cast("double").alias("upper"), "r.shipments")
    hrs = ships.filter(is_delayed() & F.col("delay_hours").isNotNull()).select("delay_hours")
    span = hrs.agg(F.min("delay_hours").alias("lo"), F.max("delay_hours").alias("hi"))
    lo, hi = span.select("lo").scalar(), span.select("hi").scalar()
    step = (hi - lo) / F.lit(float(bins))
    binned = hrs.select(
        F.when(hi == lo, F.lit(1))
         .otherwise(F.least(F.lit(bins), F.floor((F.col("delay_hours") - lo) / step).cast("int") + 1))
         .alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("shipments"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    edges = span.filter(F.col("lo").isNotNull()).select(
        "lo", width.alias("w"), F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    upper = F.col("lo") + F.col("bin") * F.col("w")
    hist = edges.join(counts, "bin", "left").select(
        F.lit("hours").alias("kind"), "bin",
        F.format_string("%.1f-%.1f", lower, upper).alias("label"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce(F.col("shipments"), F.lit(0)).alias("shipments"))
    return outcome_rows.unionByName(hist).select("kind", F.col("bin").cast("int"), "label", "lower", "upper",
                                                 F.col("shipments").cast("bigint"))


def box_stats(ships: DataFrame) -> DataFrame:
    """Five-number summaries of utilisation and handoffs, for delayed and on-time shipments."""
    arr = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("x")) for m in BOX_MEASURES])
    long = ships.select("delay_flag", F.explode(arr).alias("m")).select("m.measure", "delay_flag", "m.x")
    agg = long.filter(F.col("x").isNotNull()).groupBy("measure", "delay_flag").agg(
        F.count(F.lit(1)).alias("n"), F.min("x").alias("min"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("_q"), F.max("x").alias("max"))
    return agg.select("measure", F.col("delay_flag").cast("int"), "n", "min", F.col("_q")[0].alias("q1"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "max")


def business_impact(ships: DataFrame) -> DataFrame:
    agg = ships.agg(
        F.coalesce(F.sum("delay_flag"), F.lit(0)).cast("bigint").alias("delayed"),
        count_if(is_delayed() & (F.col("delay_hours") > SLA_HOURS)).alias("sla_breaches"),
        F.count_distinct(F.when(is_delayed(), F.col("customer_id"))).alias("customers_affected"),
        F.sum("delay_hours").alias("_h"))
    return agg.select("delayed", "sla_breaches", "customers_affected",
                      (F.col("delayed") * F.lit(COST_PER_DELAYED)).alias("estimated_cost"),
                      F.coalesce(F.rint(F.col("_h")), F.lit(0.0)).alias("total_delay_hours"))


def hotspot_warehouses(ships: DataFrame) -> DataFrame:
    """Warehouses at or above the median volume with a delay rate above the median rate."""
    wh = warehouse_performance(ships)
    med_n = wh.agg(F.median("shipments_processed")).scalar()
    med_r = wh.agg(F.median("delay_rate_pct")).scalar()
    return (wh.filter((F.col("shipments_processed") >= med_n) & (F.col("delay_rate_pct") > med_r))
              .select("warehouse", "shipments_processed", "delay_rate_pct", "avg_capacity_utilization_pct"))


def _route_hours(ships: DataFrame) -> DataFrame:
    agg = ships.groupBy("origin_city", "destination_city").agg(
        F.count(F.lit(1)).alias("shipments"), _rate().alias("_r"), F.avg("delay_hours").alias("_h"),
        F.sum(F.when(is_delayed(), F.col("delay_hours"))).alias("_dh"))
    return agg.select(F.concat(F.col("origin_city"), F.lit(" -> "), F.col("destination_city")).alias("route"),
                      "shipments", rnd(F.col("_r")).alias("delay_rate_pct"), rnd(F.col("_h")).alias("avg_delay_hours"),
                      F.coalesce(F.col("_dh"), F.lit(0.0)).alias("route_delay_hours"))


def top_routes_delay_share(ships: DataFrame, top: int = 3) -> DataFrame:
    """The busiest significant routes and their share of all delay hours."""
    n = ships.agg(F.count(F.lit(1))).scalar()
    floor_n = F.greatest(F.lit(20), F.floor(n * F.lit(0.001)))
    routes = _route_hours(ships).filter(F.col("shipments") >= floor_n)
    chosen = routes.orderBy(F.col("shipments").desc(), F.col("route")).limit(top)
    all_hours = ships.agg(F.sum(F.when(is_delayed(), F.col("delay_hours")))).scalar()
    every = Window.partitionBy(F.lit(1))
    ranked = Window.partitionBy(F.lit(1)).orderBy(F.col("shipments").desc(), F.col("route"))
    share = F.when(F.coalesce(all_hours, F.lit(0.0)) > 0,
                   rnd(F.lit(100.0) * F.sum("route_delay_hours").over(every) / all_hours)).otherwise(F.lit(0.0))
    return chosen.select(F.row_number().over(ranked).cast("int").alias("rank"), "route", "shipments",
                         "route_delay_hours", share.alias("share_pct"))


def priority_routes(ships: DataFrame, min_shipments: int = 30, top: int = 15) -> DataFrame:
    routes = _route_hours(ships).filter(F.col("shipments") >= min_shipments)
    order = [F.col("delay_rate_pct").desc(), F.col("shipments").desc(), F.col("route")]
    chosen = routes.orderBy(*order).limit(top)
    return chosen.select(F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int").alias("rank"),
                         "route", "shipments", "delay_rate_pct", "avg_delay_hours")


def alerts(ships: DataFrame) -> DataFrame:
    """Congested warehouses, abnormal routes and under-performing carriers against the network rate."""
    n = ships.agg(F.count(F.lit(1))).scalar()
    r = network_rate(ships)
    wh = warehouse_performance(ships).filter(
        (F.col("avg_capacity_utilization_pct") >= 88) & (F.col("delay_rate_pct") > r * 1.3)).select(
        F.lit("Warehouse Congestion").alias("alert_type"), F.col("warehouse").alias("entity"), "delay_rate_pct",
        F.col("shipments_processed").alias("shipments"))
    routes = route_performance(ships).filter(F.col("shipments") >= F.greatest(F.lit(30), F.floor(n * F.lit(0.002))))
    top3 = routes.orderBy(F.col("delay_rate_pct").desc(), F.col("route")).limit(3).filter(
        F.col("delay_rate_pct") > r * 1.5).select(
        F.lit("Abnormal Route Delay Rate").alias("alert_type"), F.col("route").alias("entity"), "delay_rate_pct",
        "shipments")
    car = carrier_performance(ships).filter(
        (F.col("shipments") >= F.greatest(F.lit(200), F.floor(n * F.lit(0.01)))) & (F.col("delay_rate_pct") > r * 1.25)
    ).select(F.lit("Carrier Performance Deterioration").alias("alert_type"), F.col("carrier").alias("entity"),
             "delay_rate_pct", "shipments")
    return wh.unionByName(top3).unionByName(car).select(
        "alert_type", "entity", "delay_rate_pct", rnd(r).alias("network_rate"), F.col("shipments").cast("bigint"))
