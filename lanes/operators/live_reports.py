"""Same-day operational views at the snapshot: bookings, deliveries, godown stock, hub movement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import count_if, hours_between, rnd
from lanes.operators.enrich import date_lit, ntz
from lanes.operators.summary import explode_dimensions, summarize_dimensions

SOURCE_GODOWN = ["Booked", "At Source Godown"]
DEST_GODOWN = ["At Destination", "Out for Delivery"]


def src_dst() -> dict:
    return {"Source": F.col("source"), "Destination": F.col("destination")}


def daily_booking(cons: DataFrame, asof: dt.datetime) -> DataFrame:
    """Today's bookings by source and by destination: count, tonnes, freight."""
    today = cons.filter(F.to_date("booking_dt") == date_lit(asof.date()))
    agg = explode_dimensions(today, src_dst()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("lrs"), F.sum("weight_kg").alias("_w"), F.sum("freight_amount").alias("_f"))
    return agg.select("dimension", "value", "lrs", rnd(F.col("_w") / F.lit(1000.0)).alias("weight_t"),
                      rnd(F.col("_f")).alias("freight"))


def bookings_by_hour(cons: DataFrame, asof: dt.datetime) -> DataFrame:
    today = cons.filter(F.to_date("booking_dt") == date_lit(asof.date()))
    return today.groupBy(F.hour("booking_dt").alias("hour")).agg(F.count(F.lit(1)).alias("lrs"))


def lag_lead(prepared: DataFrame, asof: dt.datetime, window_days: int = 7, history_days: int = 28) -> DataFrame:
    """Last-week service per source and destination against today's bookings and the usual
    same-weekday level of the previous four weeks."""
    today = asof.date()
    d = F.col("booking_date")
    recent = prepared.filter(d > date_lit(today - dt.timedelta(days=window_days)))
    s = summarize_dimensions(recent, src_dst()).select("dimension", "value", "volume", "target_pct", "actual_pct",
                                                     "variation_pct", "delay_pct")
    hist_cond = (d >= date_lit(today - dt.timedelta(days=history_days))) & (d < date_lit(today)) & \
                (F.weekday(d) == F.lit(today.weekday()))
    span = prepared.filter(d >= date_lit(today - dt.timedelta(days=history_days)))
    counts = explode_dimensions(span, src_dst()).groupBy("dimension", "value").agg(
        count_if(hist_cond).alias("_hist"), count_if(d == date_lit(today)).alias("bookings_today"))
    n_dates = span.filter(hist_cond).agg(F.count_distinct("booking_date")).scalar()
    usual = rnd(F.col("_hist") / F.greatest(n_dates, F.lit(1)).cast("double"), 1)
    out = s.join(counts, ["dimension", "value"], "left")
    return out.select(
        "dimension", "value", "volume", "target_pct", "actual_pct", "variation_pct", "delay_pct",
        F.coalesce(usual, F.lit(0.0)).alias("usual_bookings"),
        F.coalesce(F.col("bookings_today"), F.lit(0)).cast("bigint").alias("bookings_today"),
        F.when(F.coalesce(F.col("variation_pct") >= 0, F.lit(False)), F.lit("Leading"))
         .otherwise(F.lit("Lagging")).alias("performance"),
    )


def target_achievement(prepared: DataFrame, asof: dt.datetime) -> DataFrame:
    """Consignments delivered today by source, destination and via, with the share within target."""
    today = prepared.filter(F.to_date("delivery_dt") == date_lit(asof.date()))
    dims = {"Source": F.col("source"), "Destination": F.col("destination"), "Via": F.col("via")}
    agg = explode_dimensions(today, dims).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("delivered_today"), count_if(F.col("on_track")).alias("within_target"),
        F.avg("target_service_pct").alias("_tp"))
    tp = rnd(F.col("_tp"))
    ach = rnd(F.lit(100.0) * F.col("within_target") / F.col("delivered_today").cast("double"))
    return agg.select("dimension", "value", "delivered_today", "within_target", tp.alias("target_pct"),
                      ach.alias("achievement_pct"), rnd(ach - tp).alias("variation_pct"))


def godown_stock(cons: DataFrame, asof: dt.datetime) -> DataFrame:
    """Consignments sitting in source or destination godowns: count, tonnes, mean and max age."""
    status = F.col("status")
    side = F.when(status.isin(SOURCE_GODOWN), F.lit("Source")).when(status.isin(DEST_GODOWN), F.lit("Destination"))
    city = F.when(status.isin(SOURCE_GODOWN), F.col("source")).otherwise(F.col("destination"))
    age = hours_between(F.col("booking_dt"), ntz(asof))
    staged = cons.select(side.alias("side"), city.alias("city"), "weight_kg", age.alias("_age"))
    agg = staged.filter(F.col("side").isNotNull()).groupBy("side", "city").agg(
        F.count(F.lit(1)).alias("lrs"), F.sum("weight_kg").alias("_w"), F.avg("_age").alias("_avg"),
        F.max("_age").alias("_max"))
    return agg.select("side", "city", "lrs", rnd(F.col("_w") / F.lit(1000.0), 1).alias("weight_t"),
                      rnd(F.col("_avg"), 1).alias("avg_age_hrs"), rnd(F.col("_max"), 1).alias("max_age_hrs"))


def hub_movement_today(cons: DataFrame, asof: dt.datetime) -> DataFrame:
    """Per main hub: received and dispatched today, at hub now, onward in transit, tonnes at hub."""
    today = date_lit(asof.date())
    at_hub = F.col("status") == "At Main Hub"
    agg = cons.groupBy("main_hub").agg(
        count_if(F.to_date("hub_receipt_dt") == today).alias("received_today"),
        count_if(F.to_date("hub_dispatch_dt") == today).alias("dispatched_today"),
        count_if(at_hub).alias("currently_at_hub"),
        count_if(F.col("status") == "In Transit").alias("in_transit_onward"),
        F.sum(F.when(at_hub, F.col("weight_kg"))).alias("_w"))
    return agg.select("main_hub", "received_today", "dispatched_today", "currently_at_hub", "in_transit_onward",
                      F.coalesce(rnd(F.col("_w") / F.lit(1000.0)), F.lit(0.0)).alias("weight_at_hub_t"))


def live_kpis(prepared: DataFrame, asof: dt.datetime) -> DataFrame:
    """One row: booked and tonnes today, delivered today, share on track among them, open consignments."""
    today = date_lit(asof.date())
    booked = F.to_date("booking_dt") == today
    delivered = F.to_date("delivery_dt") == today
    agg = prepared.agg(
        count_if(booked).alias("booked_today"), F.sum(F.when(booked, F.col("weight_kg"))).alias("_w"),
        count_if(delivered).alias("delivered_today"), count_if(delivered & F.col("on_track")).alias("_ok"),
        count_if(F.col("delivery_dt").isNull()).alias("open_lrs"))
    return agg.select(
        "booked_today", F.coalesce(rnd(F.col("_w") / F.lit(1000.0)), F.lit(0.0)).alias("weight_booked_t"),
        "delivered_today",
        F.when(F.col("delivered_today") > 0,
               rnd(F.lit(100.0) * F.col("_ok") / F.col("delivered_today").cast("double"))).alias("achieved_pct"),
        "open_lrs")
