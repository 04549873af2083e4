"""Reference data and configuration: route reference, default and edited targets, rules,
filter option lists and the consignment data dictionary."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanes.config import DEFAULT_RULES, Rules
from lanes.functions.num import pct, rnd
from lanes.functions.order import running_totals

EARTH_RADIUS_KM = 6371.0
ROAD_FACTOR = 1.25          # road distance over great-circle distance
CENTRAL_HUB = "Millbrook"   # the network's central relay hub for long cross-hub routes
LONG_ROUTE_KM = 2000.0
# Standard journey time behind the default targets: fixed handling hours, the run to the main hub, the
# line haul, extra hours where a via hub is used, and the planning margin on top.
HANDLING_HOURS = 40.0
FEEDER_KMPH = 40.0
LINE_HAUL_KMPH = 42.0
LEAST_LINE_SHARE = 0.2      # of the route's distance, where source and destination share a hub
VIA_EXTRA_HOURS = 6.0
PLANNING_MARGIN = 1.1


def road_km(a: Column, b: Column) -> Column:
    """Road distance of two places (structs with latitude and longitude): great-circle distance times the road factor."""
    p1, p2 = F.radians(a["latitude"]), F.radians(b["latitude"])
    dphi, dlmb = p2 - p1, F.radians(b["longitude"]) - F.radians(a["longitude"])
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM * ROAD_FACTOR) * F.asin(F.sqrt(h))


def route_reference(cities: DataFrame) -> DataFrame:
    """Every ordered pair of distinct cities with main hub, via, distance, standard hours and default targets.

    The city table is a small reference dimension; its ordered pairs are the route universe by definition, so
    the pairing is a product of that dimension with itself. Without the central hub, long routes go by the
    destination's hub like others.
    """
    c = cities.select("city", F.struct("latitude", "longitude").alias("place"), "is_hub")
    hubs = c.filter("is_hub").select(F.col("city").alias("hub"), F.col("place").alias("hub_place"))
    nearest = c.crossJoin(F.broadcast(hubs)).groupBy("city", "place").agg(
        F.min(F.struct(road_km(F.col("place"), F.col("hub_place")).alias("km"), "hub", "hub_place")).alias("near"))
    s, d = nearest.alias("s"), nearest.alias("d")
    place, hub, hub_place = (lambda side, c=c: F.col(f"{side}.{c}") for c in ("place", "near.hub", "near.hub_place"))
    central = F.broadcast(hubs.filter(F.col("hub") == CENTRAL_HUB).agg(F.first("hub_place").alias("central")))
    pairs = s.crossJoin(F.broadcast(d)).crossJoin(central).filter(F.col("s.city") != F.col("d.city"))
    km = road_km(place("s"), place("d"))
    direct = hub("s") == hub("d")
    relayed = (km > LONG_ROUTE_KM) & (hub("s") != CENTRAL_HUB) & (hub("d") != CENTRAL_HUB) & F.col("central").isNotNull()
    via_place = F.when(relayed, F.col("central")).otherwise(hub_place("d"))
    line = F.when(direct, F.greatest(road_km(hub_place("s"), place("d")), F.lit(LEAST_LINE_SHARE) * km)).otherwise(
        road_km(hub_place("s"), via_place) + road_km(via_place, hub_place("d")) + road_km(hub_place("d"), place("d")))
    hours = (F.lit(HANDLING_HOURS) + F.col("s.near.km") / FEEDER_KMPH + line / LINE_HAUL_KMPH
             + F.when(direct, 0.0).otherwise(VIA_EXTRA_HOURS))
    return pairs.select(
        F.col("s.city").alias("source"), F.col("d.city").alias("destination"), hub("s").alias("main_hub"),
        F.when(direct, "Direct").when(relayed, CENTRAL_HUB).otherwise(hub("d")).alias("via"),
        rnd(km, 1).alias("distance_km"), rnd(hours, 1).alias("std_hours"),
        F.when(km < 600, 92.0).when(km < 1400, 90.0).otherwise(85.0).alias("target_service_pct"),
        F.greatest(F.lit(1), F.ceil(hours / 24.0 * PLANNING_MARGIN)).cast("int").alias("target_days"))


def coerce_targets(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Target days at least 1; target percentage clipped to [0, 100]. Columns in `keep` pass through."""
    return df.select(
        "source", "destination", *(keep or []),
        F.greatest(F.lit(1), F.col("target_days")).cast("int").alias("target_days"),
        F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("target_service_pct"))).cast("double")
         .alias("target_service_pct"),
    )


def target_versions(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Every version of each route's target with the time it held: version, valid_from, valid_to and the target.

    A route's row in `targets` is version 1, and each time at which it was edited begins the next: fields that the edit
    sets replace the earlier ones. Of clashing edits at one time the higher values hold. Edits of routes not in the
    table are ignored. All versions are coerced.
    """
    route = ["source", "destination"]
    fields = ["target_days", "target_service_pct"]
    edited = edits.join(targets.select(*route), route, "left_semi").groupBy(*route, F.col("edited_at").alias("valid_from")).agg(
        *[F.max(c).alias(c) for c in fields])
    every = targets.select(*route, F.lit(None).cast("timestamp_ntz").alias("valid_from"), *fields).unionByName(edited)
    order = Window.partitionBy(*route).orderBy(F.col("valid_from").asc_nulls_first())
    filled = every.select(*route, F.row_number().over(order).alias("version"), "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
                          *[F.last(c, ignorenulls=True).over(order).alias(c) for c in fields])
    return coerce_targets(filled, ["version", "valid_from", "valid_to"])


def upsert_targets(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Targets with all edits applied: the last version of each route."""
    return target_versions(targets, edits).filter("valid_to is null").drop("version", "valid_from", "valid_to")


def version_service(versions: DataFrame, prepared: DataFrame) -> DataFrame:
    """How the consignments booked under each target version did against it.

    A consignment belongs to one version of its route, so the join does not multiply rows.
    """
    v, c = versions.alias("v"), prepared.select("source", "destination", "booking_dt", "actual_days").alias("c")
    booked_under = ((F.col("v.source") == F.col("c.source")) & (F.col("v.destination") == F.col("c.destination"))
                    & F.coalesce(F.col("v.valid_from") <= F.col("c.booking_dt"), F.col("v.valid_from").isNull())
                    & F.coalesce(F.col("c.booking_dt") < F.col("v.valid_to"), F.col("v.valid_to").isNull()))
    counts = c.join(v, booked_under).groupBy("v.source", "v.destination", "v.version").agg(
        F.count(F.lit(1)).alias("booked"), F.count_if(F.col("actual_days") <= F.col("target_days")).alias("on_track"))
    both = versions.join(counts, ["source", "destination", "version"], "left").fillna(0, ["booked", "on_track"])
    return both.select("source", "destination", "version", "valid_from", "valid_to", "target_days", "target_service_pct", "booked", "on_track",
                       pct(F.col("on_track"), F.col("booked")).alias("actual_pct"))


def effective_rules(spark: SparkSession, stored: DataFrame, defaults: Rules = DEFAULT_RULES) -> DataFrame:
    """The nine known rules: stored value when present and numeric, else the default."""
    base = spark.createDataFrame(
        [(n, float(getattr(defaults, n)), i) for i, n in enumerate(Rules.names())],
        T.StructType([T.StructField("rule_name", T.StringType()), T.StructField("default", T.DoubleType()),
                      T.StructField("_pos", T.IntegerType())]))
    parsed = stored.select("rule_name", F.expr("try_cast(trim(rule_value) AS DOUBLE)").alias("_v"))
    j = base.join(parsed, "rule_name", "left")
    return j.select(
        "rule_name", F.coalesce(F.col("_v"), F.col("default")).alias("value"),
        F.when(F.col("_v").isNotNull(), F.lit("stored")).otherwise(F.lit("default")).alias("source"),
    ).orderBy("rule_name")


def rules_from_table(stored: DataFrame, defaults: Rules = DEFAULT_RULES) -> Rules:
    """Rules object with stored overrides applied (the rule table holds a handful of rows)."""
    values = {}
    for row in stored.select("rule_name", F.expr("try_cast(trim(rule_value) AS DOUBLE)").alias("v")).collect():
        if row["v"] is not None and not math.isnan(row["v"]):
            values[row["rule_name"]] = row["v"]
    return defaults.with_values(values)


FILTER_COLUMNS = ["source", "destination", "via", "business", "consignor", "consignee"]


def filter_options(prepared: DataFrame) -> DataFrame:
    """Sorted distinct values offered by each filter, with their 1-based position.

    There can be very many consignors and consignees, so their positions are counted by ranges of names.
    """
    dims = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.lit(None).cast("int").alias("num"))
                     for c in FILTER_COLUMNS]
                   + [F.struct(F.lit("target_days").alias("column_name"), F.col("target_days").cast("string").alias("value"),
                               F.col("target_days").cast("int").alias("num"))])
    vals = prepared.select(F.explode(dims).alias("d")).select("d.*").filter(F.col("value").isNotNull()).distinct()
    placed = running_totals(vals, ["column_name"], [F.col("num").asc_nulls_last(), F.col("value")], {"position": F.lit(1)})
    return placed.select("column_name", "value", F.col("position").cast("int"))


def data_dictionary(df: DataFrame) -> DataFrame:
    """Each column's position, Spark type, smallest non-NULL value as text and non-NULL count.

    One aggregate over all columns, then unfolded to one row per column.
    """
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        smallest = F.min(F.col(f.name))
        if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(smallest, "yyyy-MM-dd HH:mm:ss")
        else:
            text = smallest.cast("string")
        aggs += [text.alias(f"_e{i}"), F.count(F.col(f.name)).alias(f"_n{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_e{i}").alias("example"),
                 F.col(f"_n{i}").alias("non_null"))
        for i, f in enumerate(fields)]))
    return one.select(rows.alias("r")).select(
        "r.column_name", F.col("r.position").cast("int").alias("position"), "r.data_type", "r.example",
        F.col("r.non_null").cast("bigint").alias("non_null"))
