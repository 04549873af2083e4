"""The quickest way of each route through the hubs, by the times that consignments took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import seconds_between
from lanes.operators.enrich import ROUTE_ARROW
from lanes.sources import store

DIRECT = "Direct"


def _usual_seconds(cons: DataFrame) -> DataFrame:
    """Median seconds of each leg and stay: part, start, end, seconds. Stays have their hub as both start and end."""
    def part(name: str, start: str, end: str, left: str, reached: str, when: Column | None = None) -> Column:
        took = F.struct(F.lit(name).alias("part"), F.col(start).alias("start"), F.col(end).alias("end"),
                        seconds_between(F.col(left), F.col(reached)).alias("seconds"))
        return took if when is None else F.when(when, took)

    direct = F.col("via") == DIRECT
    parts = F.array(
        part("to hub", "source", "main_hub", "dispatch_dt", "hub_receipt_dt"),
        part("stay", "main_hub", "main_hub", "hub_receipt_dt", "hub_dispatch_dt"),
        part("between", "main_hub", "via", "hub_dispatch_dt", "via_arrival_dt", ~direct),
        part("stay", "via", "via", "via_arrival_dt", "via_dispatch_dt", ~direct),
        part("from hub", "via", "destination", "via_dispatch_dt", "dest_arrival_dt", ~direct),
        part("from hub", "main_hub", "destination", "hub_dispatch_dt", "dest_arrival_dt", direct))
    took = cons.select(F.explode(parts).alias("p")).select("p.*").filter("seconds >= 0 and start is not null and end is not null")
    return took.groupBy("part", "start", "end").agg(F.floor(F.median("seconds")).alias("seconds"))


def _quickest(paths: DataFrame) -> DataFrame:
    """The quickest path for each start and end; of equals the one with fewer hubs, then the first by text."""
    best = F.min(F.struct("seconds", "hubs", "path")).alias("best")
    return paths.groupBy("start", "end").agg(best).select("start", "end", "best.*")


def _joined(first: DataFrame, second: DataFrame) -> DataFrame:
    """Paths of `first` continued by those of `second` that start where they end."""
    a, b = first.alias("a"), second.alias("b")
    return a.join(b, F.col("a.end") == F.col("b.start")).select(
        "a.start", "b.end", *[(F.col(f"a.{c}") + F.col(f"b.{c}")).alias(c) for c in ("seconds", "hubs")], F.concat("a.path", "b.path").alias("path"))


def faster_hub_paths(cons: DataFrame) -> DataFrame:
    """For each route, the path through the hubs that is quickest by usual times, beside the time usual today.

    A path's time is that of its legs and of a stay at each of its hubs. After the medians the work depends on the
    number of hubs and cities alone. Paths between hubs are joined to each other, which doubles their greatest length
    each time, until they may pass all hubs.
    """
    spark = cons.sparkSession
    usual = store.write_and_read(spark, _usual_seconds(cons), "usual_leg_times")
    step = lambda part, hubs, path: usual.filter(F.col("part") == part).select("start", "end", "seconds", F.lit(hubs).alias("hubs"), path.alias("path"))
    nothing = F.lit("")
    stays = step("stay", 0, nothing)
    onward = _joined(stays, step("between", 1, F.concat(F.lit(ROUTE_ARROW), "end")))
    between = _quickest(onward.unionByName(stays.withColumn("seconds", F.lit(0).cast("long"))))
    for _ in range((stays.count() - 1).bit_length()):
        between = store.write_and_read(spark, _quickest(_joined(between, between)), "hub_paths")
    to_last = _quickest(_joined(step("to hub", 1, F.col("end")), between))
    best = _quickest(_joined(_joined(to_last, stays), step("from hub", 0, nothing)))
    took = seconds_between(F.col("dispatch_dt"), F.col("dest_arrival_dt"))
    routes = cons.groupBy("source", "destination").agg(F.count("*").alias("consignments"), F.floor(F.median(F.when(took >= 0, took))).alias("now"))
    best = best.select(F.col("start").alias("source"), F.col("end").alias("destination"), "path", "seconds")
    return routes.join(best, ["source", "destination"], "left").select(
        "source", "destination", "consignments", (F.col("now") / 3600.0).alias("current_hours"),
        F.col("path").alias("best_path"), (F.col("seconds") / 3600.0).alias("best_hours"))
