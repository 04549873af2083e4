"""Consignments that were on their way while a strike or monsoon held in their regions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.operators.enrich import ntz


def overlapping(left: DataFrame, right: DataFrame, key: str, left_span: tuple[str, str], right_span: tuple[str, str], days: int = 7) -> DataFrame:
    """Pairs of rows with equal `key` whose spans of timestamps share a moment; ends of spans belong to them.

    Time is cut into bins of `days`, so that rows meet only those of the same bins. A pair that shares several bins is
    found in the first of them. Spans that end before they begin, or lack an end, match nothing.
    """
    def bin_of(c: Column) -> Column:
        return F.floor(F.unix_date(F.to_date(c)) / days).cast("int")

    def binned(df: DataFrame, span: tuple[str, str], name: str) -> DataFrame:
        start, end = map(F.col, span)
        return df.filter(start <= end).withColumn("_bin", F.explode(F.sequence(bin_of(start), bin_of(end)))).withColumn(name, bin_of(start))

    pairs = binned(left, left_span, "_first_left").join(binned(right, right_span, "_first_right"), [key, "_bin"])
    starts, ends = (list(map(F.col, s)) for s in zip(left_span, right_span))
    shared = (F.greatest(*starts) <= F.least(*ends)) & (F.col("_bin") == F.greatest("_first_left", "_first_right"))
    return pairs.filter(shared).drop("_bin", "_first_left", "_first_right")


def journey_disruptions(cons: DataFrame, cities: DataFrame, windows: DataFrame, asof: dt.datetime) -> DataFrame:
    """One row per consignment and disruption during its journey in the region of its source, its destination or both."""
    region = lambda side: cities.select(F.col("city").alias(side), F.col("region").alias(f"{side}_region"))
    located = cons.select("lr_no", "source", "destination", F.col("booking_dt").alias("booked"), F.coalesce("delivery_dt", ntz(asof)).alias("ended"))
    located = located.join(region("source"), "source", "left").join(region("destination"), "destination", "left")
    same = F.col("source_region") == F.col("destination_region")
    places = F.when(same, F.array(F.struct(F.col("source_region").alias("region"), F.lit("Both").alias("place")))).otherwise(F.array(
        F.struct(F.col("source_region").alias("region"), F.lit("Source").alias("place")),
        F.struct(F.col("destination_region").alias("region"), F.lit("Destination").alias("place"))))
    journeys = located.select("lr_no", "booked", "ended", F.explode(places).alias("p")).select("lr_no", "booked", "ended", "p.*").filter("region is not null")
    # The last moment of a window is just before the next day; timestamps are in microseconds.
    midnight = lambda c: F.col(c).cast("timestamp_ntz")
    held = windows.select("region", "kind", "start_date", "end_date", midnight("start_date").alias("began"),
                          F.timestamp_add("MICROSECOND", F.lit(-1), F.date_add("end_date", 1).cast("timestamp_ntz")).alias("last"))
    found = overlapping(journeys, held, "region", ("booked", "ended"), ("began", "last"))
    end = F.least("ended", F.date_add("end_date", 1).cast("timestamp_ntz"))
    hours = F.timestamp_diff("MICROSECOND", F.greatest("booked", "began"), end) / F.lit(3.6e9)
    return found.select("lr_no", "region", "kind", "start_date", "end_date", "place", hours.alias("overlap_hours"))
