"""Figures of rolling ranges from sketches, against exact ones of the same ranges."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanes.operators import rolling
from lanes.operators.stages import STAGES
from lanes.plans import consignment_jobs, shipment_jobs


def stage_hours(data_dir):
    cons = pd.read_parquet(f"{data_dir}/consignments.parquet")
    parts = [pd.DataFrame({"source": cons.source, "destination": cons.destination, "stage": name, "day": cons.booking_dt.dt.normalize(),
                           "hours": (cons[end] - cons[start]).dt.total_seconds() / 3600}) for _, name, start, end in STAGES]
    return cons.booking_dt, pd.concat(parts).dropna(subset="hours")


def places_off(hours, value):
    """How far `value`, one of the sorted hours, stands from the middle; equal hours take up all their places."""
    first, last = np.searchsorted(hours, value, "left") + 1, np.searchsorted(hours, value, "right")
    assert first <= last, "not one of the values"
    middle = (len(hours) + 1) / 2
    return max(first - middle, middle - last, 0)


def test_stage_norms_of_every_week(spark, sf001):
    booked, hours = stage_hours(sf001)
    rows = consignment_jobs.stage_norms_rolling(spark, sf001).toPandas()
    monday = lambda day: day.normalize() - pd.Timedelta(days=day.weekday())
    got = {(pd.Timestamp(r.week_start), r.source, r.destination, r.stage): r for r in rows.itertuples()}
    assert len(got) == len(rows)
    expected = 0
    for week in pd.date_range(monday(booked.min()), monday(booked.max()), freq="7D"):
        held = hours[(hours.day >= week - pd.Timedelta(weeks=12)) & (hours.day < week + pd.Timedelta(weeks=1))]
        for key, group in held.groupby(["source", "destination", "stage"]).hours:
            expected += 1
            found = got[week, *key]
            assert found.completed == len(group) and places_off(np.sort(group), found.median_hours) <= max(1, 0.02 * len(group))
    assert expected == len(rows)
    first, last = dt.date(2026, 1, 5), dt.date(2026, 8, 20)
    between = consignment_jobs.stage_norms_between(spark, sf001, first, last).toPandas()
    held = hours[hours.day.between(pd.Timestamp(first), pd.Timestamp(last))]
    assert between.completed.sum() == len(held)


def test_sketch_of_one_busy_route(spark):
    """One route with a third of a million stages: the median stays within the stated places."""
    rows = spark.range(300_000).select(F.lit("A").alias("source"), F.lit("B").alias("destination"), F.lit("Dispatch").alias("stage"), F.date_add(
        F.lit("2026-01-05").cast("date"), (F.col("id") % 90).cast("int")).alias("day"), F.pmod(F.xxhash64("id"), F.lit(1_000_000)).alias("seconds"))
    daily = rows.groupBy("day", *rolling.STAGE_KEYS).agg(F.count(F.lit(1)).alias("completed"), F.kll_sketch_agg_bigint("seconds", rolling.HOURS_SKETCH).alias("hours"))
    found = rolling.stage_norms(daily).first()
    assert found.completed == 300_000
    assert places_off(np.sort([r.seconds for r in rows.select("seconds").collect()]) / 3600, found.median_hours) <= 0.02 * 300_000


def test_customers_hit_on_every_day(spark, sf001):
    got = shipment_jobs.customers_hit_rolling(spark, sf001).toPandas()
    ships = shipment_jobs.cleaned(spark, sf001).select("customer_id", "carrier", "origin_warehouse", "order_date", "delay_flag").toPandas()
    expected = duckdb.sql("""
        WITH s AS (SELECT customer_id, order_date::DATE AS d, delay_flag = 1 AS late, unnest(['Overall', 'Carrier', 'Warehouse']) AS dimension,
                          unnest(['Overall', carrier, origin_warehouse]) AS value FROM ships),
        days AS (SELECT unnest(range(min(d), max(d) + 1, INTERVAL 1 DAY))::DATE AS day FROM s)
        SELECT day, dimension, value, count(*) AS shipments, count(*) FILTER (late) AS delayed, count(DISTINCT customer_id) AS customers,
               count(DISTINCT customer_id) FILTER (late) AS customers_hit
        FROM days JOIN s ON d BETWEEN day - 29 AND day GROUP BY ALL""").df()
    got["day"] = pd.to_datetime(got.day)
    both = expected.merge(got, on=["day", "dimension", "value"], how="outer", suffixes=("", "_found"), validate="1:1")
    for exact in ("shipments", "delayed"):
        assert (both[exact] == both[f"{exact}_found"]).all()
    for count in ("customers", "customers_hit"):
        off = (both[count] - both[f"{count}_found"]).abs() / np.maximum(0.05 * both[count], 1)
        assert (off <= 1).mean() >= 0.99 and off.max() <= 2


@pytest.mark.parametrize("job", [lambda c, s: rolling.weekly_stage_norms(rolling.stage_summaries(c), F.lit(None).cast("date")),
                                 lambda c, s: rolling.customers_hit(rolling.customer_summaries(s), F.lit(None).cast("date"))])
def test_empty_tables(spark, sf001, job):
    cons, ships = (spark.read.parquet(f"{sf001}/{t}.parquet").limit(0) for t in ("consignments", "shipments"))
    assert job(cons, ships).collect() == []
