"""Customer, route, filter and refresh reports: laws they must keep, and small hand-made rows."""

from __future__ import annotations

import datetime as dt
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lanes.config import work_dir
from lanes.operators import shipment_clean
from lanes.plans import consignment_jobs, shipment_jobs
from lanes.sources.tables import SHIPMENT_SCHEMA

T = dt.datetime


def test_customer_profiles_agree_with_one_customer(spark, sf001):
    profiles = consignment_jobs.customer_profiles(spark, sf001).toPandas()
    totals = profiles.groupby(["customer_type", "customer", "dimension"])[["volume", "delayed"]].sum().unstack("dimension")
    for measure in ("volume", "delayed"):
        assert (totals[measure].nunique(axis=1) == 1).all()
    one = profiles[(profiles.customer_type == "Consignor") & (profiles.customer == consignment_jobs.KEY_CONSIGNOR) & (profiles.dimension != "Overall")]
    expected = consignment_jobs.customer_drilldown(spark, sf001).toPandas().sort_values(["dimension", "value"]).reset_index(drop=True)
    got = one.drop(columns=["customer_type", "customer"]).sort_values(["dimension", "value"]).reset_index(drop=True)
    pd.testing.assert_frame_equal(got, expected, atol=0.011, rtol=0)


def test_customer_delays_list_each_delay_for_both_customers(spark, sf001):
    consignment_jobs.customer_profiles(spark, sf001)
    newest = spark.read.parquet(f"{work_dir(spark)}/customer_delays")
    version = newest.agg(F.max("v")).first()[0]
    rows = newest.where(F.col("v") == version)
    assert rows.count() == 2 * consignment_jobs.delayed_lr_list(spark, sf001).count()
    assert rows.where("customer != if(customer_type = 'Consignor', consignor, consignee)").isEmpty()


def test_route_drilldown_lists_delays_of_busy_routes(spark, sf001):
    rows = consignment_jobs.route_delay_drilldown(spark, sf001).toPandas()
    routes = consignment_jobs.service_current_config(spark, sf001)  # same routes, other targets
    busy = {r.route for r in routes.where("volume >= 30").collect()}
    delayed = consignment_jobs.delayed_lr_list(spark, sf001).toPandas()
    assert set(rows.lr_no) == set(delayed[delayed.route.isin(busy)].lr_no)
    assert rows.route_rank.is_monotonic_increasing
    per_route = rows.drop_duplicates("route")
    assert list(per_route.route_rank) == list(range(1, len(per_route) + 1))
    assert list(per_route.route) == list(per_route.sort_values(["route_variation_pct", "route"]).route)
    assert rows.groupby("route").size().to_dict() == per_route.set_index("route").route_delayed.to_dict()
    points = rows.groupby(["route", "delay_point"])
    assert (points.size() == points.point_delayed.first()).all()
    assert points.delay_days.mean().to_numpy() == pytest.approx(points.point_avg_delay_days.first().to_numpy())


def test_current_configuration_uses_edits_and_defaults(spark, sf001, tmp_path):
    rows = consignment_jobs.service_current_config(spark, sf001).toPandas()
    assert (rows.on_track + rows.delayed == rows.volume).all()
    targets = {(r.source, r.destination): r.target_days for r in consignment_jobs.targets_upsert(spark, sf001).collect()}
    assert all(r.target_days == targets.get((r.source, r.destination), 5) for r in rows.itertuples())
    for table in ("consignments", "target_edits", "service_rules", "network_cities"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path / f"{table}.parquet")
    assert consignment_jobs.service_current_config(spark, str(tmp_path)).agg(F.sum("volume")).first()[0] == rows.volume.sum()


def test_filtered_shipments(spark, sf001):
    rows = shipment_jobs.filtered_shipment_report(spark, sf001).toPandas()
    overall = rows[rows.dimension == "Overall"].iloc[0]
    assert (rows.groupby("dimension").total.sum() == overall.total).all() and overall.total > 0
    ships = shipment_jobs.cleaned(spark, sf001).toPandas()
    kept = ships[(ships.order_date >= "2026-04-01") & (ships.order_date < "2026-07-01") & ships.origin_region.isin(["North", "West", "South"])
                 & ships.shipping_mode.isin(["Road", "Express Road"]) & ships.customer_priority.isin(["Standard", "VIP"])]
    assert (overall.total, overall.delayed) == (len(kept), kept.delay_flag.sum())
    assert overall.median_delay_hours == pytest.approx(kept[kept.delay_flag == 1].delay_hours.median(), abs=0.011)


def test_filters_that_keep_nothing_leave_zeros(spark):
    from lanes.operators.shipment_analysis import filtered_report
    none = spark.createDataFrame([], SHIPMENT_SCHEMA)
    rows = filtered_report(none, dt.date(2026, 1, 1), dt.date(2026, 1, 2), {}).collect()
    assert [tuple(r) for r in rows] == [("Overall", "Overall", 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cleaning_report_counts_each_step(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    steps = shipment_jobs.shipment_cleaning_report(spark, data_dir).toPandas()
    raw = pd.read_parquet(f"{data_dir}/shipments.parquet")
    distinct = raw.drop_duplicates()
    ids = distinct.drop_duplicates("shipment_id").copy()
    labels = sum((ids[c].str.strip().map(lambda v, a=a: a.get(v.lower(), v) if isinstance(v, str) else v).fillna("") != ids[c].fillna("")).sum()
                 for c, a in (("origin_city", shipment_clean.CITY_ALIASES), ("destination_city", shipment_clean.CITY_ALIASES), ("carrier", shipment_clean.CARRIER_ALIASES)))
    outliers = {c: ids[c].notna() & ~ids[c].between(*limits) for c, limits in shipment_clean.BOUNDS.items()}
    filled = sum((ids[c].isna() | outliers.get(c, False)).sum() for c in shipment_clean.MEDIAN_IMPUTED + shipment_clean.MODE_IMPUTED)
    dated = ids[ids.order_date.notna() & ids.expected_delivery_date.notna()]
    assert list(steps.changed) == [len(raw) - len(distinct), len(distinct) - len(ids), labels, sum(o.sum() for o in outliers.values()), filled,
                                   len(ids) - len(dated), dated.actual_delivery_date.isna().sum()]
    assert list(steps.rows_before[1:]) == list(steps.rows_after[:-1])
    assert steps.rows_after.iloc[-1] == shipment_jobs.cleaned(spark, data_dir).count()


def test_cleaning_report_of_an_empty_table(spark):
    rows = shipment_clean.cleaning_report(spark.createDataFrame([], SHIPMENT_SCHEMA)).collect()
    assert [r.step_no for r in rows] == list(range(1, 8)) and all(r.rows_before == r.rows_after == r.changed == 0 for r in rows)


def test_reports_read_only_the_columns_they_use(spark, sf001):
    plan = shipment_jobs.shipment_kpis(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "customer_id" not in plan and "weather_condition" not in plan
