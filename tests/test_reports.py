"""Reports on small hand-made rows and after changes of their tables."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from lanes.config import SNAPSHOT
from lanes.functions.num import hours_between
from lanes.operators import service_reports, shipment_analysis
from lanes.plans import consignment_jobs, shipment_jobs


def test_medians_follow_a_replaced_table(spark, sf001, tmp_path):
    for table in ("consignments", "route_targets"):
        shutil.copy(f"{sf001}/{table}.parquet", tmp_path / f"{table}.parquet")
    before = {r.lr_no: r.delay_point for r in consignment_jobs.stage_delay_points(spark, str(tmp_path)).collect()}
    later = spark.read.parquet(f"{sf001}/consignments.parquet")
    later.where("source < 'M'").write.parquet(str(tmp_path / "new/consignments.parquet"))
    shutil.copy(f"{sf001}/route_targets.parquet", tmp_path / "new/route_targets.parquet")
    after = {r.lr_no: r.delay_point for r in consignment_jobs.stage_delay_points(spark, str(tmp_path / "new")).collect()}
    assert after and all(before[k] == v for k, v in after.items())


def test_hours_do_not_depend_on_the_time_zone(spark):
    times = spark.sql("select timestamp_ntz'2026-03-28 12:00:00' a, timestamp_ntz'2026-03-29 12:00:00' b")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert times.select(hours_between(F.col("a"), F.col("b"))).first()[0] == 24.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_constant_measure_has_no_correlation(spark):
    columns = shipment_analysis.CORRELATED
    rows = spark.createDataFrame([tuple(1.0 if k == 0 else float(i * (k % 2 or -1)) for k in range(len(columns))) for i in range(5)], columns)
    found = {(r.col_a, r.col_b): r["corr"] for r in shipment_analysis.correlation_matrix(rows).collect()}
    assert found[columns[0], columns[1]] is None and found[columns[1], columns[2]] == -1.0 and found[columns[1], columns[1]] == 1.0


def test_sensitivity_of_an_empty_table(spark, sf001):
    none = spark.read.parquet(f"{sf001}/consignments.parquet").limit(0)
    rows = service_reports.sensitivity(none, SNAPSHOT, list(range(2, 11))).collect()
    assert len(rows) == 9 and all(r.volume == 0 and r.service_pct == 100.0 for r in rows)


def test_dictionary_counts_stored_values(spark, sf001):
    found = {r.column_name: r.non_null for r in consignment_jobs.data_dictionary(spark, sf001).collect()}
    assert found["delay_reason"] == spark.read.parquet(f"{sf001}/consignments.parquet").where("delay_reason is not null").count()


def test_furthest_routes_and_monthly_medians(spark, sf001):
    rows = consignment_jobs.routes_furthest_from_target(spark, sf001).collect()
    below = [r.variation_pct for r in sorted(rows, key=lambda r: r["rank"]) if r.side == "Below"]
    assert below == sorted(below) and len(below) <= 10
    total = consignment_jobs.route_stage_medians_by_month(spark, sf001).agg(F.sum("s1_completed")).first()[0]
    assert total == consignment_jobs.route_stage_medians(spark, sf001).agg(F.sum("s1_completed")).first()[0]


def test_insights_and_advice_report_their_figures(spark, sf001):
    insights = shipment_jobs.key_insights(spark, sf001).collect()
    assert [r["rank"] for r in insights] == list(range(1, len(insights) + 1))
    assert all(f"{r.value:.1f}%" in r.insight for r in insights)
    assert all(r.shipments > 0 and r.recommendation for r in shipment_jobs.recommendations(spark, sf001).collect())
