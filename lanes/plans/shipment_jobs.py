"""Shipment delay-analysis jobs.  Each takes (spark, data_dir) and returns a DataFrame.

All analyses start from the cleaned shipments: the raw table is cleaned lazily in the
same plan (duplicates, labels, outliers, imputation, repaired dates, recomputed flags).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanes.config import SNAPSHOT
from lanes.operators import delay_forecast, rolling
from lanes.operators import shipment_analysis as sa
from lanes.operators import shipment_clean as sc
from lanes.operators import shipment_insights as si
from lanes.sources import store
from lanes.sources.published import published
from lanes.sources.tables import read_disruption_windows, read_shipments


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.clean(read_shipments(spark, data_dir))


PERFORMANCE = ["delay_flag", "delay_category", "delay_hours", "origin_city", "destination_city", "origin_warehouse", "carrier",
               "transit_time_hours", "warehouse_processing_time_hours", "warehouse_capacity_utilization"]
CONDITIONS = ["origin_region", "destination_region", "weather_condition", "traffic_level", "driver_availability", "address_quality",
              "number_of_handoffs", "eway_bill_delay_hours", "strike_disruption_flag", "cod_flag", "monsoon_disruption_flag"]


def cleaned_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the cleaned shipments, written once to the shared work folder and read
    back, for reports that scan them several times (lineage cut at the files)."""
    return store.write_and_read(spark, cleaned(spark, data_dir).select(*columns), "shipment_report_inputs")


def shipment_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.quality_report(read_shipments(spark, data_dir))


def shipment_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean shipments, write the cleaned table and a cleaning report with the rows removed
    or changed per step (records before, after and removed), and return the cleaned table."""
    raw = read_shipments(spark, data_dir)
    out = store.write_and_read(spark, sc.clean(raw), "shipments_clean")
    store.write_version(spark, sc.cleaning_report(raw).coalesce(1), "shipments_cleaning_report")
    return out


def shipment_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaning step removed or changed in the raw shipments."""
    return sc.cleaning_report(read_shipments(spark, data_dir))


def filtered_shipment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay KPIs of the second quarter's road shipments from three regions, overall and by filter column."""
    chosen = {"origin_region": ["North", "South", "West"], "shipping_mode": ["Road", "Express Road"],
              "customer_priority": ["Standard", "VIP"]}
    return sa.filtered_report(cleaned(spark, data_dir), dt.date(2026, 4, 1), dt.date(2026, 6, 30), chosen)


def shipment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.kpis(cleaned(spark, data_dir))


def delay_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.delay_by_cause(cleaned(spark, data_dir))


def segment_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.segment_decomposition(cleaned_columns(spark, data_dir, [*sa.SEGMENT_COLUMNS, "delay_flag", "delay_category"]))


def strongest_driver(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.strongest_driver(cleaned(spark, data_dir))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.route_performance(cleaned(spark, data_dir))


def warehouse_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.warehouse_performance(cleaned(spark, data_dir))


def carrier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.carrier_performance(cleaned(spark, data_dir))


def delay_rate_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.delay_rate_by_condition(cleaned(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.correlation_matrix(cleaned(spark, data_dir))


def weekly_shipment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.weekly_trend(cleaned(spark, data_dir))


def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.delay_histogram(cleaned(spark, data_dir))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.box_stats(cleaned(spark, data_dir))


def business_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.business_impact(cleaned(spark, data_dir))


def customers_hit_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers with a delayed shipment in the past 30 days, day by day, from summaries saved for each day."""
    ships = cleaned(spark, data_dir)
    saved = published(spark, "customer_summaries", data_dir).publish(rolling.customer_summaries(ships))
    return rolling.customers_hit(saved, saved.agg(F.max("day")).scalar())


def delay_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of delayed shipments forecast for four weeks, on each Sunday of the third quarter, beside the true share."""
    ships = cleaned(spark, data_dir).select("order_date", "expected_delivery_date", "origin_region", "delay_flag")
    return delay_forecast.delay_rate_forecast(ships, dt.date(2026, 6, 28), dt.date(2026, 9, 27), SNAPSHOT.date())


def hotspot_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.hotspot_warehouses(cleaned_columns(spark, data_dir, PERFORMANCE))


def top_routes_delay_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.top_routes_delay_share(cleaned_columns(spark, data_dir, PERFORMANCE))


def priority_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.priority_routes(cleaned(spark, data_dir))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sa.alerts(cleaned_columns(spark, data_dir, PERFORMANCE))


def key_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.key_insights(cleaned_columns(spark, data_dir, [*PERFORMANCE, "peak_season_flag", "weather_condition"]))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.recommendations(cleaned_columns(spark, data_dir, [*PERFORMANCE, *CONDITIONS]))


def shipment_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.shipment_advice(cleaned(spark, data_dir))


def promised_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.promised_days(cleaned(spark, data_dir))


def calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.calendar_flags(cleaned(spark, data_dir))


def disruption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.disruption_flags(cleaned(spark, data_dir), read_disruption_windows(spark, data_dir))


def shipment_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return si.sample(cleaned(spark, data_dir)).select("shipment_id", "delay_flag", "delay_hours", "carrier")
