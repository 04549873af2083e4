"""Declared schemas and readers for the freight tables.

Every reader applies an explicit schema (timestamps zone-less) so that a changed
file is caught at read time, and projects only what the schema names, letting
Parquet prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TS = T.TimestampNTZType()
S = T.StringType()
D = T.DoubleType()
I = T.IntegerType()

# Milestone timestamp columns of a consignment, in journey order.
MILESTONE_COLUMNS = [
    "booking_dt", "collection_dt", "dispatch_dt", "hub_receipt_dt", "hub_dispatch_dt",
    "via_arrival_dt", "via_dispatch_dt", "dest_arrival_dt", "dest_received_dt", "delivery_dt",
]
REMARK_COLUMNS = ["delay_reason", "condition_remark", "operational_remark"]

CONSIGNMENT_SCHEMA = T.StructType(
    [T.StructField("lr_no", S)]
    + [T.StructField(c, TS) for c in MILESTONE_COLUMNS]
    + [
        T.StructField("source", S), T.StructField("destination", S), T.StructField("main_hub", S),
        T.StructField("via", S), T.StructField("distance_km", D), T.StructField("business", S),
        T.StructField("consignor", S), T.StructField("consignee", S), T.StructField("weight_kg", D),
        T.StructField("articles", I), T.StructField("freight_amount", D), T.StructField("status", S),
    ]
    + [T.StructField(c, S) for c in REMARK_COLUMNS]
)

ROUTE_TARGET_SCHEMA = T.StructType([
    T.StructField("source", S), T.StructField("destination", S),
    T.StructField("target_days", I), T.StructField("target_service_pct", D),
])

TARGET_EDIT_SCHEMA = T.StructType(ROUTE_TARGET_SCHEMA.fields + [T.StructField("edited_at", TS)])

SERVICE_RULE_SCHEMA = T.StructType([T.StructField("rule_name", S), T.StructField("rule_value", S)])

NETWORK_CITY_SCHEMA = T.StructType([
    T.StructField("city", S), T.StructField("region", S), T.StructField("latitude", D),
    T.StructField("longitude", D), T.StructField("tier", I), T.StructField("is_hub", T.BooleanType()),
])

DISRUPTION_SCHEMA = T.StructType([
    T.StructField("region", S), T.StructField("kind", S),
    T.StructField("start_date", T.DateType()), T.StructField("end_date", T.DateType()),
])

MILESTONE_EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()), T.StructField("lr_no", S), T.StructField("milestone", S),
    T.StructField("event_ts", TS), T.StructField("received_ts", TS), T.StructField("source", S),
    T.StructField("destination", S), T.StructField("main_hub", S), T.StructField("via", S),
    T.StructField("weight_kg", D), T.StructField("remark", S),
])

SHIPMENT_SCHEMA = T.StructType([
    T.StructField(name, typ) for name, typ in [
        ("shipment_id", S), ("order_id", S), ("customer_id", S), ("origin_city", S), ("origin_region", S),
        ("destination_city", S), ("destination_region", S), ("origin_warehouse", S),
        ("destination_warehouse", S), ("shipping_mode", S), ("carrier", S), ("service_type", S),
        ("package_type", S), ("package_weight", D), ("package_volume", D), ("order_date", TS),
        ("pickup_date", TS), ("expected_delivery_date", TS), ("actual_delivery_date", TS),
        ("promised_delivery_days", I), ("actual_delivery_days", D), ("distance_km", D),
        ("warehouse_processing_time_hours", D), ("pickup_delay_hours", D), ("transit_time_hours", D),
        ("sorting_time_hours", D), ("last_mile_time_hours", D), ("number_of_handoffs", I),
        ("weather_condition", S), ("traffic_level", S), ("holiday_flag", I), ("weekend_flag", I),
        ("peak_season_flag", I), ("vehicle_availability", S), ("driver_availability", S),
        ("warehouse_capacity_utilization", D), ("eway_bill_delay_hours", D), ("strike_disruption_flag", I),
        ("cod_flag", I), ("monsoon_disruption_flag", I), ("payment_status", S), ("address_quality", S),
        ("customer_priority", S), ("delay_flag", I), ("delay_hours", D), ("delay_category", S),
        ("delay_reason", S),
    ]
])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_consignments_as_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consignments with the declared schema and all their NULLs."""
    return _read(spark, table_path(data_dir, "consignments"), CONSIGNMENT_SCHEMA)


def read_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consignments with the declared schema; NULL reason and remarks read as empty text."""
    return read_consignments_as_stored(spark, data_dir).fillna("", subset=REMARK_COLUMNS)


def read_route_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route targets, one row per (source, destination); a repeated route would multiply consignments
    in the join, so the plan fails on it instead."""
    raw = _read(spark, table_path(data_dir, "route_targets"), ROUTE_TARGET_SCHEMA)
    return route_targets_checked(raw)


def route_targets_checked(raw: DataFrame) -> DataFrame:
    """One row per route; the plan fails if a route stands in more than one row."""
    grouped = raw.groupBy("source", "destination").agg(
        F.count(F.lit(1)).alias("_n"), F.min("target_days").alias("_days"), F.min("target_service_pct").alias("target_service_pct"))
    return grouped.select(
        "source", "destination",
        F.when(F.col("_n") > 1,
               F.raise_error(F.concat(F.lit("route_targets repeats route "), F.col("source"),
                                      F.lit(" -> "), F.col("destination"))).cast("int"))
        .otherwise(F.col("_days")).alias("target_days"),
        "target_service_pct",
    )


def read_target_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "target_edits"), TARGET_EDIT_SCHEMA)


def read_service_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "service_rules"), SERVICE_RULE_SCHEMA)


def read_network_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "network_cities"), NETWORK_CITY_SCHEMA)


def read_disruption_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "disruption_windows"), DISRUPTION_SCHEMA)


def read_milestone_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, table_path(data_dir, "milestone_events"), MILESTONE_EVENT_SCHEMA)


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipments as received (duplicates, aliases, NULLs and outliers included)."""
    return _read(spark, table_path(data_dir, "shipments"), SHIPMENT_SCHEMA)
