"""Consignment service jobs.  Each takes (spark, data_dir) — the folder holding the
consignment tables — and returns the report as a DataFrame.

The parameters a dashboard user would choose (date ranges, filters, the consignor of a
drill-down, the lookup query) are fixed here to the standard report settings; the
operator functions in ``lanes.operators`` take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanes.config import DEFAULT_RULES, SNAPSHOT
from lanes.operators import (delay_reports, disruptions, enrich, hub_paths, hub_reports, live_reports, network, period_reports, rolling,
                             service_reports, stages, suggest, validate)
from lanes.operators import delivery_forecast as forecast
from lanes.operators.summary import summarize, summarize_overall
from lanes.sources import store
from lanes.sources.published import published
from lanes.sources.tables import (read_consignments, read_consignments_as_stored, read_disruption_windows, read_network_cities, read_route_targets,
                                  read_service_rules, read_target_edits, route_targets_checked)

ASOF = SNAPSHOT
SENSITIVITY_DAYS = list(range(2, 11))
PIVOT_DAYS = list(range(2, 7))
KEY_CONSIGNOR = "Calloway Bulk Movers Pvt Ltd"


def _cons(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_consignments(spark, data_dir)


def _prepared(spark: SparkSession, data_dir: str, mode: str = "benchmark", value: int | None = None) -> DataFrame:
    return enrich.prepare(_cons(spark, data_dir), read_route_targets(spark, data_dir), ASOF, DEFAULT_RULES, mode, value)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared consignments with delay points; medians over the whole unfiltered table."""
    cons = _cons(spark, data_dir)
    prepared = enrich.prepare(cons, read_route_targets(spark, data_dir), ASOF)
    return stages.with_delay_points(prepared, stages.route_stage_medians(cons), ASOF)


def _with_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    cons = _cons(spark, data_dir)
    return stages.with_delay_points(cons, stages.route_stage_medians(cons), ASOF)


# ---- configuration and reference -------------------------------------------------

def routes_furthest_from_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes furthest below and the ten furthest above their service target."""
    return service_reports.furthest_from_target(_prepared(spark, data_dir), DEFAULT_RULES.min_route_volume)


def route_stage_medians_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage medians per route and booking month, to see how stage norms drift."""
    return stages.route_stage_medians_by_month(_cons(spark, data_dir))


def save_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies the target edits and saves every version of the targets, for reports on any time.

    Without a route target table, the network's default targets are saved and edited instead.
    """
    try:
        stored = read_route_targets(spark, data_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = targets_reset(spark, data_dir)
    return published(spark, "target_history", data_dir).publish(network.target_versions(stored, read_target_edits(spark, data_dir)))


def saved_targets(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """The targets saved last, as they stand after all edits or as they stood at a time."""
    versions = published(spark, "target_history", data_dir).read(
        "source string, destination string, version int, valid_from timestamp_ntz, valid_to timestamp_ntz, target_days int, target_service_pct double")
    if versions is None:
        raise LookupError(f"no targets are saved for {data_dir}")
    held = F.col("valid_to").isNull()
    if at is not None:
        held = F.coalesce(F.col("valid_from") <= enrich.ntz(at), F.lit(True)) & (held | (F.col("valid_to") > enrich.ntz(at)))
    return versions.filter(held).select("source", "destination", "target_days", "target_service_pct")


def targets_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply target edits onto the route target table and save it as a new version."""
    save_targets(spark, data_dir)
    return saved_targets(spark, data_dir)


def target_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each route's target, and how the consignments booked under it did."""
    return network.version_service(save_targets(spark, data_dir), _prepared(spark, data_dir))


def service_under_saved_targets(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Service per route under the targets saved last, or under those of a past time, and the stored rules."""
    rules = network.rules_from_table(read_service_rules(spark, data_dir))
    return summarize(enrich.prepare(_cons(spark, data_dir), saved_targets(spark, data_dir, at), ASOF, rules), ["source", "destination", "route"])


def route_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hub, via, distance, standard hours and default targets of every ordered pair of cities."""
    return network.route_reference(read_network_cities(spark, data_dir))


def targets_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the target table from network defaults and save it as a new version."""
    ref = network.route_reference(read_network_cities(spark, data_dir))
    fresh = network.coerce_targets(ref.select("source", "destination", "target_days", "target_service_pct"))
    return store.write_and_read(spark, route_targets_checked(fresh), "route_targets")


def service_current_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service per route under the edited route targets and the stored rules."""
    save_targets(spark, data_dir)
    return service_under_saved_targets(spark, data_dir)


def route_target_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest target days at which each busy route would reach its target percentage."""
    return service_reports.target_proposal(_prepared(spark, data_dir), DEFAULT_RULES.min_route_volume)


def effective_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.effective_rules(spark, read_service_rules(spark, data_dir))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.filter_options(_prepared(spark, data_dir))


def data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.data_dictionary(read_consignments_as_stored(spark, data_dir))


def prepare_consignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the prepared consignment table (partitioned by booking month) and return it."""
    prepared = _prepared(spark, data_dir).withColumn("booking_month", F.date_format("booking_date", "yyyy-MM"))
    written = store.write_and_read(spark, prepared.select(*enrich.PREPARED_COLUMNS, "booking_month"),
                                   "prepared_consignments", partition_by=["booking_month"])
    return written.select(*enrich.PREPARED_COLUMNS)


def faster_hub_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route, the path through the hubs that would be fastest by observed times, against today's."""
    return hub_paths.faster_hub_paths(_cons(spark, data_dir))


def delivery_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each open consignment will probably be delivered, and how late."""
    return forecast.delivery_forecast(_prepared(spark, data_dir), ASOF)


# ---- journey stages ------------------------------------------------------------------

def stage_delay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_medians(spark, data_dir).select("lr_no", "delay_point", "delay_point_hours")


def route_stage_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.route_stage_medians(_cons(spark, data_dir))


def route_stage_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stages.route_stage_medians_approx(_cons(spark, data_dir)).select(
        "source", "destination", *[f"s{k}_med" for k in range(1, 7)])


def stage_norms_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual stage hours per route over the latest 13 weeks, week by week, from summaries saved for each booking day."""
    cons = _cons(spark, data_dir)
    saved = published(spark, "stage_summaries", data_dir).publish(rolling.stage_summaries(cons))
    return rolling.weekly_stage_norms(saved, cons.agg(F.to_date(F.max("booking_dt"))).scalar())


def stage_norms_between(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Usual stage hours per route of consignments booked from `first` to `last`, from the summaries saved last."""
    saved = published(spark, "stage_summaries", data_dir).read(
        "day date, source string, destination string, stage string, completed long, hours binary")
    if saved is None:
        raise LookupError(f"no stage summaries are saved for {data_dir}")
    return rolling.stage_norms(saved.filter(F.col("day").between(enrich.date_lit(first), enrich.date_lit(last))))


def journey_disruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consignments under way while a strike or monsoon held in their regions, and for how long."""
    return disruptions.journey_disruptions(_cons(spark, data_dir), read_network_cities(spark, data_dir), read_disruption_windows(spark, data_dir), ASOF)


def stage_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.stage_delay_summary(_points(spark, data_dir))


def reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.reason_summary(_points(spark, data_dir))


def reason_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.reason_by_point(_points(spark, data_dir))


def prehub_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.prehub_reasons(_points(spark, data_dir))


def delayed_lr_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.delayed_lr_list(_points(spark, data_dir))


def route_delay_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """From routes furthest below target to their delay points and delayed consignments."""
    narrow = _points(spark, data_dir).select(*delay_reports.ROUTE_DRILLDOWN_INPUTS)
    return delay_reports.route_delay_drilldown(store.write_and_read(spark, narrow, "route_drilldown_inputs"))


def lr_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.lr_journey(_with_medians(spark, data_dir))


def stage_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return delay_reports.stage_segments(_with_medians(spark, data_dir), ASOF)


def worst_places_with_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.worst_places_with_point(_points(spark, data_dir))


def suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report scans its input four times, so the narrow input is written once and re-read."""
    narrow = _points(spark, data_dir).select(*suggest.INPUT_COLUMNS)
    return suggest.suggestions(store.write_and_read(spark, narrow, "suggestion_inputs"))


# ---- service summaries ---------------------------------------------------------------

def service_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize_overall(_prepared(spark, data_dir))


def service_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.service_by_place(_prepared(spark, data_dir))


def service_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(_prepared(spark, data_dir), ["business"])


def service_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.service_by_route(_prepared(spark, data_dir))


def filtered_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service by source after the standard dashboard filter set."""
    kept = service_reports.apply_filters(
        _prepared(spark, data_dir),
        date_range=(dt.date(2026, 4, 1), dt.date(2026, 6, 30)),
        dims={"business": ["Parcel", "Express Cargo"]},
        target_days=[2, 3, 4],
        lr_query="cn00 , 7 x9",
    )
    return summarize(kept, ["source"])


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.status_counts(_cons(spark, data_dir))


def lr_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.lr_lookup(_cons(spark, data_dir), "cn0000000123 ")


def customer_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.customer_drilldown(_prepared(spark, data_dir), KEY_CONSIGNOR)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service of every consignor and consignee; their delayed consignments are saved as table customer_delays."""
    store.write_version(spark, delay_reports.customer_delays(_points(spark, data_dir)), "customer_delays")
    return service_reports.customer_profiles(_prepared(spark, data_dir))


def customer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.customer_ranking(_prepared(spark, data_dir), DEFAULT_RULES.min_route_volume)


def target_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.sensitivity(_cons(spark, data_dir), ASOF, SENSITIVITY_DAYS)


def target_sensitivity_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.sensitivity(_cons(spark, data_dir), ASOF, SENSITIVITY_DAYS, F.col("business"))


def service_fixed_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(_prepared(spark, data_dir, "fixed", 4), ["source"])


def service_offset_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarize(_prepared(spark, data_dir, "offset", -1), ["source"])


def service_by_target_days_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.service_by_target_days_pivot(_cons(spark, data_dir), ASOF, PIVOT_DAYS)


def variation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.variation_matrix(_prepared(spark, data_dir))


def delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.delay_ranking(_prepared(spark, data_dir))


def target_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.target_group_performance(_prepared(spark, data_dir))


def via_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.via_frequency(_prepared(spark, data_dir))


def destination_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.destination_delivery(_prepared(spark, data_dir))


# ---- periods -----------------------------------------------------------------------------

def period_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports.period_summary(_prepared(spark, data_dir), "weekly")


def period_ten_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports.period_summary(_prepared(spark, data_dir), "ten_day")


def period_fifteen_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports.period_summary(_prepared(spark, data_dir), "fifteen_day")


def period_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports.period_summary(_prepared(spark, data_dir), "monthly")


def period_financial_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_reports.period_summary(_prepared(spark, data_dir), "financial_year")


def month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return service_reports.month_pivot(_prepared(spark, data_dir))


def compare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """September 2026 against August 2026, by source."""
    cur = period_reports.day_range(dt.date(2026, 9, 1), dt.date(2026, 9, 30))
    prev = period_reports.day_range(dt.date(2026, 8, 1), dt.date(2026, 8, 31))
    return period_reports.compare_slices(_prepared(spark, data_dir), cur, prev, ["source"])


def compare_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, prev = period_reports.month_over_month(ASOF)
    return period_reports.compare_slices(_prepared(spark, data_dir), period_reports.day_range(*cur),
                                         period_reports.day_range(*prev))


def compare_last_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    cur, prev = period_reports.last_n_days(ASOF, 30)
    return period_reports.compare_slices(_prepared(spark, data_dir), period_reports.day_range(*cur),
                                         period_reports.day_range(*prev), ["source"])


# ---- validation and snapshots ----------------------------------------------------------

def consignment_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule violations, written to a quarantine table version and returned from it."""
    bad = validate.violations(_cons(spark, data_dir), ASOF)
    return store.write_and_read(spark, bad, "consignment_quarantine")


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    rewound = validate.rewind(_cons(spark, data_dir), dt.datetime(2026, 6, 30, 18, 0))
    return rewound.select("lr_no", "hub_receipt_dt", "hub_dispatch_dt", "dest_arrival_dt", "delivery_dt", "status")


# ---- main hub ----------------------------------------------------------------------------

def _moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_movement(_cons(spark, data_dir), ASOF)


def hub_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _moves(spark, data_dir).select(*hub_reports.HUB_MOVEMENT_COLUMNS)


def hub_summary_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_summary(_moves(spark, data_dir), "main_hub")


def hub_summary_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_summary(_moves(spark, data_dir), "source")


def hub_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_ageing(_moves(spark, data_dir))


def hub_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_kpis(_moves(spark, data_dir))


def hub_pending_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return hub_reports.hub_pending_list(_moves(spark, data_dir))


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open and overdue consignments per main hub at the end of each day."""
    return hub_reports.backlog_by_day(_prepared(spark, data_dir), ASOF)


# ---- live operations -------------------------------------------------------------------

def live_daily_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.daily_booking(_cons(spark, data_dir), ASOF)


def live_bookings_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.bookings_by_hour(_cons(spark, data_dir), ASOF)


def live_lag_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.lag_lead(_prepared(spark, data_dir), ASOF)


def live_target_achievement(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.target_achievement(_prepared(spark, data_dir), ASOF)


def live_godown_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.godown_stock(_cons(spark, data_dir), ASOF)


def live_hub_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.hub_movement_today(_cons(spark, data_dir), ASOF)


def live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return live_reports.live_kpis(_prepared(spark, data_dir), ASOF)
