"""Per-consignment service fields: route targets, actual days, delayed / on-track flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.config import DEFAULT_RULES, Rules

NO_REASON = "Not recorded"
ROUTE_ARROW = " → "


def ntz(ts: dt.datetime) -> Column:
    """Zone-less timestamp literal."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_lit(d: dt.date) -> Column:
    return F.lit(d.isoformat()).cast("date")


def route_col(source: str = "source", destination: str = "destination") -> Column:
    return F.concat(F.col(source), F.lit(ROUTE_ARROW), F.col(destination))


def attach_targets(cons: DataFrame, targets: DataFrame, rules: Rules = DEFAULT_RULES,
                   mode: str = "benchmark", value: int | None = None) -> DataFrame:
    """Left-join route targets; routes without a target get the rule defaults.

    mode 'benchmark' uses the route's days, 'fixed' one constant ``value`` for every
    route, 'offset' the route's days plus ``value`` but never below one day.
    The percentage always comes from the route (or the default).
    """
    joined = cons.join(targets, ["source", "destination"], "left")
    days = F.coalesce(F.col("target_days"), F.lit(rules.default_target_days))
    if mode == "fixed":
        days = F.lit(int(value))
    elif mode == "offset":
        days = F.greatest(F.lit(1), days + F.lit(int(value)))
    elif mode != "benchmark":
        raise ValueError(f"unknown target mode {mode!r}")
    return joined.withColumns({
        "target_days": days.cast("int"),
        "target_service_pct": F.coalesce(F.col("target_service_pct"),
                                         F.lit(float(rules.default_target_pct))),
    })


def actual_days_col(asof: dt.datetime) -> Column:
    """Calendar days from booking date to delivery date, or to the snapshot date while open."""
    end = F.coalesce(F.to_date("delivery_dt"), date_lit(asof.date()))
    return F.datediff(end, F.to_date("booking_dt"))


def with_service_fields(df: DataFrame, asof: dt.datetime) -> DataFrame:
    """Add delivered, actual_days, delayed, on_track, delay_days, weight_t, route, booking_date
    and delay_reason_disp to a frame that already carries target_days."""
    actual = actual_days_col(asof)
    delayed = F.coalesce(actual > F.col("target_days"), F.lit(False))
    reason = F.col("delay_reason")
    return df.withColumns({
        "route": route_col(),
        "delivered": F.col("delivery_dt").isNotNull(),
        "actual_days": actual,
        "delayed": delayed,
        "on_track": ~delayed,
        "delay_days": F.greatest(F.lit(0), actual - F.col("target_days")),
        "weight_t": F.col("weight_kg") / F.lit(1000.0),
        "booking_date": F.to_date("booking_dt"),
        "delay_reason_disp": F.when(F.coalesce(reason, F.lit("")) == "", F.lit(NO_REASON)).otherwise(reason),
    })


def prepare(cons: DataFrame, targets: DataFrame, asof: dt.datetime, rules: Rules = DEFAULT_RULES,
            mode: str = "benchmark", value: int | None = None) -> DataFrame:
    """Consignments with targets and service fields: the frame every service report starts from."""
    return with_service_fields(attach_targets(cons, targets, rules, mode, value), asof)


PREPARED_COLUMNS = [
    "lr_no", "route", "target_days", "target_service_pct", "delivered", "actual_days", "delayed",
    "on_track", "delay_days", "weight_t", "booking_date", "delay_reason_disp",
]
