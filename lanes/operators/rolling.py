"""Figures of rolling date ranges from small daily summaries that can be merged.

A day's summary holds sketches: of stage hours for medians, of customers for distinct counts. The figures of any range
follow by merging the summaries of its days, without reading the table again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.functions.num import count_if
from lanes.operators.stages import STAGES, completed_seconds
from lanes.operators.summary import explode_dimensions

HOURS_SKETCH = 800      # at most about 0.5 % of the places off, exact for up to some hundred values
CUSTOMERS_SKETCH = 13   # 2**13 registers: a standard error of about 1 %


def rolling(summaries: DataFrame, keys: list[str], period: str, length: int, last: Column, merged: dict[str, Column], step: int = 1) -> DataFrame:
    """Aggregates over the `length` periods that end with each one up to `last`, for all keys with a summary among them.

    `period` is a date column whose values are `step` days apart.
    """
    days = lambda n: F.make_interval(days=F.lit(n))
    ends = F.sequence(F.col(period), F.least(F.date_add(period, (length - 1) * step), last), days(step))
    ranges = summaries.select(*keys, F.explode(ends).alias(period)).distinct()
    range_ = Window.partitionBy(*keys).orderBy(F.unix_date(period)).rangeBetween(-(length - 1) * step, 0)
    return ranges.join(summaries, [*keys, period], "left").select(period, *keys, *[c.over(range_).alias(name) for name, c in merged.items()])


# ---- usual stage hours -----------------------------------------------------------------

STAGE_KEYS = ["source", "destination", "stage"]


def stage_summaries(cons: DataFrame) -> DataFrame:
    """Per booking day, route and stage: completed stages and a sketch of their seconds."""
    stages = F.explode(F.array(*[F.struct(F.lit(name).alias("stage"), completed_seconds(k).alias("seconds")) for k, name, *_ in STAGES]))
    rows = cons.select(F.to_date("booking_dt").alias("day"), "source", "destination", stages.alias("s")).select("day", "source", "destination", "s.*")
    return rows.filter("seconds is not null").groupBy("day", *STAGE_KEYS).agg(
        F.count(F.lit(1)).alias("completed"), F.kll_sketch_agg_bigint("seconds", HOURS_SKETCH).alias("hours"))


def _median_hours(sketch: Column) -> Column:
    return F.kll_sketch_get_quantile_bigint(sketch, F.lit(0.5)) / F.lit(3600.0)


def stage_norms(summaries: DataFrame) -> DataFrame:
    """Usual hours of each stage of a route over all days in `summaries`; filter them by day for a date range."""
    merged = summaries.groupBy(*STAGE_KEYS).agg(F.sum("completed").alias("completed"), F.kll_merge_agg_bigint("hours", HOURS_SKETCH).alias("hours"))
    return merged.withColumn("median_hours", _median_hours(F.col("hours"))).drop("hours")


def weekly_stage_norms(summaries: DataFrame, last_day: Column, weeks: int = 13) -> DataFrame:
    """Usual hours over the `weeks` weeks that end with each week up to that of `last_day`."""
    monday = lambda day: F.trunc(day, "week")
    by_week = summaries.groupBy(monday(F.col("day")).alias("week_start"), *STAGE_KEYS).agg(
        F.sum("completed").alias("completed"), F.kll_merge_agg_bigint("hours", HOURS_SKETCH).alias("hours"))
    merged = {"completed": F.sum("completed"), "hours": F.kll_merge_agg_bigint("hours", HOURS_SKETCH)}
    norms = rolling(by_week, STAGE_KEYS, "week_start", weeks, monday(last_day), merged, step=7)
    return norms.withColumn("median_hours", _median_hours(F.col("hours"))).drop("hours")


# ---- customers with delayed shipments -----------------------------------------------------

def customer_summaries(shipments: DataFrame) -> DataFrame:
    """Per order day and overall, by carrier and by warehouse: shipments, delayed ones and sketches of their customers."""
    dims = {"Overall": F.lit("Overall"), "Carrier": F.col("carrier"), "Warehouse": F.col("origin_warehouse")}
    rows = explode_dimensions(shipments.select("*", F.to_date("order_date").alias("day")), dims)
    late = F.col("delay_flag") == 1
    return rows.groupBy("day", "dimension", "value").agg(
        F.count(F.lit(1)).alias("shipments"), count_if(late).alias("delayed"),
        F.hll_sketch_agg("customer_id", CUSTOMERS_SKETCH).alias("customers"),
        F.hll_sketch_agg(F.when(late, F.col("customer_id")), CUSTOMERS_SKETCH).alias("customers_hit"))


def customers_hit(summaries: DataFrame, last_day: Column, days: int = 30) -> DataFrame:
    """Different customers, and those with a delayed shipment, over the `days` days that end with each day."""
    counts, sketches = ["shipments", "delayed"], ["customers", "customers_hit"]
    merged = {c: F.sum(c) for c in counts} | {c: F.hll_union_agg(c) for c in sketches}
    found = rolling(summaries, ["dimension", "value"], "day", days, last_day, merged)
    return found.withColumns({c: F.hll_sketch_estimate(c) for c in sketches})
