"""When open consignments will probably be delivered, judged by earlier ones that were held up as long."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import seconds_between
from lanes.functions.order import medians_above
from lanes.operators.enrich import ntz
from lanes.operators.stages import STAGES, completed_seconds


def delivery_forecast(prepared: DataFrame, asof: dt.datetime) -> DataFrame:
    """Expected delivery of each open consignment, and by how many days it will miss its target.

    Comparable are delivered consignments of the same route that took longer for the stage which the open one is in
    than it has been there. It should take their median time from the start of that stage to delivery. Where nothing
    is comparable, there is no forecast.
    """
    group = ["source", "destination", "stage"]
    now = F.coalesce(*[F.when(F.col(start).isNotNull(), F.struct(F.lit(name).alias("stage"), F.col(start).alias("since")))
                       for _, name, start, _ in reversed(STAGES)])
    waiting = prepared.filter("delivery_dt is null").select("lr_no", "source", "destination", "booking_date", "target_days", now.alias("now"))
    waiting = waiting.select("*", "now.*").withColumn("seconds", seconds_between(F.col("since"), ntz(asof)))
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), completed_seconds(k).alias("seconds"), seconds_between(F.col(start), F.col("delivery_dt")).alias("until"))
                       for k, name, start, _ in STAGES])
    done = prepared.filter("delivery_dt is not null").select("source", "destination", F.explode(stages).alias("s")).select("source", "destination", "s.*")
    asked = waiting.select(*group, "seconds").dropna()
    usual = medians_above(done.dropna(), asked, group, "seconds", "until")
    expected = F.col("since") + F.make_dt_interval(secs=F.floor("median").cast("decimal(18,6)"))
    late = F.datediff(F.to_date("expected_delivery"), "booking_date") - F.col("target_days")
    return waiting.join(usual, [*group, "seconds"], "left").withColumn("expected_delivery", expected).select(
        "lr_no", "stage", (F.col("seconds") / 3600.0).alias("hours_in_stage"), F.coalesce("rows", F.lit(0)).cast("long").alias("comparable"),
        "expected_delivery", F.when(late.isNotNull(), F.greatest(late, F.lit(0))).alias("late_days"))
