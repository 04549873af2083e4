"""The service summary: volume, on-track and delayed counts and percentages against target.

Every measure is computed from unrounded sums and means, then each double is rounded
to two decimals half-even.  One ``groupBy`` does all of it; partial aggregation runs
map-side, so a key holding a third of the rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.functions.num import count_if, rnd

MEETING = "Meeting target"
BELOW = "Below target"

SUMMARY_COLUMNS = [
    "volume", "delivered", "on_track", "delayed", "target_days", "target_pct", "weight_t",
    "avg_actual_days", "actual_pct", "variation_pct", "delay_pct", "variation_days", "status",
]


def summary_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("volume"),
        count_if(F.col("delivered")).alias("delivered"),
        count_if(F.col("on_track")).alias("on_track"),
        count_if(F.col("delayed")).alias("delayed"),
        F.avg("target_days").alias("_target_days"),
        F.avg("target_service_pct").alias("_target_pct"),
        F.sum("weight_kg").alias("_weight_kg"),
        F.avg(F.when(F.col("delivered"), F.col("actual_days"))).alias("_avg_actual_days"),
    ]


def status_col(variation_pct: Column) -> Column:
    return F.when(F.coalesce(variation_pct >= 0, F.lit(False)), F.lit(MEETING)).otherwise(F.lit(BELOW))


def finish_summary(agg: DataFrame, keys: list[str], extra: list[str] | None = None) -> DataFrame:
    """Derive percentages from the unrounded aggregates, then round; ``extra`` columns pass through."""
    vol = F.col("volume").cast("double")
    actual = F.lit(100.0) * F.col("on_track") / vol
    variation = actual - F.col("_target_pct")
    delay = F.lit(100.0) * F.col("delayed") / vol
    var_days = F.col("_avg_actual_days") - F.col("_target_days")
    return agg.select(
        *keys, "volume", "delivered", "on_track", "delayed",
        rnd(F.col("_target_days")).alias("target_days"),
        rnd(F.col("_target_pct")).alias("target_pct"),
        rnd(F.col("_weight_kg") / F.lit(1000.0)).alias("weight_t"),
        rnd(F.col("_avg_actual_days")).alias("avg_actual_days"),
        rnd(actual).alias("actual_pct"),
        rnd(variation).alias("variation_pct"),
        rnd(delay).alias("delay_pct"),
        rnd(var_days).alias("variation_days"),
        status_col(rnd(variation)).alias("status"),
        *(extra or []),
    )


def summarize(df: DataFrame, keys: list[str], extra_aggs: list[Column] | None = None) -> DataFrame:
    """Service summary per ``keys`` (rows with a NULL key are left out)."""
    names = list(keys)
    kept = df
    for k in names:
        kept = kept.filter(F.col(k).isNotNull())
    extra = list(extra_aggs or [])
    agg = kept.groupBy(*names).agg(*summary_aggs(), *extra)
    extra_names = agg.columns[len(names) + len(summary_aggs()):]
    return finish_summary(agg, names, extra_names)


def summarize_overall(df: DataFrame, scope: str = "Overall") -> DataFrame:
    """One-row summary of all rows (no row for an empty input)."""
    return summarize(df.withColumn("scope", F.lit(scope)), ["scope"])


def dimension_rows(dims: dict[str, Column]) -> Column:
    """Array of (dimension, value) structs, one per dimension, for a single-pass multi-dimension report."""
    return F.array(*[F.struct(F.lit(name).alias("dimension"), col.cast("string").alias("value"))
                     for name, col in dims.items()])


def explode_dimensions(df: DataFrame, dims: dict[str, Column]) -> DataFrame:
    """One row per input row and dimension, keyed (dimension, value); NULL values dropped."""
    return (df.withColumn("_dim", F.explode(dimension_rows(dims)))
              .withColumns({"dimension": F.col("_dim.dimension"), "value": F.col("_dim.value")})
              .drop("_dim")
              .filter(F.col("value").isNotNull()))


def summarize_dimensions(df: DataFrame, dims: dict[str, Column],
                         extra_aggs: list[Column] | None = None) -> DataFrame:
    """Service summary for several dimensions in one scan and one shuffle."""
    return summarize(explode_dimensions(df, dims), ["dimension", "value"], extra_aggs)
