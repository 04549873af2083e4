"""Medians and running totals of whole tables in which no task holds or sorts all values of a column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanes.sources import store

DIGIT_BITS = 5  # of a median that are found at once


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """One row with the median of each numeric column as a double, NULL where a column has no values.

    A sketch first finds a narrow range around each median. Values outside it then count as its nearer end, which
    leaves the median as it is, so `percentile` keeps a counter only for each value within the range.
    """
    margin = 3.0 / accuracy
    around = lambda c: F.percentile_approx(F.col(c).cast("double"), [0.5 - margin, 0.5 + margin], accuracy)
    ranges = df.agg(F.struct(*[around(c).alias(c) for c in columns])).scalar()
    within = lambda c: F.greatest(F.least(F.col(c).cast("double"), ranges[c][1]), ranges[c][0])
    return df.agg(*[F.percentile(F.when(F.col(c).isNotNull(), within(c)), 0.5).alias(c) for c in columns])


def running_totals(df: DataFrame, keys: list[str], order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """`df` with sums over the rows up to each one, in `order` within `keys`. The order must have no ties.

    Rows are dealt by ranges of the order and written. Each range is summed by itself, starting from the sum of the
    ranges before it.
    """
    spark = df.sparkSession
    ranged = df.withColumns({f"_{name}": c for name, c in totals.items()}).repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id())
    ranged = store.write_and_read(spark, ranged, "ranges")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy(*keys, "_range").agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in totals])
    starts = sums.select(*keys, "_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_start_{name}") for name in totals])
    up_to = Window.partitionBy(*keys, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.join(starts, [*keys, "_range"]).select(
        *df.columns, *[(F.col(f"_start_{name}") + F.sum(f"_{name}").over(up_to)).alias(name) for name in totals])


def medians_above(df: DataFrame, asked: DataFrame, keys: list[str], by: str, value: str) -> DataFrame:
    """For each distinct `keys` and `by` of `asked`: the rows of `df` with equal keys and a higher `by`, counted as
    `rows`, and the median of their `value`. Without such rows there is none. `by` and `value` are whole numbers.

    The median's digits are found from the highest down, each for all of `asked` at once: running counts, in descending
    order of `by`, tell how many of the rows above go on with each digit. Only rows that share the digits found so far
    are counted again, and no row meets another.
    """
    spark = df.sparkSession
    counts = store.write_and_read(spark, df.groupBy(*keys, by, value).agg(F.count("*").alias("_rows")), "values")
    least, most = counts.agg(F.min(value), F.max(value)).first()
    shifts = range(0, max(1, ((most or 0) - (least or 0)).bit_length()), DIGIT_BITS)
    digits = range(1 << DIGIT_BITS)
    left = asked.select(*keys, by).distinct().withColumns({"_found": F.lit(0).cast("long"), "_place": F.lit(None).cast("long"), "_all": F.lit(None).cast("long")})
    for shift in reversed(shifts):
        left = store.write_and_read(spark, left, "medians_sought")
        rest = F.col(value) - F.lit(least)
        rows = counts.withColumns({"_found": F.shiftright(rest, shift + DIGIT_BITS), "_digit": F.shiftright(rest, shift).bitwiseAND(F.lit(len(digits) - 1))})
        rows = rows.join(left.select(*keys, "_found").distinct(), [*keys, "_found"], "left_semi").groupBy(*keys, "_found", by, "_digit").agg(F.sum("_rows").alias("_rows"))
        both = left.unionByName(rows, allowMissingColumns=True)
        # Those who ask stand before the rows with the same `by`, which they do not count.
        placed = running_totals(both, [*keys, "_found"], [F.col(by).desc(), F.col("_digit").asc_nulls_first(), F.col("_place")],
                                {f"up_to_{d}": F.when(F.col("_digit") <= d, F.col("_rows")).otherwise(0) for d in digits})
        found = placed.filter("_digit is null").select(*keys, by, "_found", "_place", "_all", F.array(*[f"up_to_{d}" for d in digits]).alias("_up_to"))
        if shift == shifts[-1]:
            n = F.element_at("_up_to", -1)
            middle = F.array_distinct(F.array(F.floor((n + 1) / 2), F.floor(n / 2) + 1))
            found = found.withColumn("_all", n).filter("_all > 0").withColumn("_place", F.explode(middle))
        digit = F.size(F.filter("_up_to", lambda c: c < F.col("_place")))
        left = found.select(*keys, by, (F.col("_found") * len(digits) + digit).alias("_found"),
                            (F.col("_place") - F.coalesce(F.get("_up_to", digit - 1), F.lit(0))).alias("_place"), "_all")
    return left.groupBy(*keys, by).agg(F.max("_all").alias("rows"), (F.avg("_found") + F.lit(least)).alias("median"))
