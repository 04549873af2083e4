"""Whether a month's rows still resemble those of all earlier months, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanes.functions.order import running_totals


def _per_month(counts: DataFrame, months: list, distance) -> DataFrame:
    """(month, feature, drift) from columns m0, m1, ... with each month's count per feature and value.

    `distance` turns the difference of both shares at a value into an aggregate.
    """
    totals = counts.groupBy("feature").agg(*[F.sum(f"n{k}").alias(f"t{k}") for k in range(len(months))])
    both = counts.join(totals, "feature")
    drifts = []
    for k in range(1, len(months)):
        earlier, every = (sum((F.col(f"{c}{j}") for j in range(1, k)), F.col(f"{c}0")) for c in "mt")
        # Without values on either side a share is null, and so is the drift.
        share = lambda n, total: n / F.when(total > 0, total)
        drifts.append(distance(F.abs(share(F.col(f"m{k}"), F.col(f"t{k}")) - share(earlier, every))).alias(f"d{k}"))
    wide = both.groupBy("feature").agg(*drifts)
    rows = F.explode(F.array(*[F.struct(F.lit(months[k]).alias("month"), F.col(f"d{k}").alias("drift")) for k in range(1, len(months))]))
    return wide.select("feature", rows.alias("r")).select("r.month", "feature", "r.drift")


def feature_drift(rows: DataFrame, month: str, measures: list[str], labels: list[str]) -> DataFrame:
    """Drift of each feature in each month but the first: from 0, as before, to 1, nothing in common.

    For `measures` it is the largest difference of the shares of rows up to a value, over all values; for `labels` half
    the sum of differences of the shares of each value. Missing values are left out. Rows are counted once per value
    and month; what follows works on these counts.
    """
    months = [r[0] for r in rows.select(month).distinct().orderBy(month).collect()]
    if len(months) < 2:
        return rows.sparkSession.createDataFrame([], "month date, feature string, drift double")
    values = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(c in measures).alias("ordered"),
                 (F.col(c).cast("double") if c in measures else F.lit(None).cast("double")).alias("number"),
                 (F.lit(None).cast("string") if c in measures else F.col(c).cast("string")).alias("label")) for c in [*measures, *labels]]))
    counted = rows.select(F.col(month).alias("_month"), values.alias("v")).select("_month", "v.*")
    valued = F.col("number").isNotNull() | F.col("label").isNotNull()
    counts = counted.groupBy("feature", "ordered", "number", "label").agg(
        *[F.count(F.when(valued & (F.col("_month") == F.lit(m)), 1)).alias(f"n{k}") for k, m in enumerate(months)])
    steps = running_totals(counts.filter("ordered and number is not null"), ["feature"], [F.col("number")], {f"m{k}": F.col(f"n{k}") for k in range(len(months))})
    shares = counts.filter("not ordered").withColumns({f"m{k}": F.col(f"n{k}") for k in range(len(months))})
    found = _per_month(steps, months, F.max).unionByName(_per_month(shares, months, lambda d: F.sum(d) / 2))
    every = rows.sparkSession.createDataFrame([(m, c) for m in months[1:] for c in [*measures, *labels]], "month date, feature string")
    return every.join(found, ["month", "feature"], "left")
