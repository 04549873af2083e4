"""Most-frequent values and dense ranks that stay bounded under skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def most_frequent(df: DataFrame, keys: list[str], value: Column, name: str) -> DataFrame:
    """Per ``keys``: the most frequent non-NULL ``value``, smallest value (code point) on ties.

    Counted per (keys, value) first — partial aggregation map-side — then the winner per
    key is a min over (-count, value) structs, so no group's values are ever held together.
    """
    counted = (df.select(*keys, value.alias("_v")).filter(F.col("_v").isNotNull())
                 .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_n")))
    best = counted.groupBy(*keys).agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v"))).alias("_b"))
    return best.select(*keys, F.col("_b.v").alias(name))


def dense_rank_values(df: DataFrame, col: str, name: str, ascending: bool = True,
                      partition: list[str] | None = None) -> DataFrame:
    """Dense rank of ``col`` computed over its distinct values only, then joined back.

    For a rounded percentage the distinct values are bounded (at most 20,001 for
    -100.00..100.00), so ranking them never sorts the full result in one task.
    """
    keys = list(partition or [])
    distinct = df.select(*keys, col).distinct()
    order = F.col(col).asc() if ascending else F.col(col).desc()
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    ranked = distinct.withColumn(name, F.dense_rank().over(w))
    return df.join(ranked, keys + [col], "left")
