"""Medians and running totals against sorted lists, with ties, missing values and columns without values."""

from __future__ import annotations

import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanes.functions.order import exact_medians, medians_above, running_totals


@pytest.mark.parametrize("n", [1, 2, 7, 5000, 5001])
def test_medians_equal_those_of_sorted_values(spark, n):
    draw = np.random.default_rng(n)
    columns = {"even": draw.random(n), "skewed": np.exp(9 * draw.standard_normal(n)), "ties": draw.integers(-2, 3, n).astype(float), "same": np.full(n, 4.0)}
    rows = [(*map(float, row), None) for row in zip(*columns.values())] + [(None,) * 5] * 3
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "none"])).repartition(5)
    # A coarse sketch leaves a wide range; the result must not depend on it.
    for accuracy in (20, 10_000):
        got = exact_medians(table, [*columns, "none"], accuracy).first()
        assert list(got) == [*(statistics.median(v) for v in columns.values()), None]


def test_running_totals_over_several_ranges(spark):
    rows = [(k % 7 // 6, k * 37 % 1000, k % 5) for k in range(1000)]
    got = running_totals(spark.createDataFrame(rows, "key int, place int, n int"), ["key"], [F.col("place").desc()], {"sum": F.col("n"), "rank": F.lit(1)})
    expected = []
    for key in (0, 1):
        total = 0
        for rank, row in enumerate(sorted((r for r in rows if r[0] == key), key=lambda r: -r[1]), 1):
            total += row[2]
            expected.append((*row, total, rank))
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_medians_above_equal_those_of_sorted_values(spark):
    draw = np.random.default_rng(5)
    # One key holds most rows; its values need three passes.
    rows = [("most" if k % 8 else "few", int(draw.integers(0, 40)), int(draw.integers(-9000, 9000))) for k in range(900)] + [("most", 39, 9000)] * 3
    asked = [(key, by) for key in ("most", "few", "none") for by in (-1, 0, 17, 38, 39)] + [("most", 17)]
    got = medians_above(spark.createDataFrame(rows, "key string, by long, value long"), spark.createDataFrame(asked, "key string, by long"), ["key"], "by", "value")
    above = {(key, by): [v for k, b, v in rows if k == key and b > by] for key, by in asked}
    assert sorted(map(tuple, got.collect())) == sorted((*k, len(v), statistics.median(v)) for k, v in above.items() if v)
