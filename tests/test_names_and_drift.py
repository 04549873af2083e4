"""Name proposals against comparing all pairs, and drift against recomputed shares; names are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from lanes.operators.drift import feature_drift
from lanes.operators.names import name_proposals


def one_apart(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_proposals_equal_those_of_all_pairs(spark):
    draw = np.random.default_rng(4)
    names = ["".join(draw.choice(list("abé "), draw.integers(0, 6))) for _ in range(600)] + ["Müller  Söhne", " müller söhne ", "Muller Söhne", None]
    counts = Counter(" ".join(n.lower().split()) for n in names if n is not None)
    expected = {}
    for name, entries in counts.items():
        best = min(((-n, other) for other, n in counts.items() if n > entries and one_apart(name, other)), default=(None, None))
        expected[name] = (entries, best[1], best[0] and -best[0])
    got = {r.name: tuple(r)[1:] for r in name_proposals(spark.createDataFrame([(n,) for n in names], "customer string"), "customer").collect()}
    assert got == expected and got["muller söhne"] == (1, "müller söhne", 2)


def test_drift_equals_recomputed_shares(spark):
    draw = np.random.default_rng(8)
    month = lambda k: dt.date(2026, 1 + k, 1)
    rows = [(month(k), float(draw.integers(0, 9) + k), None if k == 1 else 1.5, "abc"[draw.integers(3) * (k != 2)]) for k in draw.integers(0, 4, 300).tolist()]
    table = spark.createDataFrame(rows, "month date, size double, gaps double, label string")
    got = {(r.month, r.feature): r.drift for r in feature_drift(table, "month", ["size", "gaps"], ["label"]).collect()}
    assert len(got) == 9 and got[month(1), "gaps"] is None and got[month(2), "gaps"] == 0
    for k in (1, 2, 3):
        now, before = [r for r in rows if r[0] == month(k)], [r for r in rows if r[0] < month(k)]
        up_to = lambda part, v: sum(r[1] <= v for r in part) / len(part)
        share = lambda part, v: sum(r[3] == v for r in part) / len(part)
        assert got[month(k), "size"] == pytest.approx(max(abs(up_to(now, v) - up_to(before, v)) for v in range(13)))
        assert got[month(k), "label"] == pytest.approx(sum(abs(share(now, v) - share(before, v)) for v in "abc") / 2)
    assert feature_drift(table.limit(0), "month", ["size"], ["label"]).collect() == []
