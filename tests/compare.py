"""Comparison of result rows."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def rows_equal(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> None:
    """Compare row lists (floats to 1e-6); unordered unless ``ordered``."""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), (ra, re_)
            else:
                assert x == y, (ra, re_)
