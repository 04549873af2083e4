"""Route reference and default targets against a plain recomputation from the city table."""

from __future__ import annotations

import datetime as dt
import math
import shutil

import pytest

from lanes.operators import network
from lanes.plans import consignment_jobs


def expected_routes(cities):
    """(source, destination) -> (hub, via, km, hours, percentage, days), one route at a time."""

    def km(a, b):
        (p1, l1), (p2, l2) = (tuple(map(math.radians, cities[c][:2])) for c in (a, b))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 2 * 6371 * 1.25 * math.asin(math.sqrt(h))

    hubs = sorted(c for c, row in cities.items() if row[2])
    hub = {c: min(hubs, key=lambda h: (km(c, h), h)) for c in cities}
    for s in cities:
        for d in cities:
            if s == d:
                continue
            a, b, far = hub[s], hub[d], km(s, d)
            if a == b:
                via, line, extra = "Direct", max(km(a, d), 0.2 * far), 0
            else:
                via = "Millbrook" if far > 2000 and "Millbrook" not in (a, b) else b
                line, extra = km(a, via) + km(via, b) + km(b, d), 6
            hours = 40 + km(s, a) / 40 + line / 42 + extra
            pct = 92 if far < 600 else 90 if far < 1400 else 85
            yield (s, d), (a, via, round(far, 1), round(hours, 1), pct, max(1, math.ceil(hours / 24 * 1.1)))


def test_route_reference_matches_recomputation(spark, sf001):
    cities = {r.city: (r.latitude, r.longitude, r.is_hub) for r in spark.read.parquet(f"{sf001}/network_cities.parquet").collect()}
    expected = dict(expected_routes(cities))
    got = {(r.source, r.destination): tuple(r)[2:] for r in consignment_jobs.route_reference(spark, sf001).collect()}
    assert len(got) == 462 and got.keys() == expected.keys()
    for route, (hub, via, km, hours, pct, days) in got.items():
        e = expected[route]
        assert (hub, via, pct, days) == (e[0], e[1], e[4], e[5]), route
        assert (km, hours) == pytest.approx((e[2], e[3]), abs=1e-9), route
    saved = consignment_jobs.targets_reset(spark, sf001).collect()
    assert {(r.source, r.destination): (r.target_service_pct, r.target_days) for r in saved} == {k: v[4:] for k, v in expected.items()}


def test_long_routes_without_the_central_hub(spark):
    # Made up for the test: two hubs far apart, none of them the central one.
    cities = spark.createDataFrame([("A", 0.0, 0.0, True), ("B", 30.0, 30.0, True)], "city string, latitude double, longitude double, is_hub boolean")
    rows = network.route_reference(cities).collect()
    assert [(r.source, r.via) for r in sorted(rows)] == [("A", "B"), ("B", "A")] and all(r.target_days > 1 for r in rows)


def test_reports_read_the_targets_saved_before_them(spark, sf001, tmp_path):
    """Two edits made up for the test; the report finds the saved versions without the tables they came from."""
    data_dir = str(tmp_path)
    with pytest.raises(LookupError):
        consignment_jobs.saved_targets(spark, data_dir)
    routes = [("A", "B", 4, 90.0), ("B", "A", 3, 85.0)]
    spark.createDataFrame(routes, "source string, destination string, target_days int, target_service_pct double").write.parquet(f"{data_dir}/route_targets.parquet")
    edits = [("A", "B", 0, None, dt.datetime(2026, 3, 1)), ("A", "B", None, 120.0, dt.datetime(2026, 5, 1)), ("A", "A", 9, 9.0, dt.datetime(2026, 5, 1))]
    spark.createDataFrame(edits, "source string, destination string, target_days int, target_service_pct double, edited_at timestamp_ntz").write.parquet(f"{data_dir}/target_edits.parquet")
    consignment_jobs.save_targets(spark, data_dir)
    shutil.rmtree(tmp_path / "target_edits.parquet")
    held = lambda at=None: {(r.source, r.target_days, r.target_service_pct) for r in consignment_jobs.saved_targets(spark, data_dir, at).collect()}
    assert held() == {("A", 1, 100.0), ("B", 3, 85.0)}
    assert held(dt.datetime(2026, 2, 28)) == {("A", 4, 90.0), ("B", 3, 85.0)}
    assert held(dt.datetime(2026, 3, 1)) == {("A", 1, 90.0), ("B", 3, 85.0)}
