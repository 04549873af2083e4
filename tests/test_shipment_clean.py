"""Shipment cleaning against a brute-force pandas version of the same steps."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from lanes.operators import shipment_clean as sc
from lanes.sources.tables import read_shipments


def _canon(s: pd.Series, aliases: dict[str, str]) -> pd.Series:
    t = s.str.strip()
    return t.map(lambda v: aliases.get(v.lower(), v) if isinstance(v, str) else v)


def _mode(s: pd.Series):
    counts = s.dropna().value_counts()
    if counts.empty:
        return "Unknown"
    top = counts[counts == counts.max()].index
    return sorted(top)[0]


def brute_clean(raw: pd.DataFrame) -> pd.DataFrame:
    d = raw.drop_duplicates()
    d = d.sort_values(["shipment_id", "order_date"], na_position="last").drop_duplicates("shipment_id")
    d = d.copy()
    for c in ("origin_city", "destination_city"):
        d[c] = _canon(d[c], sc.CITY_ALIASES)
    d["carrier"] = _canon(d["carrier"], sc.CARRIER_ALIASES)
    for c, (lo, hi) in sc.BOUNDS.items():
        d.loc[~d[c].between(lo, hi), c] = np.nan
    for c in sc.MEDIAN_IMPUTED:
        d[c] = d[c].fillna(d[c].median())
    for c in sc.MODE_IMPUTED:
        d[c] = d[c].fillna(_mode(d[c]))
    d = d[d["order_date"].notna() & d["expected_delivery_date"].notna()].copy()
    hours = sum(d[c] for c in sc.COMPONENT_HOURS)
    d["actual_delivery_date"] = d["actual_delivery_date"].fillna(d["pickup_date"] + pd.to_timedelta(hours, unit="h"))
    raw_delay = (d["actual_delivery_date"] - d["expected_delivery_date"]).dt.total_seconds() / 3600
    d["delay_flag"] = (raw_delay > 0).astype(int)
    d["delay_hours"] = np.where(raw_delay.isna(), np.nan, np.round(np.maximum(raw_delay, 0), 2))
    d.loc[d["delay_flag"] == 0, "delay_category"] = "On Time"
    return d


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/shipments.parquet")
    expected = brute_clean(raw).set_index("shipment_id").sort_index()
    got = sc.clean(read_shipments(spark, data_dir)).toPandas().set_index("shipment_id").sort_index()
    assert list(got.index) == list(expected.index)
    for c in ["origin_city", "destination_city", "carrier", "weather_condition", "traffic_level",
              "customer_priority", "delay_flag", "delay_category"]:
        assert (got[c].fillna("<null>").astype(str) == expected[c].fillna("<null>").astype(str)).all(), c
    for c in ["package_weight", "package_volume", "distance_km", "delay_hours"]:
        np.testing.assert_allclose(got[c].astype(float), expected[c].astype(float), rtol=1e-9, atol=1e-9,
                                   equal_nan=True, err_msg=c)


def test_cleaned_has_no_duplicates_or_aliases(spark, sf001):
    got = sc.clean(read_shipments(spark, sf001)).toPandas()
    assert got["shipment_id"].is_unique
    carriers = set(got["carrier"].dropna())
    assert not carriers & {"carrier a", "carrier-a", "Carrier-A", "carrier b", "carrier_b", "Carrier_B", "carrier c"}
    assert all(v == v.strip() for v in carriers)
    assert got["package_weight"].le(100).all() and got["distance_km"].le(6000).all()


def _r(x, n=2):
    return float(np.round(x, n)) if x is not None and not pd.isna(x) else None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_shipment_analytics_match_brute_force(spark, request, folder):
    from lanes.operators import shipment_analysis as sa
    data_dir = request.getfixturevalue(folder)
    d = brute_clean(pd.read_parquet(f"{data_dir}/shipments.parquet"))
    ships = sc.clean(read_shipments(spark, data_dir))

    k = sa.kpis(ships).first()
    late = d[d["delay_flag"] == 1]
    assert k.total == len(d) and k.delayed == int(d["delay_flag"].sum())
    assert k.delay_rate == _r(100 * d["delay_flag"].mean())
    assert k.median_delay_hours == _r(late["delay_hours"].median())
    assert k.avg_delivery_days == _r(d["actual_delivery_days"].mean())

    causes = {r.delay_category: (r.shipments, r.total_delay_hours) for r in sa.delay_by_cause(ships).collect()}
    exp = late.groupby("delay_category").agg(n=("delay_flag", "size"), h=("delay_hours", "sum"))
    assert causes == {c: (int(r.n), _r(r.h, 1)) for c, r in exp.iterrows()}

    routes = {(r.origin_city, r.destination_city): (r.shipments, r.delay_rate_pct, r.avg_delay_hours)
              for r in sa.route_performance(ships).collect()}
    exp = d.groupby(["origin_city", "destination_city"]).agg(
        n=("delay_flag", "size"), rate=("delay_flag", "mean"), h=("delay_hours", "mean"))
    assert set(routes) == set(exp.index)
    for key, r in exp.iterrows():
        n, rate, hours = routes[key]
        assert n == int(r.n) and rate == _r(100 * r.rate)
        # a mean summed in another order may round one unit apart at a .xx5 boundary
        assert (hours is None and pd.isna(r.h)) or abs(hours - _r(r.h)) <= 0.0100001, key

    carriers = {r.carrier: (r.shipments, r.delay_rate_pct, r.sufficient_sample)
                for r in sa.carrier_performance(ships).collect()}
    exp = d.groupby("carrier").agg(n=("delay_flag", "size"), rate=("delay_flag", "mean"))
    assert carriers == {c: (int(r.n), _r(100 * r.rate), bool(r.n >= 200)) for c, r in exp.iterrows()}
