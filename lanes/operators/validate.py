"""Consignment validation against the snapshot rules, status derivation and rewinding to an earlier snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanes.operators.enrich import ntz
from lanes.sources.tables import MILESTONE_COLUMNS

# Chain whose every milestone needs its predecessor (via milestones are optional).
REQUIRED_CHAIN = ["booking_dt", "collection_dt", "dispatch_dt", "hub_receipt_dt", "hub_dispatch_dt",
                  "dest_arrival_dt", "dest_received_dt", "delivery_dt"]
VIA_COLUMNS = ["via_arrival_dt", "via_dispatch_dt"]


def status_from_milestones(cols: dict[str, Column] | None = None) -> Column:
    """Status implied by the furthest milestone reached."""
    c = cols or {name: F.col(name) for name in MILESTONE_COLUMNS}
    return (F.when(c["delivery_dt"].isNotNull(), F.lit("Delivered"))
             .when(c["dest_received_dt"].isNotNull(), F.lit("Out for Delivery"))
             .when(c["dest_arrival_dt"].isNotNull(), F.lit("At Destination"))
             .when(c["via_dispatch_dt"].isNotNull() | c["via_arrival_dt"].isNotNull()
                   | c["hub_dispatch_dt"].isNotNull(), F.lit("In Transit"))
             .when(c["hub_receipt_dt"].isNotNull(), F.lit("At Main Hub"))
             .when(c["dispatch_dt"].isNotNull(), F.lit("Dispatched to Hub"))
             .when(c["collection_dt"].isNotNull(), F.lit("At Source Godown"))
             .otherwise(F.lit("Booked")))


def violations(cons: DataFrame, asof: dt.datetime) -> DataFrame:
    """One row per (lr_no, rule) broken; valid rows give nothing."""
    ts = {c: F.col(c) for c in MILESTONE_COLUMNS}
    out_of_order = []
    for i, c in enumerate(MILESTONE_COLUMNS[1:], start=1):
        before = [ts[x] for x in MILESTONE_COLUMNS[:i]]
        latest = F.greatest(*before) if len(before) > 1 else before[0]
        out_of_order.append(ts[c] < latest)
    for prev, cur in zip(REQUIRED_CHAIN, REQUIRED_CHAIN[1:]):
        out_of_order.append(ts[cur].isNotNull() & ts[prev].isNull())
    chain = F.exists(F.array(*[F.coalesce(x, F.lit(False)) for x in out_of_order]), lambda x: x)
    now = ntz(asof)
    rules = {
        "chain": chain,
        "via": (F.col("via") == "Direct") & (ts["via_arrival_dt"].isNotNull() | ts["via_dispatch_dt"].isNotNull()),
        "future": F.exists(F.array(*[F.coalesce(ts[c] > now, F.lit(False)) for c in MILESTONE_COLUMNS]), lambda x: x),
        "route": F.col("source") == F.col("destination"),
        "weight": (F.col("weight_kg") < 1) | (F.col("weight_kg") > 24000),
        "articles": F.col("articles") < 1,
        "freight": F.col("freight_amount") < 150,
        "status": F.col("status") != status_from_milestones(),
    }
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                                       for name, cond in rules.items()]))
    return cons.select("lr_no", F.explode(broken).alias("rule"))


def rewind(cons: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Consignments as they stood at ``snapshot``: later bookings dropped, milestones after it
    (or after a missing predecessor) blanked, status recomputed."""
    snap = ntz(snapshot)
    kept = cons.filter(F.col("booking_dt") <= snap)
    direct = F.col("via") == "Direct"
    new: dict[str, Column] = {}
    prev = None
    for c in MILESTONE_COLUMNS:
        cur = F.col(c)
        if prev is None:
            val = F.when(cur <= snap, cur)
        elif c in VIA_COLUMNS:
            val = F.when(~direct & new[prev].isNotNull() & (cur <= snap), cur)
        elif c == "dest_arrival_dt":
            pred = F.when(direct, new["hub_dispatch_dt"]).otherwise(new["via_dispatch_dt"])
            val = F.when(pred.isNotNull() & (cur <= snap), cur)
        else:
            val = F.when(new[prev].isNotNull() & (cur <= snap), cur)
        new[c] = val
        prev = c
    rewound = kept.withColumns(new)
    return rewound.withColumn("status", status_from_milestones())
