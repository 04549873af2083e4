"""Each job that has reference SQL returns exactly what the SQL computes (DuckDB over the same files)."""

from __future__ import annotations

import duckdb
import pytest

from compare import rows_equal
from lanes.plans import consignment_jobs, shipment_jobs
from lanes.plans.reference_sql import reference_sql

TABLES = ["consignments", "route_targets", "shipments", "milestone_events", "network_cities", "target_edits", "disruption_windows"]


def _job(name):
    for mod in (consignment_jobs, shipment_jobs):
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    cols, expected = _duck(data_dir, reference_sql()[name])
    df = _job(name)(spark, data_dir)
    assert df.columns == cols, (df.columns, cols)
    rows_equal([tuple(r) for r in df.collect()], expected)
