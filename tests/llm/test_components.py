"""Connected components of small graphs."""

from __future__ import annotations

import pytest

from lanes.llm.components import connected_components


@pytest.fixture
def many_parts(spark):
    """Shuffles have many parts, which stay apart."""
    conf = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_few_links_are_kept_in_few_parts(spark, many_parts):
    chains = [(10 * k + i, 10 * k + i + 1) for k in range(20) for i in range(6)]
    found = connected_components(spark.createDataFrame(chains, "a long, b long"))
    assert found.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism < 40
    groups = {}
    for node, component in found.collect():
        groups.setdefault(component, set()).add(node)
    assert sorted(map(sorted, groups.values())) == [[10 * k + i for i in range(7)] for k in range(20)]
