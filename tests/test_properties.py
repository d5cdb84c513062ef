"""Properties: diffs replay, merges keep the spine, results do not depend on partitioning."""

from __future__ import annotations

import os

import pytest
from hypothesis import strategies as st

snapshots = st.dictionaries(st.sampled_from(list("abcdefgh")),
                            st.tuples(st.one_of(st.none(), st.sampled_from(["x", "y"])),
                                      st.one_of(st.none(), st.integers(0, 2))), max_size=8)


def test_wide_table_keeps_the_spine(spark, data_root):
    from corpflow.plans.risk_table import risk_indicator_table

    sf = os.path.join(data_root, "sf0.001")
    wide = risk_indicator_table(spark, sf)
    spine = spark.read.parquet(os.path.join(sf, "corp_registry.parquet")).where("dt = '20240331'")
    assert wide.count() == spine.select("corp_code").distinct().count()
    assert wide.select("corp_code").distinct().count() == wide.count()


@pytest.mark.parametrize("query", ["corpflow.plans.scorecards.midrank_percent", "corpflow.plans.registry.company_master",
                                   "corpflow.plans.risk.top_buyer_share", "corpflow.plans.graphs.related_parties"])
def test_results_do_not_depend_on_partitioning(spark, data_root, query):
    import importlib

    module, name = query.rsplit(".", 1)
    job = getattr(importlib.import_module(module), name)
    sf = os.path.join(data_root, "sf0.01")
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(sorted(tuple(r) for r in job(spark, sf).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    # Sums of doubles follow the partition layout, so floats agree to rounding, everything else exactly.
    assert len(results[0]) == len(results[1])
    for a, b in zip(*results):
        for x, y in zip(a, b):
            assert x == pytest.approx(y, rel=1e-12) if isinstance(x, float) else x == y
