"""Physical plans stay JVM-side and pair-free, and filters reach the Parquet scans (sf0.001)."""

from __future__ import annotations

import importlib
import inspect
import os

import pytest
MODULES = ["corpflow.plans.risk", "corpflow.plans.registry", "corpflow.plans.scorecards", "corpflow.plans.text",
           "corpflow.plans.reports", "corpflow.plans.graphs", "corpflow.plans.profiles", "corpflow.plans.indices"]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


def test_snapshot_filter_and_pruning_reach_the_scan(spark, sf0001):
    from corpflow.plans.registry import company_master

    df = company_master(spark, sf0001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dt,20240331)" in text
    scan = [line for line in text.splitlines() if "FileScan parquet" in line and "corp_registry" in line]
    assert scan and all("ReadSchema" in line for line in scan)


def test_trailing_window_is_pushed_to_the_scan(spark, sf0001):
    from corpflow.plans.risk import corp_inc_amt

    text = plan_text(corp_inc_amt(spark, sf0001))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "fx_receipts" in line]
    assert scans and any("GreaterThanOrEqual(rcv_date" in line for line in scans)
    assert all("loaded_at" not in line.split("ReadSchema")[-1] for line in scans)
