"""Indicator building blocks on worked cases: ratio policies, dispersion, window ends, trailing twelve months."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from corpflow.operators.indicators import dispersion, ratio_n, ratio_n1, ratio_z
from corpflow.plans.inputs import Inputs, add_months


def test_ratio_policies(spark):
    # (numerator, denominator): no matching rows and NULL-only amounts both aggregate to NULL.
    rows = [(500.0, 10.0), (None, 10.0), (1000.0, None), (None, None), (5.0, 0.0), (None, 0.0)]
    df = spark.createDataFrame(rows, "n double, d double")
    got = [tuple(r) for r in df.select(ratio_n(F.col("n"), F.col("d")), ratio_n1(F.col("n"), F.col("d")),
                                       ratio_z(F.col("n"), F.col("d"))).collect()]
    assert got == [(50.0, 50.0, 50.0), (0.1, 0.1, 0.0), (1000.0, 1000.0, 1000.0), (None, None, 0.0),
                   (None, 5.0, 5.0), (None, 1.0, 0.0)]


def test_dispersion_of_monthly_totals(spark):
    rows = [("c", dt.date(2024, 1, 5), 4.0), ("c", dt.date(2024, 1, 9), 6.0), ("c", dt.date(2024, 2, 1), 30.0),
            ("c", dt.date(2024, 3, 1), None), ("z", dt.date(2024, 1, 1), 0.0)]
    df = spark.createDataFrame(rows, "corp_code string, d date, v double")
    variance = {r["corp_code"]: r["value"] for r in dispersion(df, "d", F.col("v")).collect()}
    stddev = {r["corp_code"]: r["value"] for r in dispersion(df, "d", F.col("v"), "stddev").collect()}
    assert variance == {"c": 5.0, "z": None} and stddev == {"c": 0.5, "z": None}


def test_trailing_window_keeps_both_ends(spark, tmp_path):
    rows = [("c", dt.date(2023, 3, 31), 1.0), ("c", dt.date(2023, 3, 30), 2.0), ("c", dt.date(2024, 3, 31), 4.0)]
    path = str(tmp_path)
    spark.createDataFrame(rows, "corp_code string, pay_date date, tx_amt_usd double").write.parquet(
        os.path.join(path, "fx_payments.parquet"))
    inputs = Inputs(spark, path)
    assert inputs.anchor("fx_payments") == dt.date(2024, 3, 31)
    assert sorted(r["tx_amt_usd"] for r in inputs.window("fx_payments").collect()) == [1.0, 4.0]
    assert add_months(dt.date(2024, 3, 31), -1) == dt.date(2024, 2, 29)
    assert add_months(dt.date(2024, 2, 29), -12) == dt.date(2023, 2, 28)


def test_trailing_twelve_months_worked_case(spark, tmp_path):
    from corpflow.plans.scorecards import trailing_twelve_months
    from corpflow.sources.tables import SCHEMAS

    rows = [(1, "r", dt.date(2024, 6, 30), 60.0), (2, "r", dt.date(2023, 12, 31), 100.0),
            (3, "r", dt.date(2023, 6, 30), 40.0), (4, "r", dt.date(2023, 6, 30), 35.0),
            (5, "d", dt.date(2023, 12, 31), 80.0), (6, "n", dt.date(2024, 3, 31), 10.0), (7, "x", dt.date(2024, 3, 31), None)]
    schema = SCHEMAS["fin_reports"]
    full = [(i, r, d, v, None, None, None, None) for i, r, d, v in rows]
    spark.createDataFrame(full, schema).write.parquet(os.path.join(str(tmp_path), "fin_reports.parquet"))
    got = {r["registry_id"]: r["ttm_revenue"] for r in trailing_twelve_months(spark, str(tmp_path)).collect()}
    assert got == {"r": pytest.approx(120.0), "d": 80.0, "n": None}
