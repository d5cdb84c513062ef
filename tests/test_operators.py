"""Operators checked against brute-force Python on small rows built here (odd rows included)."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from corpflow.operators.entities import first_by_order, survive_complete
from corpflow.operators.ranking import midrank_percent, period_change, rank_band
from corpflow.operators.scoring import (
    impute_group_mean,
    minmax_scale,
    percentile_stretch,
    quartile_points,
    score_tree,
    zscore,
)
from corpflow.operators.summaries import category_shares, count_map, hierarchy_totals, nested_count_map


def test_first_by_order_matches_sorted_pick(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 3]),
             rng.choice([None] + [dt.datetime(2024, 1, d) for d in (1, 2, 3)]), rng.choice(["x", "y", None]))
            for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, n int, ts timestamp, s string")
    got = {r["k"]: (r["n"], r["ts"], r["s"]) for r in first_by_order(df, ["k"], [("ts", True), ("n", False)]).collect()}

    def sort_key(r):
        _, n, ts, s = r
        return (ts is None, -(ts.timestamp() if ts else 0), n is None, n or 0, s is None, s or "")

    want = {}
    for r in sorted(rows, key=sort_key):
        want.setdefault(r[0], (r[1], r[2], r[3]))
    assert got == want


def test_survivor_prefers_fewest_blanks_then_newest(spark):
    rows = [("c1", "N/A", "x", dt.datetime(2024, 3, 2)), ("c1", " 甲 ", "y", dt.datetime(2024, 3, 1)),
            ("c2", "乙", None, dt.datetime(2024, 3, 1)), ("c2", "乙", "z", dt.datetime(2024, 2, 1)),
            ("c3", "--", None, None)]
    df = spark.createDataFrame(rows, "code string, name string, phone string, ts timestamp")
    got = {r["code"]: (r["name"], r["phone"]) for r in
           survive_complete(df, "code", ["name", "phone"], [("ts", True)]).collect()}
    assert got == {"c1": ("甲", "y"), "c2": ("乙", "z"), "c3": (None, None)}


def test_midrank_percent_matches_pandas(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["g1", "g2", None]), rng.choice([None, 1.0, 2.0, 2.0, 5.0, -1.0])) for _ in range(120)]
    df = spark.createDataFrame([(i, g, x) for i, (g, x) in enumerate(rows)], "id int, g string, x double")
    got = {r["id"]: r["pct"] for r in midrank_percent(df, ["g"], "x").collect()}
    pdf = pd.DataFrame(rows, columns=["g", "x"]).fillna({"x": 0.0})
    pdf["g"] = pdf["g"].fillna("<null>")
    ranks = pdf.groupby("g")["x"].rank(method="average")
    want = ranks / ranks.groupby(pdf["g"]).transform("max")
    for i, value in want.items():
        assert math.isclose(got[i], value, rel_tol=1e-12)
    example = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0), (3, "a", 2.0)], "id int, g string, x double")
    assert sorted(r["pct"] for r in midrank_percent(example, ["g"], "x").collect()) == [0.4, 1.0, 1.0]


def test_rank_band_matches_brute_force(spark):
    rows = [(i, "p" if i % 3 else "q", float(i % 7)) for i in range(60)]
    df = spark.createDataFrame(rows, "id int, g string, x double")
    got = {r["id"]: r["band"] for r in rank_band(df, ["g"], "x").collect()}
    edges = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)
    for i, g, x in rows:
        group = [r for r in rows if r[1] == g]
        r = 1 + sum(1 for o in group if o[2] > x)
        p = 100.0 * r / len(group)
        assert got[i] == next((e for e in edges if p < e), 100)


def test_period_change(spark):
    df = spark.createDataFrame([("a", dt.date(2023, 3, 31), 10.0), ("a", dt.date(2023, 6, 30), 15.0),
                                ("a", dt.date(2023, 9, 30), 15.0), ("a", dt.date(2023, 12, 31), 0.0),
                                ("a", dt.date(2024, 3, 31), 5.0), ("b", dt.date(2023, 3, 31), None)],
                               "k string, d date, v double")
    got = {(r["k"], r["d"]): (r["prev"], r["delta"], r["rel"], r["trend"]) for r in
           period_change(df, ["k"], "d", "v").collect()}
    assert got[("a", dt.date(2023, 3, 31))] == (None, None, None, None)
    assert got[("a", dt.date(2023, 6, 30))] == (10.0, 5.0, 0.5, "up")
    assert got[("a", dt.date(2023, 9, 30))] == (15.0, 0.0, 0.0, "flat")
    assert got[("a", dt.date(2023, 12, 31))] == (15.0, -15.0, -1.0, "down")
    assert got[("a", dt.date(2024, 3, 31))] == (0.0, 5.0, None, "up")


def test_scoring_operators_match_pandas(spark):
    rng = np.random.default_rng(11)
    n = 80
    groups = rng.choice(["g1", "g2", "g3"], n)
    x = rng.normal(100, 30, n)
    x[::9] = np.nan
    x[4] = np.inf
    rows = [(i, str(g), None if (np.isnan(v) and i % 2) else float(v)) for i, (g, v) in enumerate(zip(groups, x))]
    rows.append((n, "g4", None))
    rows.append((n + 1, "g5", 7.0))
    rows.append((n + 2, "g5", 7.0))
    df = spark.createDataFrame(rows, "id int, g string, x double")
    imputed = impute_group_mean(df, ["x"], ["g"])
    got = {r["id"]: r["x"] for r in imputed.collect()}
    pdf = pd.DataFrame(rows, columns=["id", "g", "x"])
    pdf.loc[~np.isfinite(pdf["x"].astype(float)), "x"] = np.nan
    means = pdf.groupby("g")["x"].transform("mean").fillna(0.0)
    filled = pdf["x"].fillna(means)
    for i, v in zip(pdf["id"], filled):
        assert math.isclose(got[i], v, rel_tol=1e-9, abs_tol=1e-9)
    pdf["x"] = filled
    scaled = {r["id"]: r["s_x"] for r in minmax_scale(imputed, ["x"], ["g"]).collect()}
    lo, hi = pdf.groupby("g")["x"].transform("min"), pdf.groupby("g")["x"].transform("max")
    for i, v, a, b in zip(pdf["id"], pdf["x"], lo, hi):
        want = 50.0 if a == b else 99 * (v - a) / (b - a)
        assert math.isclose(scaled[i], want, rel_tol=1e-9, abs_tol=1e-9)
    z = {r["id"]: r["z_x"] for r in zscore(imputed, "x", ["g"]).collect()}
    mean, std = pdf.groupby("g")["x"].transform("mean"), pdf.groupby("g")["x"].transform("std")
    for i, v, m, s in zip(pdf["id"], pdf["x"], mean, std):
        want = v if (np.isnan(s) or s == 0) else (v - m) / s
        assert math.isclose(z[i], want, rel_tol=1e-9, abs_tol=1e-9)
    q = np.percentile(pdf["x"], [25, 50, 75])
    pts = {r["id"]: r["points"] for r in quartile_points(imputed, "x", 10.0).collect()}
    for i, v in zip(pdf["id"], pdf["x"]):
        want = 0.0 if v == 0 else 2.5 if v <= q[0] else 5.0 if v <= q[1] else 7.5 if v <= q[2] else 10.0
        assert pts[i] == want


def test_percentile_stretch_matches_numpy(spark):
    values = [0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 9.0, 20.0]
    df = spark.createDataFrame(list(enumerate(values)), "id int, s double")
    got = {r["id"]: r["stretched"] for r in percentile_stretch(df, "s", 40.0).collect()}
    p70, p90 = np.percentile(values, [70, 90])
    segs = {0: [v for v in values if v <= p70], 1: [v for v in values if p70 < v < p90], 2: [v for v in values if v >= p90]}
    targets = {0: (40, 60), 1: (60, 80), 2: (80, 99)}
    for i, v in enumerate(values):
        k = 0 if v <= p70 else 1 if v < p90 else 2
        lo, hi = min(segs[k]), max(segs[k])
        a, b = targets[k]
        want = a if hi == lo else a + (v - lo) * (b - a) / (hi - lo)
        assert math.isclose(got[i], want, rel_tol=1e-12)


def test_score_tree_weighted_modules(spark):
    rows = [(1, "g", 10.0, 20.0, 5.0), (2, "g", 30.0, 40.0, 1.0), (3, "g", 20.0, 20.0, 3.0), (4, "h", 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "id int, g string, a double, b double, c double")
    tree = {"m1": {"weight": 3, "indicators": ["a", "b"]}, "m2": {"weight": 1, "indicators": ["c"]}}
    got = {r["id"]: (r["m_m1"], r["m_m2"], r["total"]) for r in score_tree(df, tree, ["g"]).collect()}
    m1 = {1: 15.0, 2: 35.0, 3: 20.0}
    m2 = {1: 5.0, 2: 1.0, 3: 3.0}
    for i in (1, 2, 3):
        s1 = 99 * (m1[i] - 15) / 20
        s2 = 99 * (m2[i] - 1) / 4
        assert got[i] == pytest.approx((s1, s2, 0.75 * s1 + 0.25 * s2))
    assert got[4] == pytest.approx((50.0, 50.0, 50.0))


def test_count_maps_match_python_json(spark):
    rows = [("r1", "2024-01"), ("r1", "2023-12"), ("r1", "2024-01"), ("r2", "2024-02")]
    df = spark.createDataFrame(rows, "k string, m string")
    got = {r["k"]: (r["counts"], r["total"]) for r in count_map(df, ["k"], F.col("m")).collect()}
    assert got["r1"] == (json.dumps({"2023-12": 1, "2024-01": 2}, separators=(",", ":")), 3)
    nested = spark.createDataFrame([("r1", "2024", "b"), ("r1", "2023", "a"), ("r1", "2024", "a"), ("r1", "2024", "a")],
                                   "k string, y string, t string")
    got = nested_count_map(nested, ["k"], F.col("y"), F.col("t"), "m").collect()[0]["m"]
    assert got == json.dumps({"2023": {"a": 1}, "2024": {"a": 2, "b": 1}}, separators=(",", ":"))


def test_hierarchy_totals_brute_force(spark):
    rows = [("c1", "p1", "k1", 1.0), ("c1", "p1", "k1", 2.0), ("c2", "p1", "k2", None), ("c3", "p2", None, 4.0),
            ("c4", None, None, 5.0)]
    df = spark.createDataFrame(rows, "c string, p string, k string, v double")
    got = {(r["level"], r["member"]): (r["n_companies"], r["amount"]) for r in
           hierarchy_totals(df, [("county", F.col("k")), ("province", F.col("p"))], "c", "v").collect()}
    assert got == {("county", "k1"): (1, 3.0), ("county", "k2"): (1, None), ("province", "p1"): (2, 3.0),
                   ("province", "p2"): (1, 4.0), ("all", "ALL"): (4, 12.0)}


def test_category_shares_order_and_rounding(spark):
    rows = [("p", "B", "c1"), ("p", "A", "c2"), ("p", "B", "c3"), ("p", "C", "c4"), ("p", "A", "c5"), ("p", "D", "c6")]
    df = spark.createDataFrame(rows, "p string, ind string, c string")
    row = category_shares(df, "p", "ind", "c").collect()[0]
    assert row["n_companies"] == 6
    assert json.loads(row["mix"]) == [{"ind": "A", "n": 2, "share": 0.3333}, {"ind": "B", "n": 2, "share": 0.3333},
                                      {"ind": "C", "n": 1, "share": 0.1667}, {"ind": "D", "n": 1, "share": 0.1667}]
