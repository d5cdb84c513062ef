"""Cleaning, relational, taxonomy, entity, graph and scoring operators on rows built here.

Names, phones and amounts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from corpflow.functions.clean import band, clean_address, filter_codes, party_kind, recode, scrub_text
from corpflow.functions.jsontext import json_keys_by_value, json_latest_date
from corpflow.operators.entities import survive_priority, unify_persons
from corpflow.operators.graph import neighbor_profile, ownership_flags, person_affiliations, subsidiaries
from corpflow.operators.relational import (
    apply_overrides,
    collect_values,
    cumulative_at,
    growth_and_share,
    roster,
    union_sources,
    unpivot_headers,
)
from corpflow.operators.scoring import grade_points, rank_compare, score_detail_json, score_rule
from corpflow.operators.taxonomy import TagRule, classify_multi, label_points, tag_taxonomy, taxonomy_flags


def one(df, col):
    return [r[col] for r in df.collect()]


def test_cleaning_functions(spark):
    df = spark.createDataFrame([("A", 499.0, "深圳深圳市南山区", "王小明", None, " <b>公司简介</b> "),
                                ("Z", 560.0, "粤深圳市", "Acme", "c1", "n/a"),
                                (None, None, None, "王", None, None)],
                               "code string, score double, addr string, name string, matched string, txt string")
    out = df.select(recode("code", {"A": "甲"}, "其他").alias("r"),
                    band("score", [500, 530, 560, 580], ["差", "较差", "一般", "较好", "好"]).alias("b"),
                    clean_address("addr", {"粤": "广东省"}).alias("a"),
                    party_kind("name", "matched", surnames=["王"], brands=["Acme"]).alias("k"),
                    scrub_text("txt", min_length=3).alias("t"),
                    filter_codes("code", prefixes=["A"]).alias("f")).collect()
    assert [tuple(r) for r in out] == [("甲", "差", "深圳市南山区", 1, "公司简介", True),
                                       ("其他", "较好", "广东省深圳市", 0, "暂无", False),
                                       ("其他", None, None, None, "暂无", False)]


def test_json_text_functions(spark):
    pays = json.dumps([{"date": "2023年5月1日"}, {"date": "2023-07-02"}, {"date": "bad"}], ensure_ascii=False)
    roles = json.dumps({"甲": "原告", "乙": "被告", "丙": "原告"}, ensure_ascii=False)
    df = spark.createDataFrame([(pays, roles), ("not json", None)], "p string, r string")
    out = df.select(json_latest_date("p", "date").alias("last"), json_latest_date("p", "date", latest=False).alias("first"),
                    json_latest_date("p", "date", cutoff=dt.date(2023, 6, 1)).alias("cut"),
                    json_keys_by_value("r", "原告").alias("plaintiffs")).collect()
    assert tuple(out[0]) == (dt.date(2023, 7, 2), dt.date(2023, 5, 1), None, ["丙", "甲"])
    assert tuple(out[1]) == (None, None, None, None)


def test_relational_operators(spark):
    a = spark.createDataFrame([("k1", "x")], "id string, v string")
    b = spark.createDataFrame([("k1", "x", 5), ("k2", "y", 6)], "key string, v string, n int")
    union = union_sources({"a": a, "b": b}, {"b": {"key": "id"}}, distinct=True)
    assert sorted((r["id"], r["source"]) for r in union.collect()) == [("k1", "a"), ("k1", "b"), ("k2", "b")]
    base = spark.createDataFrame([("k1",), ("k2",), (None,)], "id string")
    allow = spark.createDataFrame([("k3",)], "id string")
    deny = spark.createDataFrame([("k2",)], "id string")
    assert sorted(one(roster(base, "id", allow, deny), "id")) == ["k1", "k3"]
    computed = spark.createDataFrame([("k1", "auto", 1)], "id string, label string, n int")
    manual = spark.createDataFrame([("k1", "manual"), ("k9", "only manual"), ("k1b", " ")], "id string, label string")
    master = spark.createDataFrame([("k9", "北京")], "id string, city string")
    over = {r["id"]: (r["label"], r["city"]) for r in apply_overrides(computed, manual, "id", ["label"], master).collect()}
    assert over == {"k1": ("manual", None), "k9": ("only manual", "北京"), "k1b": (None, None)}
    vals = spark.createDataFrame([("g", "b"), ("g", "a"), ("g", "b")], "g string, v string")
    assert one(collect_values(vals, ["g"], "v", ","), "v_values") == ["a,b"]
    events = spark.createDataFrame([("ind", "e1", dt.date(2020, 5, 1), 1.0), ("ind", "e1", dt.date(2022, 5, 1), 2.0),
                                    ("ind", "e2", dt.date(2021, 5, 1), 4.0)], "ind string, e string, d date, amt double")
    cum = {r["cutoff"]: (r["n_entities"], r["amount"]) for r in
           cumulative_at(events, ["ind"], "e", "d", "amt", [dt.date(2020, 12, 31), dt.date(2021, 12, 31), dt.date(2022, 12, 31)]).collect()}
    assert cum == {dt.date(2020, 12, 31): (1, 1.0), dt.date(2021, 12, 31): (2, 5.0), dt.date(2022, 12, 31): (2, 7.0)}
    gs = spark.createDataFrame([("p", "c1", 30.0, 10.0), ("p", "c2", 70.0, 90.0)], "p string, c string, now double, then double")
    got = {r["c"]: (round(r["growth"], 6), r["share"], round(r["share_change"], 6)) for r in
           growth_and_share(gs, "p", "c", "now", "then").collect()}
    assert got == {"c1": (2.0, 0.3, 0.2), "c2": (round(70 / 90 - 1, 6), 0.7, -0.2)}
    wide = spark.createDataFrame([("k", 1.0, 2.0, 3.0)], ["id", "rev[2023][1]", "rev[2023][2]", "cost[2023][1]"])
    long = {(r["period"], r["rank"]): (r["cost"], r["rev"]) for r in unpivot_headers(wide, ["id"]).collect()}
    assert long == {("2023", "1"): ("3.0", "1.0"), ("2023", "2"): (None, "2.0")}


def test_taxonomy_operators(spark):
    df = spark.createDataFrame([(1, "新能源汽车电池研发（不含销售）", "甲新能源有限公司", "高新,专精特新,未知"),
                                (2, "AI芯片设计与销售", "乙科技", None),
                                (3, "MAIL服务", "丙芯片（测试）", "高新")],
                               "id int, scope string, name string, quals string")
    rules = [TagRule(path=("能源", "新能源汽车"), all_terms=("新能源", "电池"), leaf_terms=("电池", "销售")),
             TagRule(path=("电子", "芯片"), any_terms=("芯片", "AI"), exclude=("测试",), leaf_terms=("AI",))]
    tags = {(r["id"], r["level"], r["tag"]): r["terms"] for r in tag_taxonomy(df, "id", ["scope", "name"], "name", rules).collect()}
    assert tags == {(1, 1, "能源"): ["电池"], (1, 2, "新能源汽车"): ["电池"], (2, 1, "电子"): ["AI"], (2, 2, "芯片"): ["AI"]}
    flat = spark.createDataFrame([(k[0], k[2]) for k in tags], "id int, tag string")
    flags = {r["id"]: (r["is_能源"], r["is_芯片"]) for r in taxonomy_flags(flat, "id", ["能源", "芯片"]).collect()}
    assert flags == {1: (1, 0), 2: (0, 1)}
    labels = one(df.select(classify_multi("scope", [("car", "汽车"), ("chip", "芯片"), ("ai", "AI")]).alias("l")), "l")
    assert labels == [["car"], ["ai", "chip"], []]
    pts = {r["id"]: r["label_points"] for r in label_points(df, "quals", {"高新": 5.0, "专精特新": 3.0}).collect()}
    assert pts == {1: 8.0, 2: 0.0, 3: 5.0}


def test_entity_operators(spark):
    s1 = spark.createDataFrame([("k1", "first")], "id string, v string")
    s2 = spark.createDataFrame([("k1", "second"), ("k2", "only")], "id string, v string")
    got = {r["id"]: (r["v"], r["source"]) for r in survive_priority([("s1", s1), ("s2", s2)], "id").collect()}
    assert got == {"k1": ("first", "s1"), "k2": ("only", "s2")}
    people = spark.createDataFrame([("c1", "王五", "p1"), ("c1", " 王五", "p3"), ("c2", "王五", "p2"), ("c1", "赵六", "p4")],
                                   "company string, name string, pid string")
    curated = spark.createDataFrame([("c1", "赵六", "curated")], "company string, name string, pid string")
    ids = sorted((r["company"], r["name"], r["pid"]) for r in unify_persons(people, "name", "company", "pid", curated).collect())
    assert ids == [("c1", " 王五", "p3"), ("c1", "王五", "p3"), ("c1", "赵六", "curated"), ("c2", "王五", "p2")]


def test_graph_operators(spark):
    holdings = spark.createDataFrame([("L", "a"), ("L", "b"), ("a", "b")], "holder string, target string")
    attrs = spark.createDataFrame([("L", "11", 1, "上市公司"), ("a", "31", 0, "甲公司"), ("b", "31", 0, "乙公司"),
                                   ("br", "44", 0, "上市公司深圳分公司")], "key string, region string, is_listed int, name string")
    prof = {r["key"]: tuple(r)[1:] for r in neighbor_profile(holdings, attrs.select("key", "region", "is_listed")).collect()}
    assert prof == {"L": (2, 1, 0, 0), "a": (1, 1, 1, 1), "b": (0, 0, 2, 1)}
    subs = sorted(tuple(r) for r in subsidiaries(holdings, attrs.select("key", "name", "is_listed")).collect())
    assert subs == [("L", "a", "held"), ("L", "b", "held"), ("L", "br", "branch")]
    paths = spark.createDataFrame([("c1", "h1", 0.3, 1, 0), ("c1", "h2", 0.04, 1, 1), ("c2", "h1", 0.1, 0, 0)],
                                  "company string, holder string, stake double, is_ultimate int, is_controller int")
    flags = {(r["company"], r["holder"]): tuple(r)[3:] for r in ownership_flags(paths).collect()}
    assert flags == {("c1", "h1"): (1, 0, 1, 1), ("c1", "h2"): (0, 1, 0, 0), ("c2", "h1"): (0, 0, 1, 1)}
    ties = spark.createDataFrame([("p", "c1", 1, 0, 1), ("p", "c2", 0, 1, 1), ("q", "c2", 0, 1, 1)],
                                 "person_id string, company_key string, post int, investment int, degree int")
    aff = sorted(tuple(r) for r in person_affiliations(ties).collect())
    assert aff == [("c1", "p", 0, 1, None), ("c2", "p", 1, 0, "c1"), ("c2", "q", 0, 0, None)]



def test_scoring_helpers(spark):
    df = spark.createDataFrame([("a", "g", 3.0, "A", 1.0, 2.0), ("b", "g", 5.0, None, 3.0, 4.0), ("c", "g", 5.0, "C", 5.0, 6.0)],
                               "k string, g string, s double, grade string, m_x double, i1 double")
    out = df.select("k", score_rule("s", "ge", 4.0, 10.0).alias("ge"), score_rule("s", "ne", 5.0, 2.0).alias("ne"),
                    grade_points("grade").alias("gp")).collect()
    assert [tuple(r) for r in out] == [("a", 0.0, 2.0, 99.0), ("b", 10.0, 0.0, 60.0), ("c", 10.0, 0.0, None)]
    expected = spark.createDataFrame([("a", 1)], "k string, expected_rank int")
    ranks = {r["k"]: (r["model_rank"], r["expected_rank"]) for r in rank_compare(df, expected, "k", ["g"], "s").collect()}
    assert ranks == {"a": (3, 1), "b": (1, None), "c": (1, None)}
    detail = json.loads(score_detail_json(df, "k", {"x": {"indicators": ["i1"]}}).where("k = 'a'").collect()[0]["detail"])
    assert detail == {"x": {"score": 1.0, "detail": {"i1": 2.0}}}


def test_unify_persons_keeps_ids_without_company(spark):
    from corpflow.operators.entities import unify_persons

    df = spark.createDataFrame([("Li", "c1", "a"), (" Li", "c1", "b"), ("Li", None, "x"), (None, "c1", "y")], "n string, c string, id string")
    assert sorted(r["id"] for r in unify_persons(df, "n", "c", "id").collect()) == ["b", "b", "x", "y"]


def test_partition_stats_of_null_keys(spark):
    from corpflow.operators.relational import partition_stats

    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 1)], "k string, v int")
    got = {(r["k"], r["v"]): (r["group_rows"], r["group_distinct"]) for r in partition_stats(df, ["k"], "v").collect()}
    assert got == {(None, 1): (2, 2), (None, 2): (2, 2), ("a", 1): (1, 1)}


def test_repeated_csv_header_with_typed_columns(spark, tmp_path):
    from corpflow.sources.files import read_csv

    (tmp_path / "x.csv").write_text("n,day\n1,2024-01-31\nn,day\n2,\nx,2024-02-01\n", encoding="utf-8")
    rows = read_csv(spark, str(tmp_path), "n int, day date").collect()
    assert [(r["n"], str(r["day"])) for r in rows] == [(1, "2024-01-31"), (2, "None"), (None, "2024-02-01")]


def test_percentiles_compare_small_values(spark):
    from corpflow.operators.scoring import exact_percentiles, quartile_points

    values = [0.0, 1e-9, 2e-9, 3e-9, 4e-9, 5e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_percentiles(df, ["x"], [0.25, 0.5])["x"] == pytest.approx([1.25e-9, 2.5e-9], rel=1e-12)
    assert {r["x"]: r["points"] for r in quartile_points(df, "x").collect()} == dict(zip(values, [0, 2.5, 5, 7.5, 10, 10]))


def test_failed_indicator_keeps_its_type(spark, sf001, tmp_path):
    from corpflow.plans.inputs import Inputs
    from corpflow.plans.risk import black_abnormal_spec
    from corpflow.plans.risk_table import build_risk_table

    spec = black_abnormal_spec()

    def fails(inputs):
        raise ValueError("made to fail")

    spec.frame = fails
    table = build_risk_table(Inputs(spark, sf001), [spec], str(tmp_path / "risk"), "202403")
    assert dict(table.dtypes)["black_abnormal"] == "int" and table.where("black_abnormal IS NOT NULL").count() == 0
