"""Jobs without reference SQL, checked on a tiny data folder written by the test: brute-force
results, round trips through the sinks, and idempotent reruns.

Every company, person and amount below is made up for the test.
"""

from __future__ import annotations

import csv
import datetime as dt
import glob
import json
import math
import os

import pytest
from pyspark.sql import functions as F

from corpflow.sources.tables import SCHEMAS

D = dt.date
TS = dt.datetime


def _row(schema: str, **values):
    names = [part.strip().split(" ")[0] for part in schema.split(",")]
    return tuple(values.get(n) for n in names)


TABLES = {
    "corp_registry": [
        dict(corp_code="A", dt="20240229", registry_id="ra", company_name="甲贸易有限公司", province_code="44",
             county_code="440100", industry_code="F51", reg_capital=1000.0, found_date=D(2015, 1, 1), status="存续",
             contact_phone="13800000001", is_listed=1, updated_at=TS(2024, 2, 1)),
        dict(corp_code="A", dt="20240331", registry_id="ra", company_name="甲贸易有限公司", province_code="44",
             county_code="440300", industry_code="F51", reg_capital=1200.0, found_date=D(2015, 1, 1), status="存续",
             contact_phone="13800000001", is_listed=1, updated_at=TS(2024, 3, 1)),
        dict(corp_code="B", dt="20240331", registry_id="rb", company_name="乙科技有限公司", province_code="44",
             county_code="440100", industry_code="I65", reg_capital=50.0, found_date=D(2024, 3, 5), status="在营",
             contact_phone="13800000001", is_listed=0, updated_at=TS(2024, 3, 1)),
        dict(corp_code="C", dt="20240229", registry_id="rc", company_name="丙物流有限公司", province_code="31",
             county_code="310100", industry_code="G54", reg_capital=None, found_date=None, status="注销",
             contact_phone="N/A", is_listed=0, updated_at=TS(2024, 2, 1)),
        dict(corp_code="C", dt="20240331", registry_id="rc", company_name="丙物流有限公司", province_code="31",
             county_code="310100", industry_code="G54", reg_capital=None, found_date=None, status="注销",
             contact_phone="--", is_listed=0, updated_at=TS(2024, 3, 1)),
    ],
    "fx_payments": [
        dict(rptno="p1", corp_code="A", pay_date=D(2024, 2, 10), tx_code="121010", tx_amt_usd=100.0,
             cp_rcver_name=" acme ltd", loaded_at=TS(2024, 2, 11)),
        dict(rptno="p1", corp_code="A", pay_date=D(2024, 2, 10), tx_code="121010", tx_amt_usd=100.0,
             cp_rcver_name=" acme ltd", loaded_at=TS(2024, 2, 11)),
        dict(rptno="p2", corp_code="A", pay_date=D(2024, 3, 10), tx_code="121010", tx_amt_usd=50.0,
             cp_rcver_name="ACME LTD", loaded_at=TS(2024, 3, 11)),
        dict(rptno="p2", corp_code="A", pay_date=D(2024, 3, 10), tx_code="121010", tx_amt_usd=50.0,
             cp_rcver_name="ACME LTD", loaded_at=TS(2024, 3, 20)),
        dict(rptno="p3", corp_code="B", pay_date=D(2024, 3, 12), tx_code=" null ", tx_amt_usd=10.0,
             cp_rcver_name="--", loaded_at=TS(2024, 3, 12)),
        dict(rptno="p4", corp_code="B", pay_date=D(2024, 3, 12), tx_code="121020", tx_amt_usd=None,
             cp_rcver_name="Beta", loaded_at=TS(2024, 3, 12)),
    ],
    "fx_receipts": [
        dict(rptno="r1", corp_code="A", rcv_date=D(2024, 1, 5), tx_code="121010", tx_amt_usd=70.0,
             cp_payer_name="Gamma", loaded_at=TS(2024, 1, 6)),
    ],
    "party_relations": [
        # ra holds 60 % of rb; rb holds 50 % of rx; ry holds 40 % of rb; rz holds 35 % of rx.
        dict(corp_code="A", source_key="ra", source_name="甲贸易有限公司", destination_key="rb", destination_name="乙科技有限公司",
             source_degree=0, destination_degree=1, source_isperson=0, destination_isperson=0, position="股东",
             stake_ratio="60%"),
        dict(corp_code="A", source_key="rb", source_name="乙科技有限公司", destination_key="rx", destination_name="戊公司",
             source_degree=1, destination_degree=2, source_isperson=0, destination_isperson=0, position="投资",
             stake_ratio="0.5"),
        dict(corp_code="B", source_key="ry", source_name="己公司", destination_key="rb", destination_name="乙科技有限公司",
             source_degree=1, destination_degree=0, source_isperson=0, destination_isperson=0, position="股东",
             stake_ratio="40%"),
        dict(corp_code="B", source_key="rz", source_name="庚公司", destination_key="rx", destination_name="戊公司",
             source_degree=2, destination_degree=1, source_isperson=0, destination_isperson=0, position="股东",
             stake_ratio="35%"),
        dict(corp_code="B", source_key="pp", source_name="张三", destination_key="rb", destination_name="乙科技有限公司",
             source_degree=1, destination_degree=0, source_isperson=1, destination_isperson=0, position="董事",
             stake_ratio=None),
        dict(corp_code="B", source_key="pp", source_name="张三", destination_key="rb", destination_name="乙科技有限公司",
             source_degree=1, destination_degree=0, source_isperson=1, destination_isperson=0, position="法定代表人",
             stake_ratio="--"),
    ],
    "adverse_records": [
        dict(record_id=1, registry_id="rb", party_names="乙科技有限公司、张三", list_type="penalty",
             record_date=D(2024, 3, 3), amount_text="5万元", detail="当事人因虚假申报被处理。"),
        dict(record_id=2, registry_id="rb", party_names="李四；乙科技有限公司", list_type="court_notice",
             record_date=D(2023, 5, 1), amount_text=None, detail="诉讼。"),
    ],
    "job_posts": [
        dict(post_id=1, registry_id="rb", company_name="乙科技有限公司", pub_date=D(2024, 3, 1), city="深圳",
             job_title="工程师", education="本科", salary_text="10k-20k", headcount_text="3人"),
        dict(post_id=1, registry_id="rb", company_name="乙科技有限公司", pub_date=D(2024, 3, 1), city="深圳",
             job_title="工程师", education="本科", salary_text="10k-20k", headcount_text="3人"),
        dict(post_id=2, registry_id=None, company_name="乙科技有限公司上海分公司", pub_date=D(2024, 2, 1), city="上海",
             job_title="销售", education=None, salary_text="5000-8000元/月", headcount_text="若干"),
    ],
    "fin_reports": [
        dict(report_id=1, registry_id="ra", report_date=D(2023, 12, 31), revenue=100.0, net_profit=10.0,
             total_assets=500.0, rd_expense=5.0, employees=20),
        dict(report_id=2, registry_id="rb", report_date=D(2023, 12, 31), revenue=40.0, net_profit=-1.0,
             total_assets=50.0, rd_expense=8.0, employees=5),
    ],
    "news_items": [
        dict(news_id=1, url="u1", pub_time=TS(2024, 3, 2), event_type="penalty", subject_name="乙科技有限公司",
             object_name=None, sentence_locator="n_1", content="乙科技有限公司被处罚。"),
        dict(news_id=2, url="u1", pub_time=TS(2024, 3, 3), event_type="penalty", subject_name="乙科技有限公司　",
             object_name=None, sentence_locator="n_1", content="重复报道。"),
    ],
    "guarantees": [], "customs_lines": [], "acct_ledger": [], "rebate_rates": [],
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in TABLES.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([_row(schema, **r) for r in rows], schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


@pytest.fixture()
def out_dir(spark, tmp_path):
    spark.conf.set("corpflow.output.dir", str(tmp_path))
    yield str(tmp_path)
    spark.conf.unset("corpflow.output.dir")


def test_ingest_dedupes_quarantines_and_reruns(spark, tiny_dir, out_dir):
    from corpflow.sources.ingest import ingest_fx_reports

    first = {(r["direction"], r["rptno"]): r for r in ingest_fx_reports(spark, tiny_dir).collect()}
    assert set(first) == {("pay", "p1"), ("pay", "p2"), ("rcv", "r1")}
    assert first[("pay", "p2")]["loaded_at"] == TS(2024, 3, 20)
    assert first[("pay", "p1")]["cp_name"] == "acme ltd"
    again = ingest_fx_reports(spark, tiny_dir).collect()
    assert len(again) == 3
    quarantine = spark.read.parquet(os.path.join(out_dir, "ingest", "flows_quarantine"))
    assert sorted(r["reason"] for r in quarantine.collect()) == ["missing tx_amt_usd", "missing tx_code"]


def test_snapshot_store_retention_round_trip(spark, tiny_dir, tmp_path):
    from corpflow.sources.snapshot_store import publish_version, read_store, retain_snapshots
    from corpflow.sources.tables import read_table

    root = str(tmp_path / "store")
    registry = read_table(spark, tiny_dir, "corp_registry")
    publish_version(registry, root, "dt")
    kept = {r["dt"]: r["n_rows"] for r in retain_snapshots(spark, root, D(2024, 4, 1), 5, "dt").collect()}
    assert kept == {"20240331": 3}
    current = read_store(spark, root).withColumn("dt", F.col("dt").cast("string"))
    assert sorted(current.drop("dt").collect()) == sorted(registry.where("dt = '20240331'").drop("dt").collect())


def test_append_period_is_idempotent(spark, tmp_path):
    from corpflow.plans.reports import EmptyPeriodError, append_period

    path = str(tmp_path / "history")
    h = spark.createDataFrame([(D(2024, 1, 1), "44", 2), (D(2024, 2, 1), "44", 1)], "month date, p string, n long")
    append_period(h, path, "month")
    current = spark.createDataFrame([(D(2024, 3, 1), "44", 5)], "month date, p string, n long")
    append_period(current, path, "month")
    stored = append_period(current, path, "month")
    assert sorted(tuple(r) for r in stored.collect()) == [(D(2024, 1, 1), "44", 2), (D(2024, 2, 1), "44", 1),
                                                          (D(2024, 3, 1), "44", 5)]
    with pytest.raises(EmptyPeriodError):
        append_period(current.where("false"), path, "month")


def test_kv_export_is_range_sorted(spark, tmp_path):
    from corpflow.sources.files import kv_export

    df = spark.createDataFrame([(f"k{i:03d}", json.dumps({"n": i})) for i in range(50)], "rowkey string, v string")
    path = str(tmp_path / "kv")
    kv_export(df, "rowkey", "v", path, 4)
    lines = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as handle:
            lines.extend(line.rstrip("\n") for line in handle)
    keys = [line.split("\t")[0] for line in lines]
    assert keys == sorted(keys) and len(keys) == 50


def test_rank_tiers_number_every_row(spark):
    from corpflow.plans.indices import rank_tiers

    rows = [(f"id{i:03d}", float((i * 37) % 23)) for i in range(100)]
    df = spark.createDataFrame(rows, "k string, s double")
    got = {r["k"]: (r["position"], r["tier"]) for r in rank_tiers(df, "s", "k", ((10, "A"), (30, "B")), "C").collect()}
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    for pos, (k, _) in enumerate(ordered, start=1):
        want_tier = "A" if pos <= 10 else "B" if pos <= 30 else "C"
        assert got[k] == (pos, want_tier)


def test_person_dossier_links_cases_by_party_list(spark, tiny_dir):
    from corpflow.plans.profiles import person_dossier

    rows = {(r["person_key"], r["company_key"]): r for r in person_dossier(spark, tiny_dir).collect()}
    assert rows[("pp", "rb")]["roles"] == sorted(["董事", "法定代表人"])
    assert rows[("pp", "rb")]["n_cases"] == 1


def test_activity_profile_counts(spark, tiny_dir):
    from corpflow.plans.profiles import activity_profile

    rows = {r["corp_code"]: r for r in activity_profile(spark, tiny_dir).collect()}
    b = rows["B"]
    assert (b["penalties_month"], b["penalties_all"], b["cases_month"], b["cases_all"]) == (1, 1, 0, 1)
    assert (b["posts_all"], b["heads_all"], b["news_month"]) == (1, 3, 2)
    assert rows["A"]["address_changed"] == 0


def test_industry_monthly_stocks(spark, tiny_dir):
    from corpflow.plans.indices import industry_monthly

    rows = {(r["level"], r["tag"], r["month"]): r for r in industry_monthly(spark, tiny_dir).collect()}
    march = rows[("industry", "I65", D(2024, 3, 1))]
    assert (march["n_new"], march["n_active"], march["n_companies"]) == (1, 1, 1)
    assert rows[("industry", "F51", D(2022, 1, 1))]["n_active"] == 1
    assert rows[("section", "F", D(2024, 3, 1))]["n_relocated"] == 1


def test_credit_standing_matches_formula(spark, tiny_dir):
    from corpflow.plans.indices import credit_standing

    def score(found, capital, active, listed, flags, as_of):
        age = min(max((as_of - found).days // 365, 0), 20) if found else 0
        cap = min(math.log10((capital or 0.0) + 1) * 10, 40.0)
        return 450 + age * 3 + max(cap, 0.0) + active * 30 + listed * 20 - flags * 15

    rows = {r["corp_code"]: r for r in credit_standing(spark, tiny_dir).collect()}
    a_now = score(D(2015, 1, 1), 1200.0, 1, 1, 0, D(2024, 3, 31))
    a_before = score(D(2015, 1, 1), 1000.0, 1, 1, 0, D(2024, 2, 29))
    b_now = score(D(2024, 3, 5), 50.0, 1, 0, 1, D(2024, 3, 31))
    c_now = score(None, None, 0, 0, 0, D(2024, 3, 31))
    assert rows["A"]["score"] == pytest.approx(a_now) and rows["A"]["trend"] == "up"
    assert rows["B"]["score"] == pytest.approx(b_now) and rows["B"]["trend"] == "new"
    assert rows["C"]["score"] == pytest.approx(c_now) and rows["C"]["trend"] == "flat"
    assert rows["A"]["score_band"] == "fair" and rows["C"]["score_band"] == "very_poor"
    assert (rows["A"]["region_band"], rows["B"]["region_band"], rows["C"]["region_band"]) == (60, 100, 100)


def test_risk_features_from_records_and_shared_phones(spark, tiny_dir):
    from corpflow.plans.indices import risk_features, risk_scorecard
    from corpflow.plans.inputs import Inputs

    rows = {r["corp_code"]: r for r in risk_features(Inputs(spark, tiny_dir), D(2024, 3, 31)).collect()}
    assert (rows["B"]["n_penalty"], rows["B"]["n_court_notice"], rows["B"]["n_default"]) == (1, 1, 0)
    assert (rows["A"]["n_shared_contact_phone"], rows["B"]["n_shared_contact_phone"]) == (1, 1)
    assert (rows["C"]["no_valid_phone"], rows["C"]["inactive"], rows["A"]["inactive"]) == (1, 1, 0)
    assert rows["A"]["n_related"] == 1 and rows["A"]["age_years"] == 9
    card = {r["corp_code"]: r for r in risk_scorecard(spark, tiny_dir).collect()}
    assert all(7.0 <= r["risk_score"] <= 99.0 for r in card.values())
    assert card["B"]["risk_points"] > card["A"]["risk_points"]


def test_scorecards_stay_in_range(spark, tiny_dir):
    from corpflow.plans.indices import attraction_scorecard, investment_scorecard, technology_scorecard

    for frame, cols in ((investment_scorecard(spark, tiny_dir), ["m_scale", "m_profitability", "total"]),
                        (technology_scorecard(spark, tiny_dir, year=2023), ["total"]),
                        (attraction_scorecard(spark, tiny_dir), ["value_score", "feasibility_score", "score"])):
        rows = frame.collect()
        assert rows
        for r in rows:
            for c in cols:
                assert r[c] is None or -1e-9 <= r[c] <= 99.0 + 1e-9


def test_json_lines_text_and_envelope_round_trip(spark, tmp_path):
    from corpflow.sources.files import envelope, read_json_lines, write_json_lines, write_text

    df = spark.createDataFrame([("甲", D(2024, 3, 1), None), ("b", None, 2.5)], "name string, d date, v double")
    path = str(tmp_path / "jsonl")
    write_json_lines(df, path, n_files=1)
    back = read_json_lines(spark, path, "name string, d date, v double")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    with pytest.raises(Exception):
        write_json_lines(df, path)
    bad = str(tmp_path / "bad.jsonl")
    with open(bad, "w", encoding="utf-8") as handle:
        handle.write('{"name": "x", "v": 1}\nnot json\n')
    parsed = read_json_lines(spark, bad, "name string, v double").collect()
    assert [(r["name"], r["v"]) for r in parsed] == [("x", 1.0), (None, None)]
    wrapped = envelope(df, "company", "20240331").collect()
    assert json.loads(wrapped[0]["value"]) == {"tn": "company", "data": {"name": "甲", "d": "2024-03-01"},
                                               "stamp": "20240331"}
    text_path = str(tmp_path / "text")
    write_text(df, "name", text_path, n_files=1)
    assert sorted(r["value"] for r in spark.read.text(text_path).collect()) == ["b", "甲"]


def test_shuffle_partitions_sized_from_input(spark, tiny_dir):
    from corpflow.session import input_bytes, size_shuffle_partitions
    from corpflow.sources.tables import SCHEMAS, table_path

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        size = input_bytes(spark, [table_path(tiny_dir, name) for name in SCHEMAS])
        assert size > 0
        assert size_shuffle_partitions(spark, tiny_dir, target_bytes=4096, minimum=1) == -(-size // 4096)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(-(-size // 4096))
        assert size_shuffle_partitions(spark, tiny_dir) == 200
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
