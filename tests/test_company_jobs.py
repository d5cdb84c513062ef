"""Jobs on companies, rights, notices and parks, on small tables written here and compared with plain Python.

All companies, persons and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.errors import AnalysisException

from corpflow.operators.graph import linked_groups
from corpflow.operators.taxonomy import keyword_hits
from corpflow.plans import deals, explanation, indices, parks, people, pools, registry, tags, technology
from corpflow.plans.reports import EmptyPeriodError
from corpflow.sources.tables import SCHEMAS

D = dt.date


@pytest.fixture
def folder(spark, tmp_path):
    """Writes a data folder: tables given as lists of dicts, the others empty."""
    spark.conf.set("corpflow.output.dir", str(tmp_path / "out"))

    def write(**tables):
        for name, schema in SCHEMAS.items():
            columns = [part.split()[0] for part in schema.split(",")]
            rows = [tuple(row.get(column) for column in columns) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
        return str(tmp_path / "data")

    yield write
    spark.conf.unset("corpflow.output.dir")


def company(code, day="20240331", **more):
    return {"corp_code": code, "dt": day, "registry_id": f"r{code}", "company_name": f"{code}公司", "province_code": "44", "county_code": "440100",
            "industry_code": "F51", "status": "存续", "is_listed": 0, "frname": "张", "contact_phone": "13800000001",
            "updated_at": dt.datetime(2024, 1, 1), **more}


def as_dict(frame, *keys):
    return {tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row.asDict() for row in frame.collect()}


def test_keyword_hits_match_a_plain_loop(spark):
    rng = random.Random(1)
    letters = "ab科技."
    texts = [None, "", "a", *("".join(rng.choices(letters, k=rng.randrange(30))) for _ in range(200))]
    rules = [(f"l{k % 5}", "".join(rng.choices(letters, k=rng.randint(1, 5)))) for k in range(300)]
    got = keyword_hits(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), "id", "text", rules, ["label"]).collect()
    assert sorted(map(tuple, got)) == sorted({(k, label) for k, text in enumerate(texts) for label, word in rules if text and word in text})
    with pytest.raises(ValueError):
        keyword_hits(spark.createDataFrame([], "id long, text string"), "id", "text", [("l", "")], ["label"])


def test_tags_come_from_names_and_rights(spark, folder):
    data = folder(corp_registry=[company("A", company_name="甲科技供应链"), company("B"), company("C", registry_id="rA"), company("E", registry_id=None)],
                  ip_rights=[{"registry_id": "rA", "title": "化工装置"}, {"registry_id": "rA", "title": "化工"}, {"registry_id": "rB", "title": None},
                             {"registry_id": None, "title": "纺织"}])
    got = as_dict(tags.company_tags(spark, data), "corp_code")
    assert {code: row["tags"] for code, row in got.items()} == {"A": ["chemical", "soft", "supply"], "B": [], "C": ["chemical"], "E": []}
    assert [got["A"][f"ind_{name}"] for name in tags.INDUSTRIES] == [1, 0, 1, 0, 1]


def test_explanation_counts_changes_of_four_snapshots(spark, folder):
    names = {"20220228": "甲", "20230630": "乙", "20240131": "丙", "20240331": "丁", "20240430": "戊"}
    rows = [company("A", day, frname=name, reg_capital=100_000.0) for day, name in names.items()]
    rows += [company("A", "20240131", frname=None, contact_phone=None), company("B", contact_phone="13800000001"), company("C", contact_phone="13900000002")]
    data = folder(corp_registry=rows, adverse_records=[{"record_id": k, "registry_id": "rA", "list_type": "penalty"} for k in range(3)],
                  ip_rights=[{"registry_id": "rB", "right_type": "商标", "right_code": "1"}] * 2,
                  public_notices=[{"notice_id": 1, "registry_id": "rB", "notice_type": "bid_won"}])
    got = as_dict(explanation.risk_explanation(spark, data), "corp_code", "indicator")
    assert len(got) == 3 * 19 and sum(len(names) for names in explanation.RISK_CLASSES.values()) == 19
    wanted = {("A", "rep_changes_6m"): (2, 4), ("A", "rep_changes_2y"): (3, 4), ("B", "rep_changes_6m"): (0, 0), ("A", "capital"): (100_000, 4),
              ("A", "penalty"): (3, 10), ("B", "penalty"): (0, 0), ("A", "shared_phone"): (2, 5), ("C", "shared_phone"): (0, 0),
              ("B", "trademarks"): (1, 0), ("A", "trademarks"): (0, 4), ("B", "bids_won"): (1, 0)}
    assert {key: (got[key]["raw"], got[key]["points"]) for key in wanted} == wanted


def relation(root, source, target, position, **more):
    return {"corp_code": root, "source_key": source, "source_name": f"{source}名", "destination_key": target, "destination_name": f"{target}名",
            "source_degree": 0, "destination_degree": 1, "source_isperson": int(source.startswith("p")), "destination_isperson": 0,
            "position": position, **more}


def test_parks_count_a_shared_patent_once(spark, folder):
    right = {"right_type": "发明专利", "right_code": "1", "pub_date": D(2024, 2, 1)}
    data = folder(
        corp_registry=[company("A"), company("B", industry_code="C26"), company("Z", status="注销")],
        park_members=[{"registry_id": key, "park_name": park, "tag": tag} for key, park, tag in (
            ("rA", "east", "key"), ("rA", "east", None), ("rB", "east", "gazelle"), ("rB", "west", ""), ("rZ", "east", "key"), ("rZ", "old", None))],
        job_posts=[{"post_id": 1, "registry_id": "rA", "pub_date": D(2024, 3, 31), "headcount_text": "3人"}] * 2
                  + [{"post_id": 2, "registry_id": "rA", "pub_date": D(2024, 1, 1), "headcount_text": "若干"}],
        ip_rights=[right | {"registry_id": "rA"}, right | {"registry_id": "rB"}, right | {"registry_id": "rB", "right_type": "外观设计", "right_code": "2"},
                   right | {"registry_id": "rB", "right_code": "3", "pub_date": D(2023, 12, 31)}])
    for _ in range(2):
        got = as_dict(parks.park_monthly(spark, data), "park_name")
    assert set(got) == {"east", "west"}
    assert [got["east"][name] for name in ("n_companies", "n_key", "n_unicorn", "n_gazelle", "recruit_month", "recruit_year", "patents", "inventions",
                                           "utilities")] == [2, 1, 0, 1, 3, 4, 2, 1, 0]
    assert (got["west"]["patents"], got["west"]["recruit_year"], got["east"]["industries"]) == (2, 0, '{"C26":1,"F51":1}')


def test_parks_without_members_fail(spark, folder):
    with pytest.raises(EmptyPeriodError):
        parks.park_monthly(spark, folder(corp_registry=[company("A")]))


def test_stored_pool_is_merged_instead_of_computed(spark, folder):
    advance = {"corp_code": "A", "rcvpay_attr_code": "A", "tx_code": "121010", "tx_amt_usd": 10.0, "cp_rcver_name": "x"}
    data = folder(corp_registry=[company("A", reg_capital=5.0), company("B")],
                  fx_payments=[advance | {"rptno": rptno, "pay_date": D(2024, month, 1)} for rptno, month in (("1", 1), ("1", 1), ("2", 1), ("3", 2))])
    pool = pools.trade_indicator_pool(spark, data)
    got = as_dict(pool, "corp_code")
    assert (got["A"]["yf_prepay_ct_varicoef"], got["A"]["prepay_partner_ct"], got["A"]["basic_regcap"]) == (pytest.approx(0.25 / 1.5), 1, 5.0)
    assert (got["A"]["corp_prepay_capinc_prop"], got["A"]["prepay_trade_amt_ratio"], got["B"]["yf_prepay_ct_varicoef"]) == (40.0, 1.0, None)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pool.schema.fields)
    wide = pools.merge_pool(spark.createDataFrame([("A",), ("C",)], "corp_code string"), "trade", schema)
    assert {row["corp_code"]: row["prepay_partner_ct"] for row in wide.collect()} == {"A": 1, "C": None}
    with pytest.raises(AnalysisException):
        pools.merge_pool(wide, "trade", schema, "209901").count()


def test_service_payments(spark, folder):
    paid = {"corp_code": "A", "pay_date": D(2024, 3, 1), "rcver_country_code": "SGP", "tx_amt_usd": 500.0, "cp_rcver_name": "boss ltd"}
    data = folder(corp_registry=[company("A"), company("B")],
                  fx_payments=[paid | {"rptno": str(k), "tx_code": "222010"} for k in range(11)] + [paid | {"rptno": "t", "tx_code": "223010"}],
                  fx_receipts=[{"corp_code": "A", "rcv_date": D(2024, 3, 1), "tx_code": "622011", "tx_amt_usd": 1.0, "cp_payer_name": " BOSS LTD"}])
    got = as_dict(pools.service_indicator_pool(spark, data), "corp_code")
    assert list(got["A"].values())[1:] == [1, 0, 0.0, 0.0, 6000.0, 0] and set(list(got["B"].values())[1:]) == {None}


def test_patents_bids_and_growth(spark, folder):
    patent = {"registry_id": "rA", "right_type": "发明专利", "owner_names": "A"}
    bid = {"notice_type": "bid_won", "partner_name": "州", "notice_date": D(2024, 1, 1)}
    data = folder(
        corp_registry=[company("A"), company("B")],
        ip_rights=[patent | {"right_code": "1", "pub_date": D(2024, 1, 1)}, patent | {"right_code": "1", "pub_date": D(2022, 1, 1)},
                   patent | {"right_code": "2", "pub_date": D(2024, 3, 1), "owner_names": "A;B"}, patent | {"right_code": "3", "pub_date": D(2023, 3, 31)},
                   patent | {"right_code": "4", "pub_date": D(2024, 3, 2), "right_type": "外观设计"}, patent | {"right_code": "5", "pub_date": D(2024, 4, 1)}],
        public_notices=[bid | {"registry_id": "rB" if k else "rA", "amount_text": f"{9 - k}万元"} for k in range(5)]
                       + [bid | {"registry_id": "rA", "amount_text": text} for text in ("5万元", "1万元", None)],
        fin_reports=[{"registry_id": "rA", "report_date": D(year, 12, 31), "revenue": revenue} for year, revenue in (
            (2021, 50.0), (2022, 100.0), (2022, 80.0), (2023, float("nan")))])
    got = as_dict(technology.technology_features(spark, data), "registry_id")
    a = got["rA"]
    assert [a[name] for name in ("inventions", "other_patents", "sole_inventions", "sole_others", "recent_patents", "patent_growth")] == [3, 1, 2, 1, 2, 1.0]
    assert a["patent_weight"] == pytest.approx(1 / 3 + 1 + 1 / 2 + 1) and a["revenue_growth"] == 1.0
    assert a["bid_concentration"] == pytest.approx(14 / 15) and got["rB"]["bid_concentration"] == 1.0


def test_linked_groups_of_long_chains(spark):
    pairs = [(f"k{k:03}", f"k{k + 1:03}") for k in range(60)] + [("a", "b"), ("c", "b"), ("z", "z")]
    got = as_dict(linked_groups(spark.createDataFrame(pairs, "x string, y string")), "node")
    assert {key: row["root"] for key, row in got.items()} == {f"k{k:03}": "k060" for k in range(61)} | dict.fromkeys("abc", "c")


def test_people_are_one_across_companies(spark, folder):
    def post(person, target, position, name="李四", degree=1):
        return relation("A", person, target, position, source_name=name, destination_degree=degree)

    rows = [post("p1", "rA", "董事"), post("p2", "rA", "监事"), post("p2", "rB", "董事", "李 四", 2), post("p3", "rB", "股东", "李 四"),
            post("p3", "rC", "法定代表人", "李四"), post("p4", "rC", "董事", "--"), post("p5", "rC", "董事", "--"), post("p1", "rA", "董事")]
    got = as_dict(people.person_affiliations(spark, folder(party_relations=rows)), "company_key", "person_id")
    assert {key: (row["n_posts"], row["n_investments"], row["nearest_post"]) for key, row in got.items()} == {
        ("rA", "p3"): (2, 1, "rC"), ("rB", "p3"): (2, 0, "rA"), ("rC", "p3"): (2, 1, "rA"), ("rC", "p4"): (0, 0, None), ("rC", "p5"): (0, 0, None)}


def test_deals_are_split_among_their_investors(spark, folder):
    deal = {"notice_type": "deal", "registry_id": "rA", "deal_type": "A轮", "amount_text": "30万元", "notice_date": D(2022, 5, 1)}
    data = folder(corp_registry=[company("A"), company("B", company_name="乙公司")], public_notices=[
        deal | {"notice_id": 1, "partner_name": "x、Y、 y"}, deal | {"notice_id": 2, "partner_name": "X", "deal_type": "并购", "amount_text": None},
        deal | {"notice_id": 3, "registry_id": None, "company_name": "乙公司 ", "partner_name": "x", "notice_date": D(2023, 1, 1)},
        deal | {"notice_id": 4, "deal_type": "上市", "exchange": "港股", "partner_name": None}, deal | {"notice_id": 5, "notice_type": "tender"}])
    got = as_dict(deals.investor_profile(spark, data), "investor")
    assert set(got) == {"X", "Y"} and got["Y"]["amount_yuan"] == 150_000
    x = got["X"]
    assert (x["n_deals"], x["n_companies"], x["amount_yuan"], x["risk_appetite"]) == (3, 2, 450_000, pytest.approx(2 / 3))
    assert (json.loads(x["by_round"]), json.loads(x["by_year"])) == ({"A轮": 2, "并购": 1}, {"2022": 2, "2023": 1})
    trends = as_dict(deals.exit_trends(spark, data), "kind", "year_end")
    assert trends["investment", D(2022, 12, 31)]["amount_yuan"] == 300_000 and trends["investment", D(2023, 12, 31)]["n_companies"] == 2
    assert trends["listing", D(2023, 12, 31)]["by_exchange"] == '{"港股":1}' and ("merger", D(2021, 12, 31)) not in trends


def test_scorecard_publishes_why(spark, folder, tmp_path):
    rows = [company(code, found_date=D(2024, 1, 1), contact_phone=phone) for code, phone in (("A", "13800000001"), ("B", "13800000001"), ("C", None))]
    data = folder(corp_registry=rows, adverse_records=[{"record_id": k, "registry_id": "rA", "list_type": "penalty"} for k in range(3)])
    card = as_dict(indices.risk_scorecard(spark, data), "corp_code")
    why = spark.read.parquet(str(tmp_path / "out" / "risk_scorecard" / "explanation")).collect()
    for code, row in card.items():
        assert sum(w["points"] for w in why if w["corp_code"] == code) == row["risk_points"]
    assert {(w["indicator"], w["raw"]) for w in why if w["corp_code"] == "A" and w["points"]} == {("n_penalty", 3), ("n_shared_contact_phone", 1), ("age_years", 0)}
