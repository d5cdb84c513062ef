"""The party directory and the indicators over related companies, on small tables written here.

All companies, persons and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from corpflow.plans import parties, related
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


def company(code, **more):
    return {"corp_code": code, "dt": "20240331", "registry_id": f"r{code}", "company_name": f"{code}公司", "frname": "张三", **more}


def edge(root, key, degree=1, person=0):
    return {"corp_code": root, "source_key": f"r{root}", "source_name": root, "source_degree": 0, "source_isperson": 0,
            "destination_key": key, "destination_name": key, "destination_degree": degree, "destination_isperson": person}


def test_parties_are_resolved_classed_and_counted_once_a_fact(spark, folder):
    data = folder(
        corp_registry=[company("B", company_name="甲（深圳）公司"), company("A", company_name=" 甲(深圳)公司"), company("C", frname="null")],
        adverse_records=[{"record_id": 1, "party_names": "甲(深圳)公司、张四；张四,--"}, {"record_id": 2, "party_names": None},
                         {"record_id": 2, "party_names": "王五"}],
        news_items=[{"news_id": 7, "subject_name": "acme ltd", "object_name": "ACME LTD "}, {"news_id": 8, "subject_name": " ", "object_name": "acme ltd"}],
        guarantees=[{"guar_id": 3, "debtor_name": "甲（深圳）公司", "creditor_name": None}],
        public_notices=[{"notice_id": 5, "company_name": "张四", "partner_name": "张四、Acme Ltd、"}])
    rows = {row["party"]: tuple(row)[1:] for row in parties.party_directory(spark, data).collect()}
    assert rows == {
        "甲(深圳)公司": ("A", parties.COMPANY, 1, 0, 1, 0),
        "张四": (None, parties.PERSON, 1, 0, 0, 1),
        "王五": (None, parties.OTHER, 1, 0, 0, 0),
        "ACME LTD": (None, parties.OTHER, 0, 2, 0, 1)}


def test_directory_of_empty_tables_is_empty(spark, folder):
    assert parties.party_directory(spark, folder()).count() == 0


def test_indicators_over_related_companies(spark, folder):
    def paid(code, day, amount=None, attr="A", tx="121010"):
        return {"corp_code": code, "pay_date": day, "tx_amt_usd": amount, "rcvpay_attr_code": attr, "tx_code": tx}

    data = folder(
        corp_registry=[company("A", contact_phone="1"), company("B", company_type="国有独资"), company("C", contact_phone="1"), company("D")],
        party_relations=[edge("A", "rB"), edge("A", "rA"), edge("A", "rD", degree=2), edge("D", "rA"), edge("C", "rB", person=1)],
        fx_payments=[paid("A", D(2024, 2, 10), 100.0), paid("A", D(2024, 3, 1), 50.0), paid("C", D(2020, 1, 1), 1.0, None, "122010"),
                     paid("B", D(2024, 3, 31), 9.0, None)],
        fx_receipts=[{"corp_code": "B", "rcv_date": D(2024, 3, 5), "tx_code": "622011", "tx_amt_usd": 30.0},
                     {"corp_code": "D", "rcv_date": D(2024, 3, 1), "tx_code": "622011", "tx_amt_usd": 999.0}],
        customs_lines=[{"corp_code": "A", "direction": "E", "decl_date": D(2024, 3, 1), "deal_amt_usd": 80.0},
                       {"corp_code": "B", "direction": "I", "decl_date": D(2024, 3, 1), "deal_amt_usd": 10.0},
                       {"corp_code": "D", "direction": "I", "decl_date": D(2024, 3, 1), "deal_amt_usd": 30.0}],
        guarantees=[{"corp_code": "B", "maturity_date": D(2024, 3, 10)}, {"corp_code": "B", "maturity_date": D(2024, 2, 9)},
                    {"corp_code": "B", "maturity_date": D(2024, 6, 1)}, {"corp_code": "B", "maturity_date": None}])
    rows = {row["corp_code"]: tuple(row)[1:] for row in related.related_indicator_pool(spark, data).collect()}
    # A advanced 150 against B's 30 of capital; C shares A's phone and re-exported long ago; B is state-owned.
    assert rows["A"] == (5.0, 2.0, 9, 4, 1, 1)
    assert rows["B"] == (None, 0.0, None, None, 0, 1)
    # A person's key never leads to a company, and the re-exporting company itself doesn't count.
    assert rows["C"] == (None, 0.0, None, None, 0, 0)
    # D is related to A only, which received no capital and imported nothing.
    assert rows["D"] == (None, 0.0, None, None, 0, 0)
    again = {row["corp_code"]: tuple(row)[1:] for row in related.related_indicator_pool(spark, data).collect()}
    assert again == rows
