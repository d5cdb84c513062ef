"""Declared schemas and readers for the registry and payment tables.

Tables are read with an explicit schema so that a drifted file fails loudly
instead of silently changing types, and so that no schema inference job runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "corp_registry": (
        "corp_code string, dt string, registry_id string, credit_code string, company_name string, "
        "company_type string, industry_code string, province_code string, county_code string, address string, "
        "reg_capital double, found_date date, cancel_date date, status string, frname string, contact_name string, "
        "contact_phone string, email string, is_listed int, updated_at timestamp"
    ),
    "fx_payments": (
        "rptno string, corp_code string, pay_date date, tx_code string, rcvpay_attr_code string, tx_ccy_code string, "
        "tx_amt_usd double, cp_rcver_name string, rcver_country_code string, settle_method_code string, "
        "safecode string, bank_code string, loaded_at timestamp"
    ),
    "fx_receipts": (
        "rptno string, corp_code string, rcv_date date, tx_code string, rcvpay_attr_code string, tx_ccy_code string, "
        "tx_amt_usd double, salefx_amt_usd double, deal_amt_usd double, cp_payer_name string, "
        "payer_country_code string, settle_method_code string, safecode string, bank_code string, loaded_at timestamp"
    ),
    "customs_lines": (
        "line_id long, entry_id string, corp_code string, direction string, decl_date date, trade_country_code string, "
        "custom_trade_mode_code string, merch_code string, g_unit string, qty double, deal_amt_usd double, "
        "consignee_name string"
    ),
    "rebate_rates": "goods_code string, start_date date, end_date date, tax_rebate_rate double",
    "acct_ledger": (
        "entry_id long, acct_no string, corp_code string, deal_date date, acct_type string, credit_amt_usd double, "
        "debit_amt_usd double, cp_name string"
    ),
    "guarantees": (
        "guar_id long, corp_code string, guar_type string, debtor_name string, creditor_name string, "
        "guar_amt_usd double, sign_date date, maturity_date date"
    ),
    "party_relations": (
        "corp_code string, source_key string, source_name string, destination_key string, destination_name string, "
        "source_degree int, destination_degree int, source_isperson int, destination_isperson int, position string, "
        "stake_ratio string"
    ),
    "adverse_records": (
        "record_id long, registry_id string, party_names string, list_type string, record_date date, "
        "amount_text string, detail string"
    ),
    "news_items": (
        "news_id long, url string, pub_time timestamp, event_type string, subject_name string, object_name string, "
        "sentence_locator string, content string"
    ),
    "job_posts": (
        "post_id long, registry_id string, company_name string, pub_date date, city string, job_title string, "
        "education string, salary_text string, headcount_text string"
    ),
    "fin_reports": (
        "report_id long, registry_id string, report_date date, revenue double, net_profit double, "
        "total_assets double, rd_expense double, employees long"
    ),
    "ip_rights": (
        "right_id long, registry_id string, owner_names string, right_type string, right_code string, title string, "
        "pub_date date"
    ),
    "public_notices": (
        "notice_id long, registry_id string, company_name string, notice_type string, partner_name string, "
        "deal_type string, exchange string, amount_text string, notice_date date"
    ),
    "park_members": "member_id long, registry_id string, park_name string, tag string",
}

# Business-date column of each dated fact table; its maximum ends trailing windows.
DATE_COLUMNS: dict[str, str] = {
    "fx_payments": "pay_date",
    "fx_receipts": "rcv_date",
    "customs_lines": "decl_date",
    "acct_ledger": "deal_date",
    "guarantees": "sign_date",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema (Parquet)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
