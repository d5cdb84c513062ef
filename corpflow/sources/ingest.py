"""Ingestion of raw cross-border payment and receipt reports into one flow table.

Both report tables are read with their declared schemas, cleaned (placeholder
text becomes NULL), aligned to one schema with a ``direction`` column, and
deduplicated per (direction, rptno): exact repeats and re-deliveries that
differ only in ``loaded_at`` collapse to the latest delivery. Rows without a
transaction code or amount go to a quarantine table with a reason.

The flow table is partitioned by direction and month of business date and
written with dynamic partition overwrite, so rerunning after a failure
replaces the partitions it touches instead of adding rows twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from corpflow.functions.clean import PLACEHOLDERS, null_if_placeholder, strip_ws
from corpflow.operators.entities import first_by_order
from corpflow.sources.files import path_exists, write_partitions
from corpflow.sources.tables import read_table

FLOW_COLUMNS = ["direction", "rptno", "corp_code", "biz_date", "tx_code", "rcvpay_attr_code", "tx_ccy_code",
                "tx_amt_usd", "cp_name", "country_code", "settle_method_code", "safecode", "bank_code", "loaded_at"]
TEXT_COLUMNS = ["rptno", "corp_code", "tx_code", "rcvpay_attr_code", "tx_ccy_code", "country_code",
                "settle_method_code", "safecode", "bank_code"]


def _placeholder_null(col: str):
    """The source value, or NULL when it is a placeholder after trimming."""
    return F.when(strip_ws(col).isin(list(PLACEHOLDERS)), F.lit(None).cast("string")).otherwise(F.col(col))


def aligned_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and receipts in one schema, cleaned, before deduplication."""
    pays = read_table(spark, data_dir, "fx_payments").select(
        F.lit("pay").alias("direction"), "rptno", "corp_code", F.col("pay_date").alias("biz_date"), "tx_code",
        "rcvpay_attr_code", "tx_ccy_code", "tx_amt_usd", F.col("cp_rcver_name").alias("cp_name"),
        F.col("rcver_country_code").alias("country_code"), "settle_method_code", "safecode", "bank_code", "loaded_at")
    rcvs = read_table(spark, data_dir, "fx_receipts").select(
        F.lit("rcv").alias("direction"), "rptno", "corp_code", F.col("rcv_date").alias("biz_date"), "tx_code",
        "rcvpay_attr_code", "tx_ccy_code", "tx_amt_usd", F.col("cp_payer_name").alias("cp_name"),
        F.col("payer_country_code").alias("country_code"), "settle_method_code", "safecode", "bank_code", "loaded_at")
    flows = pays.unionByName(rcvs)
    return flows.select(*[
        _placeholder_null(c).alias(c) if c in TEXT_COLUMNS
        else null_if_placeholder(c).alias(c) if c == "cp_name" else F.col(c) for c in FLOW_COLUMNS])


def quarantine_reason():
    return (F.when(F.col("tx_code").isNull(), F.lit("missing tx_code"))
            .when(F.col("tx_amt_usd").isNull(), F.lit("missing tx_amt_usd")))


def dedupe_flows(flows: DataFrame) -> DataFrame:
    """One row per (direction, rptno): the latest ``loaded_at``, ties broken by every other column."""
    return first_by_order(flows, ["direction", "rptno"], [("loaded_at", True)]).select(*FLOW_COLUMNS)


def ingest_flows(spark: SparkSession, data_dir: str, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Clean, deduplicate and publish the flow table; quarantine unusable rows. Returns the stored table.

    Adaptive execution decides how many tasks write a (direction, month) folder from the size of its rows.
    """
    flows = aligned_flows(spark, data_dir).withColumn("reason", quarantine_reason())
    bad = flows.where(F.col("reason").isNotNull())
    good = dedupe_flows(flows.where(F.col("reason").isNull()).drop("reason"))
    month = F.date_format("biz_date", "yyyyMM")
    write_partitions(bad.withColumn("biz_month", month), quarantine_dir, ["direction", "biz_month"])
    write_partitions(good.withColumn("biz_month", month), table_dir, ["direction", "biz_month"])
    if not path_exists(spark, table_dir):
        return good.where(F.lit(False))
    schema = StructType([f for f in good.schema.fields] + [StructField("biz_month", StringType())])
    stored = spark.read.schema(schema).parquet(table_dir)
    return stored.select(*FLOW_COLUMNS)


def ingest_fx_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load payment and receipt reports into the deduplicated flow table (``flows`` and ``flows_quarantine``
    under ``out_dir``, default the output root's ``ingest`` folder)."""
    from corpflow.session import output_root

    root = out_dir or os.path.join(output_root(spark), "ingest")
    return ingest_flows(spark, data_dir, os.path.join(root, "flows"), os.path.join(root, "flows_quarantine"))
