"""Pools of risk indicators, computed once a month and merged into any risk table after that.

A pool is a wide table with one row per company. It is stored as the month's
partition under ``indicator_pools/<name>``, so that a table which needs its
columns joins the stored rows (``merge_pool``) instead of computing them again.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.operators.indicators import (
    CAPITAL_CODES, GOODS_CODES, IndicatorSpec, Measure, codes, compute_indicators, dispersion, flag, ratio_n, ratio_n1, sum_where,
)
from corpflow.plans.inputs import RUN_MONTH, Inputs
from corpflow.plans.registry import registry_survivors
from corpflow.plans.risk import export_goods_ct_spec, export_higher_decleared_spec, special_export_ratio_spec
from corpflow.functions.clean import name_key
from corpflow.session import output_root
from corpflow.sources.files import replace_partition

ADVANCE = "A"
# Countries whose service and travel payments are watched for gambling.
RISKY_COUNTRIES = ("SGP", "VNM", "KHM", "MYS", "LAO", "MMR", "PHL", "MAC")
SERVICES, TRAVEL = "2", "223"
FREQUENT_PAYMENTS = 10
LARGE_PAYMENT = 1_000


def pool_path(spark: SparkSession, name: str) -> str:
    return os.path.join(output_root(spark), "indicator_pools", name)


def publish_pool(pool: DataFrame, name: str, as_of: str) -> DataFrame:
    """Stores a pool as partition ``as_of``, in place of an earlier run's, and returns the stored rows."""
    spark, path = pool.sparkSession, pool_path(pool.sparkSession, name)
    replace_partition(pool, path, "as_of", as_of)
    return spark.read.schema(pool.schema).parquet(f"{path}/as_of={as_of}")


def merge_pool(table: DataFrame, name: str, schema: str, as_of: str = RUN_MONTH) -> DataFrame:
    """``table`` with the columns of a stored pool, NULL for companies that it lacks; ``schema`` declares them, ``corp_code`` included.

    Raises an error if the pool wasn't published for ``as_of``.
    """
    spark = table.sparkSession
    return table.join(spark.read.schema(schema).parquet(f"{pool_path(spark, name)}/as_of={as_of}"), "corp_code", "left")


def trade_specs() -> list[IndicatorSpec]:
    """Indicators on advance payments and imports."""
    advance, trade = F.col("rcvpay_attr_code") == ADVANCE, F.col("tx_code").startswith("1")

    def capital(inputs: Inputs) -> DataFrame:
        return registry_survivors(inputs).select("corp_code", F.col("reg_capital").alias("regcap"))

    def by_count(inputs: Inputs) -> DataFrame:
        return dispersion(inputs.window("fx_payments").where(advance), "pay_date", F.col("rptno"), total=F.count_distinct).select(
            "corp_code", F.col("value").alias("varicoef"))

    return [
        IndicatorSpec("basic_regcap", frame=capital, outputs=[("basic_regcap", F.col("regcap"))]),
        IndicatorSpec("prepay_partner_ct", measures=[
            Measure("fx_payments", "partners", F.count_distinct(F.when(advance, F.col("cp_rcver_name"))))],
            outputs=[("prepay_partner_ct", F.coalesce("partners", F.lit(0)).cast("long"))]),
        export_goods_ct_spec("import_category_ct", "I"),
        special_export_ratio_spec("special_import_ratio", "I"),
        export_higher_decleared_spec(name="import_higher_decleared", direction="I"),
        IndicatorSpec("corp_prepay_capinc_prop", measures=[
            Measure("fx_payments", "advances", sum_where(advance)),
            Measure("fx_receipts", "capital_in", sum_where(codes("tx_code", CAPITAL_CODES)))],
            outputs=[("corp_prepay_capinc_prop", ratio_n(F.col("advances"), F.col("capital_in")))]),
        IndicatorSpec("prepay_trade_amt_ratio", measures=[
            Measure("fx_payments", "trade_advances", sum_where(advance & trade)), Measure("fx_payments", "trade_paid", sum_where(trade))],
            outputs=[("prepay_trade_amt_ratio", ratio_n1(F.col("trade_advances"), F.col("trade_paid")))]),
        IndicatorSpec("yf_prepay_ct_varicoef", frame=by_count, outputs=[("yf_prepay_ct_varicoef", F.col("varicoef").cast("double"))]),
    ]


def service_specs(countries: Sequence[str] = RISKY_COUNTRIES) -> list[IndicatorSpec]:
    """Indicators on service and travel payments."""
    service = F.coalesce(F.col("tx_code").startswith(SERVICES), F.lit(False))
    travel, risky = F.coalesce(F.col("tx_code").startswith(TRAVEL), F.lit(False)), F.col("rcver_country_code").isin(*countries)
    other = service & risky & ~travel
    amount = F.col("tx_amt_usd")

    def travel_spread(inputs: Inputs) -> DataFrame:
        monthly = inputs.window("fx_payments").where(travel & risky).groupBy("corp_code", F.trunc("pay_date", "month").alias("month")).agg(
            F.sum(amount).alias("amt"), F.count_distinct("rptno").alias("ct"))
        return monthly.groupBy("corp_code").agg(*[
            (F.var_pop(name) / F.when(F.avg(name) == 0, 1).otherwise(F.avg(name))).alias(f"travel_{name}") for name in ("amt", "ct")])

    def owner_paid(inputs: Inputs) -> DataFrame:
        owners = inputs.window("fx_receipts").where(codes("tx_code", CAPITAL_CODES)).select(
            "corp_code", name_key("cp_payer_name").alias("key")).where("key IS NOT NULL").distinct()
        paid = inputs.window("fx_payments").where(service).groupBy("corp_code", name_key("cp_rcver_name").alias("key")).agg(
            F.max(amount).alias("largest"))
        return paid.join(owners, ["corp_code", "key"]).groupBy("corp_code").agg(F.max("largest").alias("owner_largest"), F.lit(True).alias("owner_any"))

    return [
        IndicatorSpec("service_other", measures=[
            Measure("fx_payments", "other_ct", F.count_if(other)), Measure("fx_payments", "other_largest", F.max(F.when(other, amount)))],
            outputs=[("service_notravel_freq_pay", F.when(F.col("other_ct") > 0, flag(F.col("other_ct") > FREQUENT_PAYMENTS))),
                     ("service_nottravel_large_pay", F.when(F.col("other_ct") > 0, flag(F.col("other_largest") > LARGE_PAYMENT)))]),
        IndicatorSpec("travel_spread", frame=travel_spread, outputs=[
            ("travel_gamble_amt_varicoef", F.col("travel_amt")), ("travel_gamble_ct_varicoef", F.col("travel_ct"))]),
        IndicatorSpec("corp_servpay_genrcv_prop", measures=[
            Measure("fx_payments", "services_paid", sum_where(service)), Measure("fx_receipts", "goods_in", sum_where(codes("tx_code", GOODS_CODES)))],
            outputs=[("corp_servpay_genrcv_prop", ratio_n(F.col("services_paid"), F.col("goods_in")))]),
        IndicatorSpec("service_foreign_rel_largepay", frame=owner_paid, outputs=[
            ("service_foreign_rel_largepay", F.when(F.col("owner_any"), flag(F.col("owner_largest") > LARGE_PAYMENT)))]),
    ]


def trade_indicator_pool(spark: SparkSession, data_dir: str, as_of: str = RUN_MONTH) -> DataFrame:
    """Eight indicators on advance payments and imports per company, stored as the month's pool ``trade``."""
    return publish_pool(compute_indicators(Inputs(spark, data_dir), trade_specs()), "trade", as_of)


def service_indicator_pool(spark: SparkSession, data_dir: str, as_of: str = RUN_MONTH) -> DataFrame:
    """Six indicators on service and travel payments per company, stored as the month's pool ``services``."""
    return publish_pool(compute_indicators(Inputs(spark, data_dir), service_specs()), "services", as_of)
