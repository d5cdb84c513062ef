"""Pool of risk indicators over a company's related parties.

Facts are reduced to one row per company (amounts) or per company and day
(dates) before they are spread over the relations, so the joins grow with the
number of relations and not with the payments of busy companies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpflow.functions.clean import null_if_placeholder
from corpflow.operators.graph import ego_neighbors
from corpflow.operators.indicators import (
    CAPITAL_CODES, REEXPORT_CODES, IndicatorSpec, Measure, codes, compute_indicators, flag, ratio_n, ratio_z, sum_where,
)
from corpflow.plans.inputs import RUN_MONTH, Inputs
from corpflow.plans.pools import ADVANCE, publish_pool
from corpflow.plans.registry import registry_survivors
from corpflow.plans.risk import shared_with_other
from corpflow.session import cut_lineage

STATE_OWNED = "国有独资"


def related_companies(inputs: Inputs, max_degree: int = 2) -> DataFrame:
    """(corp_code, related, degree): the other registry companies among the parties around each company."""
    ids = registry_survivors(inputs).where("registry_id IS NOT NULL").select(
        F.col("registry_id").alias("party_key"), F.col("corp_code").alias("related"))
    found = ego_neighbors(inputs.table("party_relations"), max_degree).join(ids, "party_key").where("related <> corp_code")
    return found.groupBy("corp_code", "related").agg(F.min("degree").alias("degree"))


def _spread(relations: DataFrame, facts: DataFrame) -> DataFrame:
    """``facts`` of each company, given to the companies that it is related to."""
    return relations.select("corp_code", "related").join(facts.withColumnRenamed("corp_code", "related"), "related").drop("related")


def nearest_days(own: DataFrame, other: DataFrame) -> DataFrame:
    """For each company and ``day`` of ``other``, the last own day up to it and the first from it on.

    Both tables are (corp_code, day). A company has one row a calendar day and
    kind, which bounds what is sorted together.
    """
    events = own.select("corp_code", "day", F.lit(True).alias("own")).unionByName(
        other.select("corp_code", "day", F.lit(False).alias("own"))).where("day IS NOT NULL").distinct()
    by_day = Window.partitionBy("corp_code").orderBy(F.unix_date("day"))
    own_day = F.when(F.col("own"), F.col("day"))
    return events.select(
        "corp_code", "day", "own", F.max(own_day).over(by_day.rangeBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.min(own_day).over(by_day.rangeBetween(0, Window.unboundedFollowing)).alias("after")).where("NOT own").drop("own")


def related_specs(relations: DataFrame) -> list[IndicatorSpec]:
    """The six indicators; ``relations`` is the result of ``related_companies``."""
    direct, advance = relations.where("degree = 1"), F.col("rcvpay_attr_code") == ADVANCE
    capital = codes("tx_code", CAPITAL_CODES)

    def capital_in(inputs: Inputs) -> DataFrame:
        received = inputs.window("fx_receipts").where(capital).groupBy("corp_code").agg(F.sum("tx_amt_usd").alias("amount"))
        return _spread(direct, received).groupBy("corp_code").agg(F.sum("amount").alias("related_capital"))

    def imports(inputs: Inputs) -> DataFrame:
        declared = inputs.window("customs_lines").where("direction = 'I'").groupBy("corp_code").agg(F.sum("deal_amt_usd").alias("amount"))
        return _spread(relations, declared).groupBy("corp_code").agg(F.sum("amount").alias("related_imports"))

    def advance_days(inputs: Inputs) -> DataFrame:
        return inputs.table("fx_payments").where(advance).select("corp_code", F.col("pay_date").alias("day")).distinct()

    def to_maturity(inputs: Inputs) -> DataFrame:
        due = inputs.table("guarantees").select("corp_code", F.col("maturity_date").alias("day")).distinct()
        near = nearest_days(advance_days(inputs), _spread(direct, due)).where(F.col("before") >= F.add_months("day", -1))
        return near.groupBy("corp_code").agg(F.min(F.date_diff("day", "before")).alias("days_to_maturity"))

    def to_capital(inputs: Inputs) -> DataFrame:
        received = inputs.table("fx_receipts").where(capital).select("corp_code", F.col("rcv_date").alias("day")).distinct()
        near = nearest_days(advance_days(inputs), _spread(direct, received))
        return near.groupBy("corp_code").agg(
            F.min(F.least(F.date_diff("day", "before"), F.date_diff("after", "day"))).alias("days_to_capital"))

    def reexport(inputs: Inputs) -> DataFrame:
        traders = inputs.table("fx_payments").select("corp_code", "tx_code").unionByName(
            inputs.table("fx_receipts").select("corp_code", "tx_code")).where(codes("tx_code", REEXPORT_CODES)).select("corp_code").distinct()
        phones = inputs.registry().select("corp_code", null_if_placeholder("contact_phone").alias("key")).where("key IS NOT NULL").distinct()
        holders = phones.join(traders, "corp_code", "left_semi").withColumnRenamed("corp_code", "holder")
        found = _spread(direct, traders).unionByName(shared_with_other(phones, holders))
        return found.distinct().withColumn("related_reexport", F.lit(True))

    def state_owned(inputs: Inputs) -> DataFrame:
        owned = registry_survivors(inputs).where(F.col("company_type") == STATE_OWNED).select("corp_code")
        return owned.unionByName(_spread(relations, owned)).distinct().withColumn("state_owned", F.lit(True))

    return [
        IndicatorSpec("corp_rel_prepay_capinc_prop", frame=capital_in, measures=[Measure("fx_payments", "own_advances", sum_where(advance))],
                      outputs=[("corp_rel_prepay_capinc_prop", ratio_n(F.col("own_advances"), F.col("related_capital")))]),
        IndicatorSpec("export_rel_import_ratio", frame=imports, measures=[
            Measure("customs_lines", "own_exports", sum_where(F.col("direction") == "E", "deal_amt_usd"))],
            outputs=[("export_rel_import_ratio", ratio_z(F.col("own_exports"), F.col("related_imports")))]),
        IndicatorSpec("prepay_rel_guar_interval", frame=to_maturity, outputs=[("prepay_rel_guar_interval", F.col("days_to_maturity"))]),
        IndicatorSpec("prepay_rel_guar_capinc_interval", frame=to_capital, outputs=[
            ("prepay_rel_guar_capinc_interval", F.col("days_to_capital"))]),
        IndicatorSpec("corp_rel_entreport", frame=reexport, outputs=[("corp_rel_entreport", flag(F.col("related_reexport")))]),
        IndicatorSpec("business_type", frame=state_owned, outputs=[("business_type", flag(F.col("state_owned")))]),
    ]


def related_indicator_pool(spark: SparkSession, data_dir: str, as_of: str = RUN_MONTH) -> DataFrame:
    """Six indicators over each company's related parties, stored as the month's pool ``related``."""
    inputs = Inputs(spark, data_dir)
    relations = cut_lineage(related_companies(inputs))
    return publish_pool(compute_indicators(inputs, related_specs(relations)), "related", as_of)
