"""Who holds whom, and how large the markets are: neighbourhoods, owners and industries."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpflow.functions.clean import parse_percent
from corpflow.operators.graph import neighbor_profile as neighbor_profile_op
from corpflow.plans.inputs import Inputs, add_months
from corpflow.plans.registry import master_frame
from corpflow.plans.scorecards import companies_by_registry

INVESTOR_POSITIONS = ("股东", "投资")
CONTROLLER_POSITION = "实际控制人"
NO_REPORT = _dt.date(1970, 12, 31)


def neighbor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Investment neighbourhood of every company: investees, provinces on either side and any listed neighbour."""
    inputs = Inputs(spark, data_dir)
    held = inputs.table("party_relations").where(
        F.col("position").isin(*INVESTOR_POSITIONS) & (F.col("source_isperson") == 0) & (F.col("destination_isperson") == 0)
        & (F.col("source_key") != F.col("destination_key")))
    holdings = held.select(F.col("source_key").alias("holder"), F.col("destination_key").alias("target")).distinct()
    master = master_frame(inputs).select("corp_code", "registry_id", "province_code")
    listed = inputs.registry().where(F.col("is_listed") == 1).select("registry_id", F.lit(None).cast("string"), F.lit(1)).distinct()
    attrs = master.select("registry_id", "province_code", F.lit(0)).union(listed).toDF("key", "region", "is_listed")
    found = neighbor_profile_op(holdings, attrs).withColumnRenamed("key", "registry_id")
    names = {"n_investees": "n_investees", "n_investor_regions": "n_investor_provinces",
             "n_investee_regions": "n_investee_provinces", "has_listed_neighbor": "has_listed"}
    return master.join(found, "registry_id", "left").select("corp_code", *[
        F.coalesce(F.col(old), F.lit(0)).cast("int" if new == "has_listed" else "long").alias(new) for old, new in names.items()])


def ownership_flags(spark: SparkSession, data_dir: str, final_share: float = 0.25, controller_share: float = 0.05) -> DataFrame:
    """Every company's holders: final or actual beneficiary, controller, and how many companies they hold.

    Beneficiaries are persons, or companies that nobody holds.
    """
    held = Inputs(spark, data_dir).table("party_relations").where(
        F.col("position").isin(*INVESTOR_POSITIONS, CONTROLLER_POSITION) & (F.col("destination_isperson") == 0)
        & (F.col("source_key") != F.col("destination_key")))
    pairs = held.groupBy(F.col("destination_key").alias("company_key"), F.col("source_key").alias("holder_key")).agg(
        F.max(parse_percent("stake_ratio")).alias("stake"), F.max("source_isperson").alias("person"),
        F.max((F.col("position") == CONTROLLER_POSITION).cast("int")).alias("controls"))
    holders = pairs.groupBy("holder_key").agg(F.count(F.lit(1)).alias("n_holdings"))
    owned = pairs.select(F.col("company_key").alias("holder_key"), F.lit(True).alias("owned")).distinct()
    rows = pairs.join(holders, "holder_key").join(owned, "holder_key", "left")
    ultimate = (F.col("person") == 1) | F.col("owned").isNull()
    flag = {"final_beneficiary": ultimate & (F.col("stake") > final_share), "actual_beneficiary": ultimate & (F.col("controls") == 1),
            "controller": F.col("stake") >= controller_share}
    return rows.select("company_key", "holder_key", "stake", *[F.when(c, 1).otherwise(0).alias(name) for name, c in flag.items()],
                       "n_holdings")


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market size of each industry: the latest twelve months' revenue, its growth and its share of the section.

    Reports add up from January, so a trailing year is the latest figure plus
    the last year end less the same date a year earlier.
    """
    inputs = Inputs(spark, data_dir)
    revenue = F.when(~F.isnan("revenue") & (F.abs("revenue") != F.lit(float("inf"))), F.col("revenue"))
    reports = inputs.table("fin_reports").select("registry_id", "report_date", revenue.alias("revenue"))
    last = reports.agg(F.max("report_date")).first()[0] or NO_REPORT
    best = reports.groupBy("registry_id", "report_date").agg(F.max("revenue").alias("revenue"))
    rows = best.join(companies_by_registry(inputs).select("registry_id", "industry_code"), "registry_id")

    def total(day: _dt.date) -> Column:
        return F.coalesce(F.sum(F.when(F.col("report_date") == F.lit(day), F.col("revenue"))), F.lit(0.0))

    def year_to(months: int) -> Column:
        day = add_months(last, -months)
        if (day.month, day.day) == (12, 31):
            return total(day)
        return total(day) + total(day.replace(year=day.year - 1, month=12, day=31)) - total(add_months(day, -12))

    sizes = rows.groupBy("industry_code").agg(year_to(0).alias("revenue"), year_to(12).alias("one"), year_to(24).alias("two"))
    section = F.sum("revenue").over(Window.partitionBy(F.substring("industry_code", 1, 1)))
    divisors = {"growth": F.col("one"), "two": F.col("two"), "share": section}
    ratio = {name: F.when(by > 0, F.col("revenue") / by) for name, by in divisors.items()}
    return sizes.select("industry_code", "revenue", ratio["growth"].alias("growth"),
                        F.when(ratio["two"] >= 0, F.sqrt(ratio["two"]) - 1).alias("cagr"), ratio["share"].alias("share"))
