"""What shows a company's technical strength: its patents, research hiring, won bids and growth."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpflow.functions.clean import null_if_placeholder
from corpflow.functions.text import parse_money
from corpflow.plans.explanation import PATENT_TYPES
from corpflow.plans.indices import GRADUATE_LEVELS
from corpflow.plans.inputs import RUN_DATE, Inputs, add_months
from corpflow.plans.registry import master_frame
from corpflow.plans.reports import distinct_posts

SOFTWARE = "软件著作权"
TOP_BIDS = 5


def patent_features(rights: DataFrame, as_of: _dt.date) -> DataFrame:
    """Patents of each company by kind, ownership and age, from ``ip_rights`` rows up to ``as_of``.

    A patent counts once however often it is listed, from its first
    publication. It is solely owned if no listing names a second owner. An old
    patent weighs less: 1 / (1 + its age in whole years).
    """
    invention = F.max((F.col("right_type") == PATENT_TYPES[0]).cast("int"))
    other = F.max(F.col("right_type").isin(*PATENT_TYPES[1:]).cast("int"))
    patents = rights.where(F.col("right_type").isin(*PATENT_TYPES)).groupBy("registry_id", "right_code").agg(
        invention.alias("invention"), other.alias("other"), F.min("pub_date").alias("first"),
        F.min((~F.col("owner_names").contains(";")).cast("int")).alias("sole"))
    year, before = (F.lit(add_months(as_of, -months)) for months in (12, 24))
    recent, prior = F.col("first") > year, (F.col("first") > before) & (F.col("first") <= year)
    age = F.floor(F.datediff(F.lit(as_of), "first") / 365)
    found = patents.groupBy("registry_id").agg(
        F.sum("invention").alias("inventions"), F.sum("other").alias("other_patents"),
        F.sum(F.col("invention") * F.col("sole")).alias("sole_inventions"), F.sum(F.col("other") * F.col("sole")).alias("sole_others"),
        F.count_if(recent).alias("recent_patents"), F.count_if(prior).alias("prior"), F.sum(1 / (1 + age)).alias("patent_weight"))
    return found.withColumn("patent_growth", F.try_divide(F.col("recent_patents") - F.col("prior"), F.col("prior"))).drop("prior")


def bid_concentration(notices: DataFrame, top: int = TOP_BIDS) -> DataFrame:
    """How much of each company's won amounts lies among the ``top`` largest awards of the partner concerned.

    ``notices`` are (``registry_id``, ``partner``, ``amount``). Equal amounts
    share the better rank, so an award belongs to the largest if it is no
    smaller than the last of them. Only that limit is kept for each partner;
    every task first keeps its own largest, so a very busy partner is not
    sorted in one place.
    """
    ranked = notices.withColumn("k", F.row_number().over(Window.partitionBy("partner").orderBy(F.desc("amount"))))
    limits = ranked.where(F.col("k") <= top).groupBy("partner").agg(F.min("amount").alias("limit"))
    sums = notices.where("registry_id IS NOT NULL").join(limits, "partner").groupBy("registry_id").agg(
        F.sum(F.when(F.col("amount") >= F.col("limit"), F.col("amount")).otherwise(0.0)).alias("among"), F.sum("amount").alias("all"))
    return sums.select("registry_id", F.try_divide("among", "all").alias("bid_concentration"))


def year_end_growth(reports: DataFrame) -> DataFrame:
    """Growth of each company's revenue between its latest December 31 with a finite figure and the one a year earlier."""
    finite = F.col("revenue").isNotNull() & ~F.isnan("revenue") & (F.abs("revenue") != float("inf"))
    year_ends = reports.where(finite & (F.month("report_date") == 12) & (F.dayofmonth("report_date") == 31))
    revenue = year_ends.groupBy("registry_id", F.year("report_date").alias("year")).agg(F.max("revenue").alias("revenue"))
    latest = revenue.groupBy("registry_id").agg(F.max(F.struct("year", "revenue")).alias("now"))
    before = revenue.select("registry_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("before"))
    pairs = latest.select("registry_id", "now.*").join(before, ["registry_id", "year"])
    return pairs.select("registry_id", (F.try_divide("revenue", "before") - 1).alias("revenue_growth"))


def technology_features(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Technology features of every company with a registry id, from facts dated up to ``as_of``.

    ``research_staff`` is the headcount sought in posts that ask for a degree.
    """
    inputs, end = Inputs(spark, data_dir), F.lit(as_of)
    rights = inputs.table("ip_rights").where(F.col("registry_id").isNotNull() & (F.col("pub_date") <= end))
    software = rights.where(F.col("right_type") == SOFTWARE).groupBy("registry_id").agg(F.count_distinct("right_code").alias("software"))
    posts = distinct_posts(inputs).where((F.col("pub_date") <= end) & null_if_placeholder("education").isin(*GRADUATE_LEVELS))
    staff = posts.groupBy("registry_id").agg(F.sum("heads").alias("research_staff"))
    bids = inputs.table("public_notices").where(
        (F.col("notice_type") == "bid_won") & (F.col("notice_date") > F.lit(add_months(as_of, -12))) & (F.col("notice_date") <= end)).select(
        "registry_id", null_if_placeholder("partner_name").alias("partner"), parse_money("amount_text").alias("amount"))
    bids = bids.where("partner IS NOT NULL AND amount IS NOT NULL")
    rows = master_frame(inputs).where("registry_id IS NOT NULL").select("registry_id").distinct()
    for frame in (patent_features(rights, as_of), software, staff, bid_concentration(bids),
                  year_end_growth(inputs.table("fin_reports").where(F.col("report_date") <= end))):
        rows = rows.join(frame, "registry_id", "left")

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).cast("long").alias(name)

    return rows.select(
        "registry_id", *map(count, ("inventions", "other_patents", "sole_inventions", "sole_others", "recent_patents")), "patent_growth",
        F.coalesce("patent_weight", F.lit(0.0)).alias("patent_weight"), *map(count, ("software", "research_staff")),
        "bid_concentration", "revenue_growth")
