"""Investment deals, mergers and listings, read from public notices: who invests in what, and how investments end."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import null_if_placeholder
from corpflow.functions.text import parse_money, split_names
from corpflow.operators.entities import resolve_names
from corpflow.operators.summaries import count_map, sum_map
from corpflow.plans.inputs import RUN_DATE, Inputs
from corpflow.plans.registry import registry_survivors
from corpflow.session import cut_lineage

MERGER, LISTING = "并购", "上市"
# Rounds in which a company is young and the risk high.
EARLY_ROUNDS = ("天使轮", "A轮")
JOINED_BY = "、"


def deal_frame(inputs: Inputs) -> DataFrame:
    """Every deal with its amount in yuan and the company it concerns, found by registry id or else by name.

    ``notice_id``, ``day``, ``deal_type``, ``exchange``, ``partner_name``,
    ``amount``, and the company's ``corp_code``, ``industry_code`` and
    ``province_code``, NULL if it isn't in the registry.
    """
    notices = inputs.table("public_notices").where("notice_type = 'deal'")
    companies = registry_survivors(inputs).select("corp_code", "registry_id", "industry_code", "province_code")
    by_id = companies.where("registry_id IS NOT NULL").groupBy("registry_id").agg(F.min("corp_code").alias("by_id"))
    found = resolve_names(notices, "company_name", inputs.registry()).join(by_id, "registry_id", "left")
    found = found.withColumn("corp_code", F.coalesce("by_id", "corp_match"))
    return found.join(companies.drop("registry_id"), "corp_code", "left").select(
        "notice_id", F.col("notice_date").alias("day"), null_if_placeholder("deal_type").alias("deal_type"),
        null_if_placeholder("exchange").alias("exchange"), "partner_name", parse_money("amount_text").alias("amount"),
        "corp_code", "industry_code", "province_code")


def deal_shares(deals: DataFrame) -> DataFrame:
    """One row per deal and investor: ``investor`` is its name key, and ``share`` its part of the amount.

    Investors who join a deal are taken to put in equal parts, so the shares of
    a deal add up to its amount. A name that a deal lists twice counts once.
    """
    names = F.transform(split_names("partner_name", JOINED_BY), F.upper)
    listed = deals.withColumn("investors", F.array_distinct(names)).where(F.size("investors") > 0)
    return listed.withColumn("share", F.col("amount") / F.size("investors")).withColumn("investor", F.explode("investors")).drop("investors")


def investor_profile(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """What each investor has put money into up to ``as_of``.

    ``investor`` (name key), ``n_deals``, ``n_companies`` (known ones),
    ``amount_yuan`` (its shares, NULL if no amount is known), ``risk_appetite``
    (the part of its deals in early rounds), JSON counts of deals by round,
    industry, province and year, and the amounts by year.
    """
    deals = deal_frame(Inputs(spark, data_dir)).where(F.col("day") <= F.lit(as_of))
    shares = cut_lineage(deal_shares(deals))
    early = F.coalesce(F.col("deal_type").isin(*EARLY_ROUNDS), F.lit(False)).cast("int")
    out = shares.groupBy("investor").agg(
        F.count(F.lit(1)).alias("n_deals"), F.count_distinct("corp_code").alias("n_companies"), F.sum("share").alias("amount_yuan"),
        F.avg(early).alias("risk_appetite"))
    year = F.year("day").cast("string")
    labels = {"by_round": F.col("deal_type"), "by_industry": F.col("industry_code"), "by_province": F.col("province_code"), "by_year": year}
    for name, label in labels.items():
        out = out.join(count_map(shares, ["investor"], F.coalesce(label, F.lit("other")), name, None), "investor")
    return out.join(sum_map(shares, ["investor"], year, F.round("share"), "amount_by_year"), "investor")


def exit_trends(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE, years: int = 5) -> DataFrame:
    """Investments, mergers and listings of each industry, added up to each of the last ``years`` year ends.

    One row per (``industry_code``, ``kind``, ``year_end``) with
    ``n_companies``, ``n_deals``, ``amount_yuan`` and, for listings, a JSON
    count by exchange in ``by_exchange``.
    """
    ends = [_dt.date(as_of.year - k, 12, 31) for k in range(years, 0, -1)]
    kind = F.when(F.col("deal_type") == LISTING, "listing").when(F.col("deal_type") == MERGER, "merger").otherwise("investment")
    deals = deal_frame(Inputs(spark, data_dir)).where("industry_code IS NOT NULL").withColumn("kind", kind)
    rows = cut_lineage(deals.withColumn("year_end", F.explode(F.filter(F.array(*map(F.lit, ends)), lambda end: F.col("day") <= end))))
    keys = ["industry_code", "kind", "year_end"]
    totals = rows.groupBy(*keys).agg(F.count_distinct("corp_code").alias("n_companies"), F.count(F.lit(1)).alias("n_deals"),
                                     F.sum("amount").alias("amount_yuan"))
    exchanges = count_map(rows.where("kind = 'listing'"), keys, F.coalesce("exchange", F.lit("other")), "by_exchange", None)
    return totals.join(exchanges, keys, "left")
