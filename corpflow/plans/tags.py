"""Industry tags of companies, by keywords in their names and in what they own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.operators.taxonomy import keyword_hits
from corpflow.plans.inputs import Inputs
from corpflow.plans.registry import master_frame

# Default rules: (industry, tag, keyword).
TAG_RULES = (
    ("elec", "soft", "科技"), ("elec", "circuit", "电子"), ("equip", "smart", "机械"), ("energy", "chemical", "化工"),
    ("material", "textile", "纺织"), ("digital", "supply", "供应链"), ("digital", "supply", "物流"),
)
INDUSTRIES = ("elec", "equip", "energy", "material", "digital")


def company_tags(spark: SparkSession, data_dir: str, rules: Sequence[tuple[str, str, str]] = TAG_RULES) -> DataFrame:
    """Tags of every company of the master table, sorted, and one 0/1 column for each industry.

    A rule applies when its keyword occurs in the company's name or in the
    title of a right registered to it; all rules that apply count. Titles come
    down to one row per registry id and tag before they meet the companies, so
    an owner of very many rights costs no more than others.
    """
    inputs = Inputs(spark, data_dir)
    companies = master_frame(inputs).select("corp_code", "registry_id", "company_name")
    by_name = keyword_hits(companies, "corp_code", "company_name", rules, ["industry", "tag"])
    rights = inputs.table("ip_rights").where(F.col("registry_id").isNotNull())
    by_title = keyword_hits(rights, "registry_id", "title", rules, ["industry", "tag"])
    tags = by_name.unionByName(companies.join(by_title, "registry_id").select("corp_code", "industry", "tag"))
    found = tags.groupBy("corp_code").agg(
        F.array_sort(F.collect_set("tag")).alias("tags"),
        *[F.max((F.col("industry") == name).cast("int")).alias(f"ind_{name}") for name in INDUSTRIES])
    return companies.select("corp_code").join(found, "corp_code", "left").select(
        "corp_code", F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        *[F.coalesce(f"ind_{name}", F.lit(0)).alias(f"ind_{name}") for name in INDUSTRIES])
