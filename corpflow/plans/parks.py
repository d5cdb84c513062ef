"""Statistics of industrial parks, whose members may sit in several parks at once."""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.operators.summaries import count_map
from corpflow.plans.explanation import PATENT_TYPES
from corpflow.plans.inputs import Inputs, add_months
from corpflow.plans.registry import master_frame
from corpflow.plans.reports import append_period, distinct_posts
from corpflow.session import cut_lineage, output_root

MEMBER_TAGS = ("key", "unicorn", "gazelle")


def park_members(inputs: Inputs) -> DataFrame:
    """One row per park and active member: ``park_name``, ``registry_id``, ``industry_code`` and a 0/1 column for each tag."""
    companies = master_frame(inputs).where("registry_id IS NOT NULL").groupBy("registry_id").agg(
        F.min(F.struct("corp_code", "is_active", "industry_code")).alias("c"))
    tags = inputs.table("park_members").groupBy("park_name", "registry_id").agg(*[
        F.coalesce(F.max((F.col("tag") == name).cast("int")), F.lit(0)).alias(name) for name in MEMBER_TAGS])
    return tags.join(companies.where("c.is_active = 1"), "registry_id").select(
        "park_name", "registry_id", "c.industry_code", *MEMBER_TAGS)


def park_figures(inputs: Inputs, month: _dt.date) -> DataFrame:
    """The figures of every park with a member, for ``month`` (its first day) and the year up to it.

    Headcounts come down to one row per company first. Patents are counted per
    park by their codes, so one that two members hold counts once there, and
    again in another park.
    """
    year, end = month.replace(month=1), add_months(month, 1)
    members = cut_lineage(park_members(inputs))
    totals = members.groupBy("park_name").agg(F.count(F.lit(1)).alias("n_companies"), *[F.sum(name).alias(f"n_{name}") for name in MEMBER_TAGS])
    posts = distinct_posts(inputs).where((F.col("pub_date") >= F.lit(year)) & (F.col("pub_date") < F.lit(end)))
    hired = posts.groupBy("registry_id").agg(
        F.sum(F.when(F.col("pub_date") >= F.lit(month), F.col("heads"))).alias("month"), F.sum("heads").alias("year"))
    hiring = members.join(hired, "registry_id").groupBy("park_name").agg(
        F.sum("month").alias("recruit_month"), F.sum("year").alias("recruit_year"))
    rights = inputs.table("ip_rights").where(
        F.col("right_type").isin(*PATENT_TYPES) & (F.col("pub_date") >= F.lit(year)) & (F.col("pub_date") < F.lit(end)))
    rights = rights.select("registry_id", "right_type", "right_code").distinct()
    codes = members.join(rights, "registry_id").groupBy("park_name", "right_code").agg(*[
        F.max((F.col("right_type") == name).cast("int")).alias(column) for column, name in (("inventions", PATENT_TYPES[0]), ("utilities", PATENT_TYPES[1]))])
    patents = codes.groupBy("park_name").agg(F.count(F.lit(1)).alias("patents"), F.sum("inventions").alias("inventions"), F.sum("utilities").alias("utilities"))
    mix = count_map(members.where("industry_code IS NOT NULL"), ["park_name"], F.col("industry_code"), "industries", None)
    rows = totals
    for frame in (hiring, patents, mix):
        rows = rows.join(frame, "park_name", "left")
    zeros = ("recruit_month", "recruit_year", "patents", "inventions", "utilities")
    return rows.select("park_name", "n_companies", *[f"n_{name}" for name in MEMBER_TAGS],
                       *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in zeros], F.coalesce("industries", F.lit("{}")).alias("industries"))


def park_monthly(spark: SparkSession, data_dir: str, month: _dt.date = _dt.date(2024, 3, 1), history_dir: str | None = None) -> DataFrame:
    """Members, hiring, patents and industries of every park in ``month``.

    The month is appended to the published history (``history_dir``, by
    default ``history/park_monthly`` under the output root) and replaces an
    earlier run's. A month without any member is an error.
    """
    history = history_dir or os.path.join(output_root(spark), "history", "park_monthly")
    figures = cut_lineage(park_figures(Inputs(spark, data_dir), month))
    stored = append_period(figures.withColumn("month", F.lit(month)), history, "month")
    return stored.where(F.col("month") == F.lit(month)).drop("month")
