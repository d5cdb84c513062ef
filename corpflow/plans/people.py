"""People of companies and what they do in others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import null_if_placeholder
from corpflow.operators.graph import person_affiliations as person_affiliations_op
from corpflow.operators.graph import person_ids
from corpflow.plans.inputs import Inputs
from corpflow.session import cut_lineage

POSTS = ("法定代表人", "董事", "监事", "高管")
INVESTMENTS = ("股东", "投资", "实际控制人")


def person_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outside posts and investments of every company's people, each person having one id across companies."""
    edges = Inputs(spark, data_dir).table("party_relations").where("source_isperson = 1 AND destination_isperson = 0")
    ties = cut_lineage(edges.select(
        F.col("destination_key").alias("company_key"), F.col("source_key").alias("person_key"), null_if_placeholder("source_name").alias("name"),
        F.col("position").isin(*POSTS).cast("int").alias("post"), F.col("position").isin(*INVESTMENTS).cast("int").alias("investment"),
        F.col("destination_degree").alias("degree")).distinct())
    return person_affiliations_op(ties.join(person_ids(ties), "person_key"))
