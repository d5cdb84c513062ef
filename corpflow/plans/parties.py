"""Directory of every party that records, news, guarantees and notices name.

Mentions are made distinct per party and fact before they are counted, and
counted before any party is looked up in the registry. A name that half of all
facts mention is thus one row by the time it is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import company_name_key, null_if_placeholder
from corpflow.functions.text import split_names
from corpflow.operators.entities import resolve_names
from corpflow.plans.inputs import RUN_SNAPSHOT, Inputs

COMPANY, PERSON, OTHER = 0, 1, 2
SOURCES = ("adverse", "news", "guarantees", "notices")


def _mentions(facts: DataFrame, source: str, fact_id: str, names: Column) -> DataFrame:
    """(party, source, fact_id) of all ``names``, an array, in each row of ``facts``."""
    named = facts.select(F.col(fact_id).alias("fact_id"), F.explode(names).alias("name"))
    return named.select(company_name_key(null_if_placeholder("name")).alias("party"), F.lit(source).alias("source"), "fact_id")


def party_mentions(inputs: Inputs) -> DataFrame:
    """Which fact names which party: distinct (party, source, fact_id), the party by its name key."""
    notices = inputs.table("public_notices")
    found = _mentions(inputs.table("adverse_records"), "adverse", "record_id", split_names("party_names"))
    for other in (
        _mentions(inputs.table("news_items"), "news", "news_id", F.array("subject_name", "object_name")),
        _mentions(inputs.table("guarantees"), "guarantees", "guar_id", F.array("debtor_name", "creditor_name")),
        _mentions(notices, "notices", "notice_id", F.array("company_name")),
        _mentions(notices, "notices", "notice_id", F.split("partner_name", "、")),
    ):
        found = found.unionByName(other)
    return found.where("party IS NOT NULL AND party <> ''").distinct()


def surnames(registry: DataFrame) -> DataFrame:
    """First characters of the representatives' names: at most as many rows as there are characters."""
    names = registry.select(company_name_key(null_if_placeholder("frname")).alias("name")).where("name IS NOT NULL")
    return names.select(F.substring("name", 1, 1).alias("surname")).distinct()


def party_directory(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """One row per party: its registry company, its ``kind`` and how many facts of each source name it.

    ``kind`` is 0 for a company of the registry, 1 for a person (two or three
    characters that begin like a representative's name) and 2 for any other.
    """
    inputs = Inputs(spark, data_dir)
    counts = party_mentions(inputs).groupBy("party").agg(*[
        F.count(F.when(F.col("source") == source, F.col("fact_id"))).alias(f"n_{source}") for source in SOURCES])
    found = resolve_names(counts, "party", inputs.registry(dt)).withColumn("surname", F.substring("party", 1, 1))
    found = found.join(F.broadcast(surnames(inputs.registry(dt)).withColumn("is_surname", F.lit(True))), "surname", "left")
    kind = (F.when(F.col("corp_match").isNotNull(), COMPANY)
            .when(F.length("party").between(2, 3) & F.col("is_surname"), PERSON).otherwise(OTHER))
    return found.select("party", F.col("corp_match").alias("corp_code"), kind.cast("int").alias("kind"),
                        *[f"n_{source}" for source in SOURCES])
