"""Why a company scores as it does: every risk indicator with its raw value and its points."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import null_if_placeholder
from corpflow.operators.scoring import quartile_points_many
from corpflow.operators.snapshots import value_changes
from corpflow.plans.inputs import RUN_DATE, Inputs, add_months
from corpflow.plans.registry import master_frame, survivor_series

SHARED = {"shared_phone": "contact_phone", "shared_email": "email", "shared_address": "address"}
RECORDS = ("enforcement", "lost_case", "penalty", "tax_arrears", "abnormal_operation", "court_notice")
PATENT_TYPES = ("发明专利", "实用新型", "外观设计")
RISK_CLASSES = {
    "structure": tuple(SHARED),
    "compliance": (*RECORDS, "equity_freeze", "capital", "rep_changes_6m", "rep_changes_2y"),
    "activity": ("posts", "tenders", "bids_won", "patents", "trademarks", "domains"),
}
LARGE_CAPITAL = 100_000
MANY_CHANGES = 3
RULE_POINTS = 4.0


def _shared_counts(inputs: Inputs, companies: DataFrame) -> DataFrame:
    """How many companies hold each company's phone, email and address: one row a company, 0 where nobody else does.

    Each value is first reduced to its number of holders, and its companies
    then look up that one row.
    """
    held = inputs.registry().select("corp_code", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), null_if_placeholder(column).alias("value"))
        for name, column in SHARED.items()])).alias("x")).select("corp_code", "x.*").where("value IS NOT NULL")
    holders = held.distinct().groupBy("name", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = companies.select("corp_code", F.explode(F.array(*[
        F.struct(F.lit(name).alias("name"), F.col(column).alias("value")) for name, column in SHARED.items()])).alias("x"))
    return own.select("corp_code", "x.*").join(holders, ["name", "value"]).groupBy("corp_code").agg(
        *[F.max(F.when(F.col("name") == name, F.col("n"))).alias(name) for name in SHARED])


def _counts(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    return rows.where(F.col("registry_id").isNotNull()).groupBy("registry_id").agg(*[c.alias(name) for name, c in measures.items()])


def risk_indicators(inputs: Inputs, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """One row per company of the master table with the raw value of each indicator, 0 where nothing is known."""
    companies = master_frame(inputs).select("corp_code", "registry_id", "reg_capital", *SHARED.values())
    list_type, notice, right = (F.col(name) for name in ("list_type", "notice_type", "right_type"))
    code = F.col("right_code")
    facts = [
        _counts(inputs.table("adverse_records"), {name: F.count_if(list_type == name) for name in RECORDS}),
        _counts(inputs.table("public_notices"), {name: F.count_if(notice == kind) for name, kind in (
            ("equity_freeze", "equity_freeze"), ("tenders", "tender"), ("bids_won", "bid_won"))}),
        _counts(inputs.table("job_posts"), {"posts": F.count_distinct("post_id")}),
        _counts(inputs.table("ip_rights"), {
            "patents": F.count_distinct(F.when(right.isin(*PATENT_TYPES), code)),
            "trademarks": F.count_distinct(F.when(right == "商标", code)),
            "domains": F.count_distinct(F.when(right == "域名", code))}),
    ]
    months = {"rep_changes_6m": 6, "rep_changes_2y": 24}
    changes = value_changes(survivor_series(inputs, as_of), "corp_code", "dt", "frname")
    day = F.to_date("dt", "yyyyMMdd")
    changes = changes.groupBy("corp_code").agg(
        *[F.count_if(day > F.lit(add_months(as_of, -n))).alias(name) for name, n in months.items()])
    rows = companies.withColumn("capital", F.col("reg_capital"))
    for frame in facts:
        rows = rows.join(frame, "registry_id", "left")
    rows = rows.join(_shared_counts(inputs, companies), "corp_code", "left").join(changes, "corp_code", "left")
    return rows.select("corp_code", *[F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias(name)
                                      for names in RISK_CLASSES.values() for name in names])


def risk_explanation(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE, top: float = 10.0) -> DataFrame:
    """Nineteen rows per company: ``indicator``, its ``risk_class``, ``raw`` value and ``points``.

    Large capital, changes of the representative and a lack of activity earn
    fixed points; all other indicators earn quartile points over all companies.
    """
    rules = {"capital": F.col("capital") >= LARGE_CAPITAL, "rep_changes_6m": F.col("rep_changes_6m") != 0,
             "rep_changes_2y": F.col("rep_changes_2y") >= MANY_CHANGES,
             **{name: F.col(name) == 0 for name in RISK_CLASSES["activity"]}}
    ranked = [name for names in RISK_CLASSES.values() for name in names if name not in rules]
    scored = quartile_points_many(risk_indicators(Inputs(spark, data_dir), as_of), ranked, top)
    points = {name: F.when(rule, F.lit(RULE_POINTS)).otherwise(0.0) for name, rule in rules.items()}
    points |= {name: F.col(f"p_{name}") for name in ranked}
    return scored.select("corp_code", F.explode(F.array(*[
        F.struct(F.lit(name).alias("indicator"), F.lit(kind).alias("risk_class"), F.col(name).alias("raw"), points[name].alias("points"))
        for kind, names in RISK_CLASSES.items() for name in names])).alias("x")).select("corp_code", "x.*")
