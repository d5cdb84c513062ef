"""Financial features and scorecards over year-to-date company reports.

Reports are keyed by ``registry_id``; the company's industry and province come
from the registry master (one survivor per company). The pipeline is

    latest report per company -> features (joined to the master)
    -> imputation -> min-max / z-score / quartile / stretch scores
    -> module trees and explanation tables,

each step a DataFrame function, so a scorecard never leaves the cluster: the
group statistics are aggregates joined back, and global cut points are exact
percentiles reduced to a few scalars.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.operators.entities import first_by_order
from corpflow.operators.ranking import group_percentiles, join_group_stats
from corpflow.operators.ranking import midrank_percent as midrank_op, period_change as period_change_op
from corpflow.operators.ranking import rank_band as rank_band_op
from corpflow.operators.scoring import (
    explain_scores,
    impute_group_mean,
    minmax_scale,
    percentile_stretch,
    pin_leaders,
    quartile_points,
    score_tree as score_tree_op,
    zscore,
)
from corpflow.plans.inputs import Inputs
from corpflow.plans.registry import master_frame

# Financial features of the scorecards.
FEATURES = ["revenue", "net_profit", "total_assets", "rd_expense"]
REPORT_COLUMNS = ["report_id", "registry_id", "report_date", "revenue", "net_profit", "total_assets", "rd_expense",
                  "employees"]


def latest_reports(inputs: Inputs) -> DataFrame:
    """Newest report per registry_id; ties go to the greatest report_id."""
    reports = inputs.table("fin_reports")
    best = first_by_order(reports, ["registry_id"], [("report_date", True), ("report_id", True)])
    return best.select(*REPORT_COLUMNS)


def latest_report_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest financial report of each company, all columns."""
    return latest_reports(Inputs(spark, data_dir))


def companies_by_registry(inputs: Inputs) -> DataFrame:
    """One master record per registry_id: the smallest corp_code when several companies carry the id."""
    master = master_frame(inputs).where(F.col("registry_id").isNotNull())
    return first_by_order(master, ["registry_id"], [("corp_code", False)])


def feature_frame(inputs: Inputs) -> DataFrame:
    """Latest report per company with its industry and province (inner join to the master)."""
    companies = companies_by_registry(inputs).select("registry_id", "industry_code", "province_code")
    return latest_reports(inputs).join(companies, "registry_id")


def group_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's latest revenue beside its industry's mean and true median."""
    rows = feature_frame(Inputs(spark, data_dir)).where(F.col("revenue").isNotNull() & ~F.isnan("revenue"))
    means = rows.groupBy("industry_code").agg(F.avg("revenue").alias("group_mean"))
    medians = group_percentiles(rows, ["industry_code"], "revenue", [0.5]).withColumnRenamed("p0", "group_median")
    both = join_group_stats(join_group_stats(rows, means, ["industry_code"]), medians, ["industry_code"])
    return both.select(
        "registry_id", "industry_code", "revenue", "group_mean", "group_median")


def midrank_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of latest revenue within the industry, ties at their mean rank."""
    rows = feature_frame(Inputs(spark, data_dir))
    return midrank_op(rows, ["industry_code"], "revenue").select("registry_id", "industry_code", "pct")


def rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-percent band of each company's latest revenue within its province."""
    rows = feature_frame(Inputs(spark, data_dir)).where(F.col("revenue").isNotNull())
    return rank_band_op(rows, ["province_code"], "revenue").select("registry_id", "province_code", "band")


def revenue_by_date(inputs: Inputs) -> DataFrame:
    """Revenue per (registry_id, report_date): the maximum over that date's reports (restatements)."""
    return inputs.table("fin_reports").groupBy("registry_id", "report_date").agg(F.max("revenue").alias("revenue"))


def period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-on-quarter revenue change per company and report date."""
    daily = revenue_by_date(Inputs(spark, data_dir))
    return period_change_op(daily, ["registry_id"], "report_date", "revenue").select(
        "registry_id", "report_date", "revenue", "prev", "delta", "rel", "trend")


def trailing_twelve_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing-twelve-month revenue from year-to-date reports.

    With L the latest date with revenue: revenue(L) when L is a December 31,
    else revenue(L) + revenue(previous Dec 31) - revenue(L one year earlier).
    """
    daily = revenue_by_date(Inputs(spark, data_dir))
    latest = daily.where(F.col("revenue").isNotNull()).groupBy("registry_id").agg(
        F.max("report_date").alias("latest_date"))
    joined = daily.join(latest, "registry_id")
    prev_year_end = F.make_date(F.year("latest_date") - 1, F.lit(12), F.lit(31))
    parts = joined.groupBy("registry_id", "latest_date").agg(
        F.max(F.when(F.col("report_date") == F.col("latest_date"), F.col("revenue"))).alias("now"),
        F.max(F.when(F.col("report_date") == prev_year_end, F.col("revenue"))).alias("year_end"),
        F.max(F.when(F.col("report_date") == F.add_months("latest_date", -12), F.col("revenue"))).alias("then"))
    december = (F.month("latest_date") == 12) & (F.dayofmonth("latest_date") == 31)
    ttm = F.when(december, F.col("now")).otherwise(F.col("now") + F.col("year_end") - F.col("then"))
    return parts.select("registry_id", "latest_date", ttm.cast("double").alias("ttm_revenue"))


def imputed_features(inputs: Inputs) -> DataFrame:
    rows = feature_frame(inputs).select("registry_id", "industry_code", *FEATURES)
    return impute_group_mean(rows, FEATURES, ["industry_code"])


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Financial features with missing, NaN and infinite values replaced by the industry mean."""
    return imputed_features(Inputs(spark, data_dir))


def minmax_scores(inputs: Inputs, negative: Sequence[str] = (), imputed: DataFrame | None = None) -> DataFrame:
    base = imputed if imputed is not None else imputed_features(inputs)
    return minmax_scale(base, FEATURES, ["industry_code"], negative=negative)


def score_minmax(spark: SparkSession, data_dir: str, negative: Sequence[str] = ()) -> DataFrame:
    """Imputed features scaled to 0-99 within the industry (reversed for ``negative`` ones)."""
    scores = minmax_scores(Inputs(spark, data_dir), negative)
    return scores.select("registry_id", *[f"s_{c}" for c in FEATURES])


def score_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed revenue standardised within the industry by the sample standard deviation."""
    return zscore(imputed_features(Inputs(spark, data_dir)), "revenue", ["industry_code"]).select(
        "registry_id", "z_revenue")


def score_quartile(spark: SparkSession, data_dir: str, top: float = 10.0) -> DataFrame:
    """Points for imputed R&D expense by global quartile: 0, 25, 50, 75 or 100 % of ``top``."""
    return quartile_points(imputed_features(Inputs(spark, data_dir)), "rd_expense", top).select(
        "registry_id", "points")


def score_stretch(spark: SparkSession, data_dir: str, floor: float = 40.0) -> DataFrame:
    """The revenue score stretched at its 70th and 90th percentiles onto floor-60, 60-80 and 80-99."""
    scores = minmax_scores(Inputs(spark, data_dir))
    return percentile_stretch(scores, "s_revenue", floor).select("registry_id", "stretched")


def score_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long table of each company's imputed features, their scores and a risk class per score."""
    inputs = Inputs(spark, data_dir)
    imputed = imputed_features(inputs)
    return explain_scores(imputed, minmax_scores(inputs, imputed=imputed), "registry_id", FEATURES)


# Default module tree of the financial scorecard: module -> weight and indicator scores.
FINANCIAL_TREE: dict[str, dict] = {
    "scale": {"weight": 0.4, "indicators": ["s_revenue", "s_total_assets"]},
    "profit": {"weight": 0.35, "indicators": ["s_net_profit"]},
    "innovation": {"weight": 0.25, "indicators": ["s_rd_expense"]},
}


def score_tree(spark: SparkSession, data_dir: str, tree: Mapping[str, Mapping] | None = None) -> DataFrame:
    """Weighted module scorecard: indicator means per module, module min-max within the industry,
    weighted total."""
    tree = tree or FINANCIAL_TREE
    scores = minmax_scores(Inputs(spark, data_dir))
    scored = score_tree_op(scores, tree, ["industry_code"])
    return scored.select("registry_id", "industry_code", *[f"m_{m}" for m in tree], "total")


def pin_industry_leaders(features: DataFrame, leaders: DataFrame, divisor: float = 100.0) -> DataFrame:
    """Pin curated leaders' revenue score near the industry maximum: max x (1 - rank / divisor).

    ``features`` carries registry_id, industry_code and s_revenue;
    ``leaders`` is (registry_id, rank).
    """
    pinned = pin_leaders(features, "s_revenue", ["industry_code"], leaders, "registry_id", divisor, out="pinned")
    return pinned.select("registry_id", "industry_code", "s_revenue", "pinned")


def revenue_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max revenue scores per company with the industry (input of leader pinning)."""
    return minmax_scores(Inputs(spark, data_dir)).select("registry_id", "industry_code", "s_revenue")
