"""Composite indices and scorecards: credit standing, development index,
industry monthly series, and the risk, investment, attraction and
technology scorecards.

Each is a composition of distributed operators: per-company features are
aggregates joined to the registry master, scores are group statistics joined
back (``minmax_scale``, ``score_tree``), and global cut points are exact
percentiles reduced to scalars. Inputs that the tables do not hold (tenders,
patents, trademarks) are left out; their weight goes to the features that
exist, as each docstring says.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import clean_phone, headcount, null_if_placeholder
from corpflow.operators.graph import ego_neighbors as ego_neighbors_op
from corpflow.operators.ranking import join_group_stats, midrank_percent, rank_band, row_positions, running_total
from corpflow.operators.scoring import impute_group_mean, minmax_scale, percentile_stretch, pin_leaders
from corpflow.operators.scoring import quartile_points_many
from corpflow.operators.scoring import score_tree as score_tree_op
from corpflow.plans.inputs import PREVIOUS_SNAPSHOT, RUN_DATE, RUN_SNAPSHOT, Inputs
from corpflow.plans.registry import master_frame, registry_survivors
from corpflow.plans.scorecards import companies_by_registry, latest_reports
from corpflow.plans.reports import month_spine
from corpflow.session import cut_lineage, output_root
from corpflow.sources.files import replace_partition

# Education levels counted as graduates.
GRADUATE_LEVELS = ("本科", "硕士", "博士")
# Adverse list types, each a risk-scorecard feature.
RISK_LIST_TYPES = ("penalty", "default", "enforcement", "court_notice", "lost_case", "tax_arrears",
                   "abnormal_operation", "negative_list", "tax_fraud", "underground_banking")
# Credit score bands: lower edges and labels.
CREDIT_BANDS = ((500, "very_poor"), (530, "poor"), (560, "fair"), (580, "good"))
CREDIT_TOP_LABEL = "excellent"


def _years_between(start, end) -> F.Column:
    return F.floor(F.datediff(end, start) / 365)


# ---------------------------------------------------------------------------
# Credit standing


def credit_scores(inputs: Inputs, dt: str, as_of: _dt.date) -> DataFrame:
    """Registry credit score per company of snapshot ``dt``: a 450 base plus age (3 per year, at most 60),
    capital (10 per decimal digit of 10k CNY, at most 40), activity 30 and listing 20, minus 15 per
    adverse-list flag."""
    master = master_frame(inputs, dt)
    age = F.least(F.coalesce(_years_between(F.col("found_date"), F.lit(as_of)), F.lit(0)), F.lit(20))
    capital = F.least(F.log10(F.coalesce(F.col("reg_capital"), F.lit(0.0)) + 1) * 10, F.lit(40.0))
    flags = F.col("on_penalty") + F.col("on_default") + F.col("on_negative_list")
    score = (F.lit(450.0) + F.greatest(age, F.lit(0)) * 3 + F.greatest(capital, F.lit(0.0)) + F.col("is_active") * 30
             + F.coalesce(F.col("is_listed"), F.lit(0)) * 20 - flags * 15)
    return master.select("corp_code", "industry_code", "province_code", score.cast("double").alias("score"))


def credit_standing(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT, previous_dt: str = PREVIOUS_SNAPSHOT,
                    as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Credit standing per company: score band, top-percent bands within industry and province, and the
    trend against the previous month's score (``new`` when the company was not there)."""
    inputs = Inputs(spark, data_dir)
    now = credit_scores(inputs, dt, as_of)
    before = credit_scores(inputs, previous_dt, as_of - _dt.timedelta(days=as_of.day)).select(
        "corp_code", F.col("score").alias("prev_score"))
    band = None
    for edge, label in CREDIT_BANDS:
        band = F.when(F.col("score") < edge, F.lit(label)) if band is None else band.when(F.col("score") < edge, F.lit(label))
    banded = now.withColumn("score_band", band.otherwise(F.lit(CREDIT_TOP_LABEL)))
    banded = rank_band(banded, ["industry_code"], "score", out="industry_band")
    banded = rank_band(banded, ["province_code"], "score", out="region_band")
    joined = banded.join(before, "corp_code", "left")
    trend = (F.when(F.col("prev_score").isNull(), F.lit("new")).when(F.col("score") > F.col("prev_score"), F.lit("up"))
             .when(F.col("score") == F.col("prev_score"), F.lit("flat")).otherwise(F.lit("down")))
    return joined.select("corp_code", "score", "score_band", "industry_band", "region_band", trend.alias("trend"))


# ---------------------------------------------------------------------------
# Development index


def hiring_features(inputs: Inputs, as_of: _dt.date) -> DataFrame:
    """Per registry_id over the last year: headcount, posts and the graduate share of posts."""
    posts = inputs.table("job_posts").distinct().where(
        F.col("registry_id").isNotNull() & F.col("pub_date").between(F.add_months(F.lit(as_of), -12), F.lit(as_of)))
    grad = F.coalesce(null_if_placeholder("education").isin(list(GRADUATE_LEVELS)), F.lit(False))
    return posts.groupBy("registry_id").agg(
        F.sum(headcount("headcount_text")).cast("long").alias("heads"), F.count(F.lit(1)).alias("n_posts"),
        (F.sum(grad.cast("int")) / F.count(F.lit(1))).alias("graduate_share"))


def branch_counts(inputs: Inputs) -> DataFrame:
    """Distinct branch names per head-office name, from job posts named ``<head><city>分公司``."""
    posts = inputs.table("job_posts").select(F.trim("company_name").alias("name"), "city").distinct()
    branch = posts.where(F.col("name").endswith("分公司") & F.col("name").endswith(F.concat(F.col("city"), F.lit("分公司"))))
    head = F.expr("substring(name, 1, length(name) - length(city) - 3)")
    return branch.groupBy(head.alias("company_name")).agg(F.count_distinct("name").alias("n_branches"))


def adverse_counts(inputs: Inputs) -> DataFrame:
    """Per registry_id: records of each list type and in total."""
    records = inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
    return records.groupBy("registry_id").agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count(F.when(F.col("list_type") == t, 1)).alias(f"n_{t}") for t in RISK_LIST_TYPES])


# Pillar weights of the development index.
DEVELOPMENT_WEIGHTS = {"background": 25.0, "hiring": 15.0, "innovation": 20.0, "capital": 20.0, "risk": 20.0}


def development_index(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Development index of each company: five pillars of points, each scaled to its maximum and
    weighted 25/15/20/20/20, then a global mean-rank percentile.

    Background: capital rank 5, listed 10, branch rank 5. Hiring: graduate
    share 10, headcount rank 5. Innovation: R&D over revenue 10. Capital:
    listed 15. Risk: three clean-record flags 2.5 each and a descending
    adverse-record rank 5. Tender, patent, trademark and funding points have
    no input and are left out.
    """
    inputs = Inputs(spark, data_dir)
    master = master_frame(inputs).select("corp_code", "registry_id", "company_name", "reg_capital", "is_listed",
                                         "on_penalty", "on_default", "on_negative_list")
    reports = latest_reports(inputs).select("registry_id", "revenue", "rd_expense")
    rows = (master.join(hiring_features(inputs, as_of), "registry_id", "left")
            .join(branch_counts(inputs), "company_name", "left")
            .join(reports, "registry_id", "left")
            .join(adverse_counts(inputs).select("registry_id", "n_records"), "registry_id", "left"))
    base = cut_lineage(rows.withColumn("_all", F.lit(1)))
    ranked = {"reg_capital": ("cap_pct", False), "n_branches": ("branch_pct", False), "heads": ("heads_pct", False),
              "n_records": ("case_pct", True)}
    rows = base
    for column, (out, descending) in ranked.items():
        pct = midrank_percent(base.select("corp_code", "_all", column), ["_all"], column, out, descending)
        rows = rows.join(pct.select("corp_code", out), "corp_code")
    listed = F.coalesce(F.col("is_listed"), F.lit(0))
    rd_known = F.nanvl(F.try_divide(F.col("rd_expense"), F.col("revenue")), F.lit(None).cast("double"))
    rd_share = F.least(F.coalesce(rd_known, F.lit(0.0)), F.lit(1.0))
    pillars = {
        "background": F.col("cap_pct") * 5 + listed * 10 + F.col("branch_pct") * 5,
        "hiring": F.coalesce(F.col("graduate_share"), F.lit(0.0)) * 10 + F.col("heads_pct") * 5,
        "innovation": F.greatest(rd_share, F.lit(0.0)) * 10,
        "capital": listed * 15.0,
        "risk": ((1 - F.col("on_penalty")) + (1 - F.col("on_default")) + (1 - F.col("on_negative_list"))) * 2.5
                + F.col("case_pct") * 5,
    }
    scored = rows.select("corp_code", *[e.cast("double").alias(k) for k, e in pillars.items()])
    peaks = scored.agg(*[F.max(k).alias(k) for k in pillars]).first()
    index = sum((F.coalesce(F.try_divide(F.col(k) * 100.0, F.lit(peaks[k])), F.lit(0.0)) * (w / 100.0)
                 for k, w in DEVELOPMENT_WEIGHTS.items()), F.lit(0.0))
    scored = cut_lineage(scored.withColumn("index", index.cast("double")).withColumn("_all", F.lit(1)))
    return midrank_percent(scored, ["_all"], "index", "pct").drop("_all")


# ---------------------------------------------------------------------------
# Industry monthly series


def industry_monthly(spark: SparkSession, data_dir: str, start: _dt.date = _dt.date(2022, 1, 1),
                     end: _dt.date = _dt.date(2024, 3, 1)) -> DataFrame:
    """Monthly counts per taxonomy level and tag: new, dissolved and relocated companies, the active stock
    carried forward over every month, and the companies holding the tag.

    Levels: ``section`` (first letter of the industry code) and ``industry``
    (the full code). Relocations compare the county of consecutive registry
    snapshots and count in the later snapshot's month.
    """
    inputs = Inputs(spark, data_dir)
    survivors = registry_survivors(inputs).where(F.col("industry_code").isNotNull())
    tagged = survivors.select("corp_code", "found_date", "cancel_date", "county_code", F.explode(F.array(
        F.struct(F.lit("section").alias("level"), F.substring("industry_code", 1, 1).alias("tag")),
        F.struct(F.lit("industry").alias("level"), F.col("industry_code").alias("tag")))).alias("t")).select(
        "corp_code", "found_date", "cancel_date", "t.level", "t.tag")
    found = F.trunc("found_date", "month")
    cancel = F.trunc("cancel_date", "month")
    flows_new = tagged.where(found.between(F.lit(start), F.lit(end))).groupBy("level", "tag", found.alias("month")).agg(
        F.count_distinct("corp_code").alias("n_new"))
    flows_gone = tagged.where(cancel.between(F.lit(start), F.lit(end))).groupBy("level", "tag", cancel.alias("month")).agg(
        F.count_distinct("corp_code").alias("n_dissolved"))
    base = tagged.groupBy("level", "tag").agg(
        F.count_distinct(F.when(found < F.lit(start), F.col("corp_code"))).alias("_base_new"),
        F.count_distinct(F.when(cancel < F.lit(start), F.col("corp_code"))).alias("_base_gone"),
        F.count_distinct("corp_code").alias("n_companies"))
    snaps = sorted(r[0] for r in inputs.table("corp_registry").select("dt").distinct().collect())
    moves = []
    for old, new in zip(snaps, snaps[1:]):
        month = _dt.date(int(new[:4]), int(new[4:6]), 1)
        if not (start <= month <= end):
            continue
        a = registry_survivors(inputs, old).select("corp_code", F.col("county_code").alias("_old_county"))
        b = registry_survivors(inputs, new).select("corp_code", F.col("county_code").alias("_new_county"))
        moved = a.join(b, "corp_code").where(~F.col("_old_county").eqNullSafe(F.col("_new_county")))
        moves.append(moved.select("corp_code", F.lit(month).alias("month")))
    spine = month_spine(base.select("level", "tag", "n_companies", "_base_new", "_base_gone"), start, end)
    out = spine.join(flows_new, ["level", "tag", "month"], "left").join(flows_gone, ["level", "tag", "month"], "left")
    if moves:
        moved = moves[0]
        for frame in moves[1:]:
            moved = moved.unionByName(frame)
        relocated = (moved.join(tagged.select("corp_code", "level", "tag"), "corp_code")
                     .groupBy("level", "tag", "month").agg(F.count_distinct("corp_code").alias("n_relocated")))
        out = out.join(relocated, ["level", "tag", "month"], "left")
    else:
        out = out.withColumn("n_relocated", F.lit(0))
    out = (out.withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
           .withColumn("n_dissolved", F.coalesce("n_dissolved", F.lit(0)).cast("long"))
           .withColumn("n_relocated", F.coalesce("n_relocated", F.lit(0)).cast("long")))
    out = running_total(out, ["level", "tag"], "month", "n_new", "_cum_new")
    out = running_total(out, ["level", "tag"], "month", "n_dissolved", "_cum_gone")
    stock = F.col("_base_new") + F.col("_cum_new") - F.col("_base_gone") - F.col("_cum_gone")
    return out.select("level", "tag", "month", "n_new", "n_dissolved", "n_relocated",
                      stock.cast("long").alias("n_active"), F.col("n_companies").cast("long").alias("n_companies"))


# ---------------------------------------------------------------------------
# Risk scorecard


def risk_features(inputs: Inputs, as_of: _dt.date) -> DataFrame:
    """Nineteen risk features per company of the run snapshot.

    Ten adverse-record counts by list type; companies sharing the phone,
    email and address; related companies at degree 1 and those with adverse
    records; age in years, registered capital, inactivity and a missing
    valid phone.
    """
    survivors = registry_survivors(inputs)
    counts = adverse_counts(inputs).drop("n_records")
    shared = []
    for attr in ("contact_phone", "email", "address"):
        value = null_if_placeholder(attr)
        holders = survivors.select("corp_code", value.alias("v")).where(F.col("v").isNotNull())
        per_value = holders.groupBy("v").agg(F.count_distinct("corp_code").alias("n"))
        shared.append(holders.join(per_value, "v").groupBy("corp_code").agg(
            (F.max("n") - 1).alias(f"n_shared_{attr}")))
    neighbors = ego_neighbors_op(inputs.table("party_relations"), 1, True)
    flagged = inputs.table("adverse_records").where(F.col("registry_id").isNotNull()).select(
        F.col("registry_id").alias("party_key")).distinct().withColumn("_bad", F.lit(1))
    related = neighbors.join(flagged, "party_key", "left").groupBy("corp_code").agg(
        F.count(F.lit(1)).alias("n_related"), F.count("_bad").alias("n_related_adverse"))
    master = master_frame(inputs).select("corp_code", "registry_id", "found_date", "reg_capital", "is_active",
                                         "contact_phone")
    rows = master.join(counts, "registry_id", "left").join(related, "corp_code", "left")
    for frame in shared:
        rows = rows.join(frame, "corp_code", "left")
    count_cols = [f"n_{t}" for t in RISK_LIST_TYPES] + [f"n_shared_{a}" for a in ("contact_phone", "email", "address")] + [
        "n_related", "n_related_adverse"]
    return rows.select(
        "corp_code", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols],
        F.coalesce(_years_between(F.col("found_date"), F.lit(as_of)), F.lit(0)).cast("long").alias("age_years"),
        F.coalesce(F.col("reg_capital"), F.lit(0.0)).alias("reg_capital"),
        (1 - F.col("is_active")).alias("inactive"),
        F.when(clean_phone("contact_phone").isNull(), 1).otherwise(0).alias("no_valid_phone"))


def risk_scorecard(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE, top: float = 10.0,
                   floor: float = 7.0) -> DataFrame:
    """Risk scorecard: count features earn quartile points (0 stays 0), rules add points for inactivity,
    no valid phone and an age under one year, and the point total is stretched at its 70th and 90th
    percentiles onto floor-60, 60-80 and 80-99. Class: ``high`` from 80, ``medium`` from 60, else ``low``.

    The explanation table (``scorecard_explanation``) is published next to it, as partition ``as_of`` of
    ``risk_scorecard/explanation`` under the output root."""
    features = cut_lineage(risk_features(Inputs(spark, data_dir), as_of))
    count_cols = [c for c in features.columns if c.startswith("n_")]
    rules = {"inactive": F.col("inactive") * top, "no_valid_phone": F.col("no_valid_phone") * (top / 2),
             "age_years": F.when(F.col("age_years") < 1, top / 2).otherwise(0.0)}
    scored = quartile_points_many(features, count_cols, top).withColumns({f"p_{name}": points for name, points in rules.items()})
    total = sum((F.col(f"p_{c}") for c in (*count_cols, *rules)), F.lit(0.0))
    scored = scored.withColumn("risk_points", total.cast("double"))
    stretched = percentile_stretch(scored, "risk_points", floor, out="risk_score")
    klass = (F.when(F.col("risk_score") >= 80, F.lit("high")).when(F.col("risk_score") >= 60, F.lit("medium"))
             .otherwise(F.lit("low")))
    card = cut_lineage(stretched.withColumn("risk_class", klass))
    path = os.path.join(output_root(spark), "risk_scorecard", "explanation")
    replace_partition(scorecard_explanation(card, [*count_cols, *rules]), path, "as_of", as_of)
    return card.select(*features.columns, "risk_points", "risk_score", "risk_class")


def scorecard_explanation(scorecard: DataFrame, indicators: Sequence[str]) -> DataFrame:
    """One row per company and indicator of a scorecard: its ``raw`` value and the ``points`` it adds to the total."""
    return scorecard.select("corp_code", "risk_score", "risk_class", F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), F.col(c).cast("double").alias("raw"), F.col(f"p_{c}").cast("double").alias("points"))
        for c in indicators])).alias("e")).select("corp_code", "e.*", "risk_score", "risk_class")


# ---------------------------------------------------------------------------
# Investment, attraction and technology scorecards


def network_features(inputs: Inputs) -> DataFrame:
    """Per registry_id: distinct investees and distinct holders in the ownership edges."""
    edges = inputs.table("party_relations").where(F.col("position").isin("股东", "投资")).select(
        "source_key", "destination_key").distinct()
    out = edges.groupBy(F.col("source_key").alias("registry_id")).agg(F.count(F.lit(1)).alias("n_investees"))
    inc = edges.groupBy(F.col("destination_key").alias("registry_id")).agg(F.count(F.lit(1)).alias("n_holders"))
    return out.join(inc, "registry_id", "full")


INVESTMENT_TREE: dict[str, dict] = {
    "scale": {"weight": 0.25, "indicators": ["s_revenue", "s_total_assets"]},
    "profitability": {"weight": 0.25, "indicators": ["s_net_profit", "s_margin"]},
    "staffing": {"weight": 0.2, "indicators": ["s_employees", "s_heads"]},
    "network": {"weight": 0.15, "indicators": ["s_n_investees", "s_n_holders"]},
    "research": {"weight": 0.15, "indicators": ["s_rd_expense"]},
}


def investment_features(inputs: Inputs, as_of: _dt.date) -> DataFrame:
    companies = companies_by_registry(inputs).select("registry_id", "industry_code")
    reports = latest_reports(inputs).select("registry_id", "revenue", "net_profit", "total_assets", "rd_expense",
                                            F.col("employees").cast("double").alias("employees"))
    rows = (reports.join(companies, "registry_id")
            .join(hiring_features(inputs, as_of).select("registry_id", F.col("heads").cast("double").alias("heads")),
                  "registry_id", "left")
            .join(network_features(inputs), "registry_id", "left"))
    rows = rows.withColumn("margin", F.try_divide(F.col("net_profit"), F.col("revenue")))
    zero_filled = ("heads", "n_investees", "n_holders")
    return rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in zero_filled else F.col(c)
                         for c in rows.columns])


def investment_scorecard(spark: SparkSession, data_dir: str, leaders: DataFrame | None = None,
                         tree: Mapping[str, Mapping] | None = None, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Investment value scorecard: financial, staffing and network features imputed with the industry
    mean, min-max scaled within the industry, combined in five weighted modules; curated ``leaders``
    (registry_id, rank) are pinned near the industry maximum; the industry mean total is attached."""
    tree = tree or INVESTMENT_TREE
    features = cut_lineage(investment_features(Inputs(spark, data_dir), as_of))
    cols = ["revenue", "total_assets", "net_profit", "margin", "employees", "heads", "n_investees", "n_holders",
            "rd_expense"]
    imputed = impute_group_mean(features, cols, ["industry_code"])
    scaled = minmax_scale(imputed, cols, ["industry_code"])
    scored = score_tree_op(scaled, tree, ["industry_code"])
    if leaders is not None:
        scored = pin_leaders(scored, "total", ["industry_code"], leaders, "registry_id")
    means = scored.groupBy("industry_code").agg(F.avg("total").alias("industry_mean"))
    out = join_group_stats(scored, means, ["industry_code"])
    return out.select("registry_id", "industry_code", *[f"m_{m}" for m in tree], "total", "industry_mean")


def industry_growth(inputs: Inputs, year: int) -> DataFrame:
    """Per industry: total year-end revenue of ``year`` and its growth over the year before."""
    companies = companies_by_registry(inputs).select("registry_id", "industry_code")
    reports = inputs.table("fin_reports").where(
        F.col("report_date").isin(_dt.date(year, 12, 31), _dt.date(year - 1, 12, 31)))
    per_company = reports.groupBy("registry_id", "report_date").agg(F.max("revenue").alias("revenue"))
    joined = per_company.join(companies, "registry_id")
    totals = joined.groupBy("industry_code").agg(
        F.sum(F.when(F.year("report_date") == year, F.col("revenue"))).alias("market_size"),
        F.sum(F.when(F.year("report_date") == year - 1, F.col("revenue"))).alias("_prev"))
    return totals.select("industry_code", "market_size",
                         F.try_divide(F.col("market_size") - F.col("_prev"), F.col("_prev")).alias("market_growth"))


ATTRACTION_VALUE_TREE: dict[str, dict] = {
    "talent": {"weight": 0.4, "indicators": ["s_heads"]},
    "research": {"weight": 0.3, "indicators": ["s_rd_expense"]},
    "reputation": {"weight": 0.3, "indicators": ["s_clean"]},
}
ATTRACTION_FEASIBILITY_TREE: dict[str, dict] = {
    "market": {"weight": 0.4, "indicators": ["s_market_size", "s_market_growth"]},
    "margin": {"weight": 0.3, "indicators": ["s_margin"]},
    "investment": {"weight": 0.3, "indicators": ["s_n_investees"]},
}
# Positions separating attraction tiers.
ATTRACTION_TIERS = ((1000, "A"), (10000, "B"))


def attraction_scorecard(spark: SparkSession, data_dir: str, year: int = 2023, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Investment attraction: a value score (hiring, R&D, a clean record) and a feasibility score
    (industry market size and growth, margin, investments), averaged; companies are ranked on the
    average and tiered A (first 1,000), B (first 10,000) or C."""
    inputs = Inputs(spark, data_dir)
    features = investment_features(inputs, as_of).join(industry_growth(inputs, year), "industry_code", "left")
    records = adverse_counts(inputs).select("registry_id", "n_records")
    features = features.join(records, "registry_id", "left").withColumn(
        "clean", -F.coalesce(F.col("n_records"), F.lit(0)).cast("double"))
    cols = ["heads", "rd_expense", "clean", "market_size", "market_growth", "margin", "n_investees"]
    imputed = cut_lineage(impute_group_mean(features, cols, ["industry_code"]))
    market = ["market_size", "market_growth"]  # the same for a whole industry, so they are scaled across industries
    scaled = minmax_scale(minmax_scale(imputed, [c for c in cols if c not in market], ["industry_code"]), market, [])
    value = score_tree_op(scaled, ATTRACTION_VALUE_TREE, ["industry_code"]).select(
        "registry_id", F.col("total").alias("value_score"))
    feasible = score_tree_op(scaled, ATTRACTION_FEASIBILITY_TREE, []).select(
        "registry_id", F.col("total").alias("feasibility_score"))
    both = value.join(feasible, "registry_id").withColumn(
        "score", (F.col("value_score") + F.col("feasibility_score")) / 2)
    return rank_tiers(both, "score", "registry_id", ATTRACTION_TIERS, "C")


def rank_tiers(df: DataFrame, score: str, key: str, tiers=ATTRACTION_TIERS, rest: str = "C") -> DataFrame:
    """Global ``position`` of every row by descending ``score`` (ties by ``key``), and its tier: the first of
    ``tiers`` whose edge is at or behind the position, else ``rest``."""
    ranked = row_positions(df, [F.col(score).desc_nulls_last(), F.col(key)])
    tier = F.coalesce(*[F.when(F.col("position") <= edge, F.lit(label)) for edge, label in tiers], F.lit(rest))
    return ranked.withColumn("tier", tier)


TECHNOLOGY_WEIGHTS = {"s_rd_expense": 0.3, "s_rd_intensity": 0.3, "s_revenue_growth": 0.2, "s_rd_growth": 0.1,
                      "s_employees": 0.1}


def technology_scorecard(spark: SparkSession, data_dir: str, year: int = 2023, floor: float = 40.0) -> DataFrame:
    """Technology scorecard per company: R&D expense and intensity, year-end revenue and R&D growth and
    staff, scaled within the industry, weighted, then stretched at the 70th and 90th percentiles.
    Patent features have no input and are left out."""
    inputs = Inputs(spark, data_dir)
    companies = companies_by_registry(inputs).select("registry_id", "industry_code")
    year_ends = inputs.table("fin_reports").where(
        F.col("report_date").isin(_dt.date(year, 12, 31), _dt.date(year - 1, 12, 31)))
    per = year_ends.groupBy("registry_id").agg(
        F.max(F.when(F.year("report_date") == year, F.col("revenue"))).alias("rev"),
        F.max(F.when(F.year("report_date") == year - 1, F.col("revenue"))).alias("rev_prev"),
        F.max(F.when(F.year("report_date") == year, F.col("rd_expense"))).alias("rd"),
        F.max(F.when(F.year("report_date") == year - 1, F.col("rd_expense"))).alias("rd_prev"),
        F.max(F.when(F.year("report_date") == year, F.col("employees"))).cast("double").alias("employees"))
    rows = per.join(companies, "registry_id").select(
        "registry_id", "industry_code", F.col("rd").alias("rd_expense"),
        F.try_divide(F.col("rd"), F.col("rev")).alias("rd_intensity"),
        F.try_divide(F.col("rev") - F.col("rev_prev"), F.col("rev_prev")).alias("revenue_growth"),
        F.try_divide(F.col("rd") - F.col("rd_prev"), F.col("rd_prev")).alias("rd_growth"), "employees")
    cols = ["rd_expense", "rd_intensity", "revenue_growth", "rd_growth", "employees"]
    scaled = minmax_scale(impute_group_mean(rows, cols, ["industry_code"]), cols, ["industry_code"])
    total = sum((F.col(c) * w for c, w in TECHNOLOGY_WEIGHTS.items()), F.lit(0.0))
    scored = cut_lineage(scaled.withColumn("total", total.cast("double")))
    return percentile_stretch(scored, "total", floor, out="stretched").select(
        "registry_id", "industry_code", *TECHNOLOGY_WEIGHTS, "total", "stretched")

