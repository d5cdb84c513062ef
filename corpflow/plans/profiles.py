"""Company and person profiles: activity counts and changes, dossiers and the
news digest.

Dossiers are long tables (one row per company or person and item) rather
than one nested record per company: a company with a huge number of
records then spreads over many tasks instead of one array in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import headcount, null_if_placeholder, strip_ws
from corpflow.operators.graph import party_ends
from corpflow.plans.graphs import neighbor_change
from corpflow.plans.inputs import PREVIOUS_SNAPSHOT, RUN_DATE, RUN_SNAPSHOT, Inputs
from corpflow.plans.registry import registry_survivors
from corpflow.plans.text import party_names

# Adverse list types per activity category.
ACTIVITY_CATEGORIES = {
    "cases": ("court_notice", "lost_case"),
    "penalties": ("penalty",),
    "enforcement": ("enforcement", "default"),
    "arrears": ("tax_arrears",),
}
# Dossier sections drawn from adverse records, by list type.
DOSSIER_RECORD_SECTIONS = {"court_notice": "suits", "lost_case": "suits", "penalty": "penalties",
                           "enforcement": "enforcement", "default": "defaults"}
# Relation positions of holders and officers.
HOLDER_POSITIONS = ("股东", "投资")
OFFICER_POSITIONS = ("法定代表人", "董事", "监事", "高管", "实际控制人")
# Polarity of news event types.
EVENT_POLARITY = {
    "bankruptcy": "negative", "penalty": "negative", "lawsuit": "negative", "default": "negative",
    "product_recall": "negative", "contract_win": "positive", "listing": "positive", "financing": "positive",
    "merger": "neutral", "executive_change": "neutral",
}


def activity_profile(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE,
                     dt: str = RUN_SNAPSHOT, previous_dt: str = PREVIOUS_SNAPSHOT) -> DataFrame:
    """Per company of the run snapshot: this-month and all-time counts of cases, penalties, enforcement
    and arrears records, job posts and headcount, news mentions, the address before and after the
    latest snapshot change, and the most frequent news event type with its polarity. Permit, tender
    and IP counts have no input table and are left out."""
    inputs = Inputs(spark, data_dir)
    month = F.lit(_dt.date(as_of.year, as_of.month, 1))
    survivors = registry_survivors(inputs, dt)
    records = inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
    this_month = F.trunc("record_date", "month") == month
    rec = records.groupBy("registry_id").agg(*[
        e for name, types in ACTIVITY_CATEGORIES.items() for e in (
            F.count(F.when(F.col("list_type").isin(list(types)) & this_month, 1)).alias(f"{name}_month"),
            F.count(F.when(F.col("list_type").isin(list(types)), 1)).alias(f"{name}_all"))])
    posts = inputs.table("job_posts").distinct().where(F.col("registry_id").isNotNull())
    post_month = F.trunc("pub_date", "month") == month
    hires = posts.groupBy("registry_id").agg(
        F.count(F.when(post_month, 1)).alias("posts_month"), F.count(F.lit(1)).alias("posts_all"),
        F.coalesce(F.sum(F.when(post_month, headcount("headcount_text"))), F.lit(0)).alias("heads_month"),
        F.sum(headcount("headcount_text")).alias("heads_all"))
    news = inputs.table("news_items")
    mentions = news.select("news_id", "pub_time", "event_type",
                           F.explode(F.array(strip_ws("subject_name"), strip_ws("object_name"))).alias("name"))
    names = survivors.select("corp_code", F.col("company_name").alias("name")).where(F.col("name").isNotNull())
    matched = mentions.join(names, "name").select("corp_code", "news_id", "pub_time", "event_type").distinct()
    news_counts = matched.groupBy("corp_code").agg(
        F.count_distinct(F.when(F.trunc(F.to_date("pub_time"), "month") == month, F.col("news_id"))).alias("news_month"),
        F.count_distinct("news_id").alias("news_all"))
    by_type = matched.groupBy("corp_code", "event_type").agg(F.count(F.lit(1)).alias("_n"))
    top_type = by_type.groupBy("corp_code").agg(
        F.min(F.struct((-F.col("_n")).alias("_o"), F.col("event_type").alias("t"))).alias("_top")).select(
        "corp_code", F.col("_top.t").alias("top_event_type"))
    before = registry_survivors(inputs, previous_dt).select("corp_code", F.col("address").alias("address_before"))
    out = (survivors.select("corp_code", "registry_id", F.col("address").alias("address_after"))
           .join(rec, "registry_id", "left").join(hires, "registry_id", "left")
           .join(news_counts, "corp_code", "left").join(top_type, "corp_code", "left").join(before, "corp_code", "left"))
    counts = [c for c in out.columns if c.endswith("_month") or c.endswith("_all")]
    out = out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) if c in counts else F.col(c)
                       for c in out.columns])
    moved = F.coalesce(~F.col("address_before").eqNullSafe(F.col("address_after")), F.lit(False))
    polarity = None
    for event, label in EVENT_POLARITY.items():
        cond = F.col("top_event_type") == event
        polarity = F.when(cond, F.lit(label)) if polarity is None else polarity.when(cond, F.lit(label))
    return out.select("corp_code", *sorted(counts), "address_before", "address_after",
                      F.when(F.col("address_before").isNotNull() & moved, 1).otherwise(0).alias("address_changed"),
                      "top_event_type", polarity.alias("top_polarity"))


def quarter_growth(recent: F.Column, prior: F.Column) -> F.Column:
    """(recent - prior) / prior; with no prior, 1 when something happened, else 0."""
    return (F.when(prior > 0, (recent - prior) / prior).when(recent > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def activity_changes(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE, dt: str = RUN_SNAPSHOT,
                     previous_dt: str = PREVIOUS_SNAPSHOT) -> DataFrame:
    """Per company: last-year branch minus head-office headcount, four quarter-on-quarter hiring growth
    rates ending at ``as_of``, the registered-capital change against the previous snapshot and the
    change in degree-1 related companies."""
    inputs = Inputs(spark, data_dir)
    survivors = registry_survivors(inputs, dt)
    posts = inputs.table("job_posts").distinct().withColumn("heads", headcount("headcount_text"))
    year = posts.where(F.col("pub_date").between(F.add_months(F.lit(as_of), -12), F.lit(as_of)))
    name = strip_ws("company_name")
    of_branch = F.coalesce(name.endswith(F.concat(F.col("city"), F.lit("分公司"))), F.lit(False))
    head = (year.where(F.col("registry_id").isNotNull() & ~of_branch).groupBy("registry_id")
            .agg(F.sum("heads").alias("head_heads")))
    branch_name = F.expr("substring(trim(company_name), 1, length(trim(company_name)) - length(city) - 3)")
    branch = (year.where(of_branch)
              .groupBy(branch_name.alias("company_name")).agg(F.sum("heads").alias("branch_heads")))
    bounds = [F.add_months(F.lit(as_of), -3 * k) for k in range(6)]
    quarter = {}
    for k in range(5):
        quarter[k] = F.sum(F.when((F.col("pub_date") > bounds[k + 1]) & (F.col("pub_date") <= bounds[k]), F.col("heads")))
    q = (posts.where(F.col("registry_id").isNotNull()).groupBy("registry_id")
         .agg(*[F.coalesce(quarter[k], F.lit(0)).alias(f"_q{k}") for k in range(5)]))
    q = q.select("registry_id", *[quarter_growth(F.col(f"_q{k}"), F.col(f"_q{k + 1}")).alias(f"growth_q{k + 1}")
                                  for k in range(4)])
    capital_before = registry_survivors(inputs, previous_dt).select("corp_code", F.col("reg_capital").alias("_cap_prev"))
    neighbors = neighbor_change(spark, data_dir, previous_dt, dt).select("corp_code", F.col("change").alias("related_change"))
    out = (survivors.select("corp_code", "registry_id", "company_name", "reg_capital")
           .join(head, "registry_id", "left").join(branch, "company_name", "left").join(q, "registry_id", "left")
           .join(capital_before, "corp_code", "left").join(neighbors, "corp_code", "left"))
    return out.select(
        "corp_code",
        (F.coalesce("branch_heads", F.lit(0)) - F.coalesce("head_heads", F.lit(0))).cast("long").alias("branch_minus_head"),
        *[F.coalesce(F.col(f"growth_q{k}"), F.lit(0.0)).alias(f"growth_q{k}") for k in range(1, 5)],
        (F.col("reg_capital") - F.col("_cap_prev")).alias("capital_change"),
        F.coalesce("related_change", F.lit(0)).cast("long").alias("related_change"))


def company_dossier(spark: SparkSession, data_dir: str, listed_only: bool = True, dt: str = RUN_SNAPSHOT,
                    previous_dt: str = PREVIOUS_SNAPSHOT, cohort: DataFrame | None = None) -> DataFrame:
    """Dossier of a cohort (``cohort`` rows of registry_id, else listed companies by default) as a long table
    (corp_code, section, item_key, item_name, detail, item_date).

    Sections: ``basics`` (the survivor record as JSON), ``change`` (fields that
    differ from the previous snapshot), ``branch`` (branches that advertise
    jobs under the company's name, with their first advert), ``holder`` and ``officer`` (relation
    edges into the company), and ``suits``, ``penalties``, ``enforcement``
    and ``defaults`` (adverse records).
    """
    inputs = Inputs(spark, data_dir)
    survivors = registry_survivors(inputs, dt)
    if cohort is not None:
        chosen = survivors.join(cohort.select("registry_id"), "registry_id", "left_semi")
    else:
        chosen = survivors.where(F.col("is_listed") == 1) if listed_only else survivors
    cohort = chosen.where(F.col("registry_id").isNotNull())
    ids = cohort.select("corp_code", "registry_id", "company_name")
    basics = cohort.select("corp_code", F.lit("basics").alias("section"), F.col("registry_id").alias("item_key"),
                           F.col("company_name").alias("item_name"),
                           F.to_json(F.struct(*[F.col(c) for c in ("credit_code", "company_type", "industry_code",
                                                                  "province_code", "county_code", "address",
                                                                  "reg_capital", "found_date", "status", "frname")]),
                                     {"ignoreNullFields": "false"}).alias("detail"),
                           F.col("found_date").alias("item_date"))
    prev = registry_survivors(inputs, previous_dt)
    fields = ["company_name", "address", "frname", "reg_capital", "status", "contact_phone"]
    both = cohort.select("corp_code", *[F.col(f).cast("string").alias(f"n_{f}") for f in fields]).join(
        prev.select("corp_code", *[F.col(f).cast("string").alias(f"o_{f}") for f in fields]), "corp_code")
    changes = both.select("corp_code", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"o_{f}").alias("old"), F.col(f"n_{f}").alias("new")) for f in fields]))
        .alias("c")).where(~F.col("c.old").eqNullSafe(F.col("c.new")))
    change_rows = changes.select("corp_code", F.lit("change").alias("section"), F.col("c.field").alias("item_key"),
                                 F.col("c.new").alias("item_name"),
                                 F.to_json(F.struct(F.col("c.old").alias("old"), F.col("c.new").alias("new")),
                                           {"ignoreNullFields": "false"}).alias("detail"),
                                 F.lit(_dt.datetime.strptime(dt, "%Y%m%d").date()).alias("item_date"))
    posts = inputs.table("job_posts").select(strip_ws("company_name").alias("branch"), "city", "pub_date").where(
        F.col("branch").endswith(F.concat(F.col("city"), F.lit("分公司"))))
    head_name = F.expr("substring(branch, 1, length(branch) - length(city) - 3)")
    found = posts.groupBy(head_name.alias("company_name"), "branch", "city").agg(F.min("pub_date").alias("item_date"))
    branches = found.join(ids.select("corp_code", "company_name"), "company_name").select(
        "corp_code", F.lit("branch").alias("section"), F.col("branch").alias("item_key"), F.col("branch").alias("item_name"),
        F.to_json(F.struct("city")).alias("detail"), "item_date")
    edges = inputs.table("party_relations").select("destination_key", "source_key", strip_ws("source_name").alias("name"),
                                                   "position", "stake_ratio").distinct()
    people = edges.join(ids.select("corp_code", F.col("registry_id").alias("destination_key")), "destination_key")
    section = (F.when(F.col("position").isin(list(HOLDER_POSITIONS)), F.lit("holder"))
               .when(F.col("position").isin(list(OFFICER_POSITIONS)), F.lit("officer")))
    people_rows = people.withColumn("section", section).where(F.col("section").isNotNull()).select(
        "corp_code", "section", F.col("source_key").alias("item_key"), F.col("name").alias("item_name"),
        F.to_json(F.struct("position", "stake_ratio")).alias("detail"), F.lit(None).cast("date").alias("item_date"))
    record_section = None
    for list_type, name in DOSSIER_RECORD_SECTIONS.items():
        cond = F.col("list_type") == list_type
        record_section = F.when(cond, F.lit(name)) if record_section is None else record_section.when(cond, F.lit(name))
    records = inputs.table("adverse_records").withColumn("section", record_section).where(F.col("section").isNotNull())
    record_rows = records.join(ids.select("corp_code", "registry_id"), "registry_id").select(
        "corp_code", "section", F.col("record_id").cast("string").alias("item_key"), F.col("list_type").alias("item_name"),
        F.to_json(F.struct("amount_text", "detail")).alias("detail"), F.col("record_date").alias("item_date"))
    out = basics
    for frame in (change_rows, branches, people_rows, record_rows):
        out = out.unionByName(frame)
    return out


def person_dossier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person dossier: one row per (person, company) with the person's distinct roles there, and the
    adverse records of that company whose party list names the person."""
    inputs = Inputs(spark, data_dir)
    edges = inputs.table("party_relations").where(F.col("source_isperson") == 1)
    roles = edges.groupBy(F.col("source_key").alias("person_key"), F.col("destination_key").alias("company_key")).agg(
        F.min(strip_ws("source_name")).alias("person_name"), F.min(strip_ws("destination_name")).alias("company_name"),
        F.array_sort(F.collect_set("position")).alias("roles"))
    records = inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
    named = party_names(records).join(records.select("record_id", "registry_id"), "record_id")
    hits = named.select(F.col("registry_id").alias("company_key"), F.col("party_name").alias("person_name"), "record_id")
    cases = hits.groupBy("company_key", "person_name").agg(F.count_distinct("record_id").alias("n_cases"))
    out = roles.join(cases, ["company_key", "person_name"], "left")
    return out.select("person_key", "person_name", "company_key", "company_name", "roles",
                      F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"))


def news_event_digest(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """News digest of events touching related parties.

    Items whose subject or object is a company in the ego networks are kept
    and merged by (event_type, subject, object): heat is the number of
    distinct URLs, with first and last publication time and a polarity from
    the event type. The subject's listing status comes from the run snapshot,
    and the nearest listed company is the listed root whose network holds
    the subject at the smallest degree (ties to the smallest code).
    """
    inputs = Inputs(spark, data_dir)
    ends = party_ends(inputs.table("party_relations")).where(F.col("isperson") == 0).select(
        "corp_code", strip_ws("name").alias("name"), "degree")
    known = ends.select("name").distinct()
    news = inputs.table("news_items").select("news_id", "url", "pub_time", "event_type",
                                             strip_ws("subject_name").alias("subject"),
                                             null_if_placeholder("object_name").alias("object"))
    touching = news.join(known.withColumnRenamed("name", "subject"), "subject", "left_semi").unionByName(
        news.join(known.withColumnRenamed("name", "object"), "object", "left_semi")).distinct()
    merged = touching.groupBy("event_type", "subject", "object").agg(
        F.count_distinct("url").alias("heat"), F.count_distinct("news_id").alias("n_items"),
        F.min("pub_time").alias("first_time"), F.max("pub_time").alias("last_time"))
    polarity = None
    for event, label in EVENT_POLARITY.items():
        cond = F.col("event_type") == event
        polarity = F.when(cond, F.lit(label)) if polarity is None else polarity.when(cond, F.lit(label))
    registry = inputs.registry(dt)
    listed_names = registry.where(F.col("is_listed") == 1).select(strip_ws("company_name").alias("subject")).distinct()
    listed_roots = registry.where(F.col("is_listed") == 1).select("corp_code").distinct()
    nearest = (ends.join(listed_roots, "corp_code", "left_semi").groupBy(F.col("name").alias("subject"))
               .agg(F.min(F.struct("degree", "corp_code")).alias("_near"))
               .select("subject", F.col("_near.corp_code").alias("nearest_listed"), F.col("_near.degree").alias("nearest_degree")))
    out = (merged.withColumn("polarity", polarity.otherwise(F.lit("neutral")))
           .join(listed_names.withColumn("subject_listed", F.lit(1)), "subject", "left")
           .join(nearest, "subject", "left"))
    return out.select("event_type", "subject", "object", "heat", "n_items", "first_time", "last_time", "polarity",
                      F.coalesce("subject_listed", F.lit(0)).alias("subject_listed"), "nearest_listed", "nearest_degree")
