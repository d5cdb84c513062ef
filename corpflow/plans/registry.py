"""Registry jobs: survivors, the company master and vertex tables, snapshot
selection and change logs, contact cleaning and name resolution.

The registry holds full monthly snapshots (``dt``); a code may occur twice in
one snapshot with conflicting values. Every job that needs one record per
company uses the same survivor rule (``registry_survivors``), so the vertex
table, the master table and the reports agree on each company's values.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import clean_email, clean_phone, is_mobile, null_if_placeholder
from corpflow.operators.entities import md5_id, resolve_names, survive_complete
from corpflow.plans.inputs import PREVIOUS_SNAPSHOT, RUN_DATE, RUN_SNAPSHOT, Inputs
from corpflow.session import output_root
from corpflow.sources.files import replace_partition, write_partitions
from corpflow.sources.tables import DATE_COLUMNS, read_table

# Columns of the company vertex; the survivor has the fewest blanks among them.
VERTEX_COLUMNS = ["registry_id", "company_name", "province_code", "county_code", "frname", "contact_phone"]
# Tie order of survivors with equally many blanks: newest update, then smallest name and phone.
SURVIVOR_TIES = [("updated_at", True), ("company_name", False), ("contact_phone", False)]
# Status words of a company in business.
ACTIVE_STATUS_WORDS = ("存续", "在营", "开业")
# Adverse list types flagged on the master table.
MASTER_LIST_TYPES = ("penalty", "default", "negative_list")
# Columns compared by the registry change log.
CHANGE_COLUMNS = ["company_name", "province_code", "county_code", "frname", "contact_phone"]


def registry_survivors(inputs: Inputs, dt: str | None = None) -> DataFrame:
    """One cleaned registry record per corp_code of snapshot ``dt``.

    The survivor has the fewest NULL or placeholder values over the vertex
    columns; ties go to the newest ``updated_at``, then the smallest name and
    phone, then every other column, so the choice is deterministic. Text is
    trimmed and placeholders are NULL.
    """
    rows = inputs.registry(dt)
    return survive_complete(rows, "corp_code", VERTEX_COLUMNS, SURVIVOR_TIES)


def survivor_series(inputs: Inputs, as_of: _dt.date) -> DataFrame:
    """The surviving record of every company in every snapshot dated up to ``as_of``."""
    rows = inputs.table("corp_registry").where(F.col("dt") <= F.lit(f"{as_of:%Y%m%d}"))
    return survive_complete(rows, ["corp_code", "dt"], VERTEX_COLUMNS, SURVIVOR_TIES)


def company_vertex_frame(inputs: Inputs, dt: str | None = None) -> DataFrame:
    survivors = registry_survivors(inputs, dt)
    return survivors.select(md5_id("company", "corp_code").alias("vertex_id"), "corp_code", *VERTEX_COLUMNS)


def company_vertices(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """Company vertex table of the funds graph, written as snapshot partition ``dt``.

    One surviving record per company with ``vertex_id`` = md5 of
    ``company|<corp_code>``. The partition is replaced on a rerun.
    """
    frame = company_vertex_frame(Inputs(spark, data_dir), dt).withColumn("dt", F.lit(dt))
    path = os.path.join(output_root(spark), "graph", "company_vertices")
    write_partitions(frame, path, ["dt"])
    stored = spark.read.schema(frame.schema).parquet(path).where(F.col("dt") == dt)
    return stored.drop("dt")


def master_frame(inputs: Inputs, dt: str | None = None) -> DataFrame:
    """Survivors with activity, organisation code and adverse-list flags (all survivor columns kept)."""
    survivors = registry_survivors(inputs, dt)
    active = F.lit(False)
    for word in ACTIVE_STATUS_WORDS:
        active = active | F.coalesce(F.col("status").contains(word), F.lit(False))
    flags = (inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
             .groupBy("registry_id")
             .agg(*[F.max(F.when(F.col("list_type") == t, 1).otherwise(0)).alias(f"on_{t}") for t in MASTER_LIST_TYPES]))
    out = survivors.join(flags, "registry_id", "left")
    return out.select(
        *survivors.columns,
        F.when(F.length("credit_code") == 18, F.substring("credit_code", 9, 9)).alias("org_code"),
        F.when(active & F.col("cancel_date").isNull(), 1).otherwise(0).alias("is_active"),
        *[F.coalesce(F.col(f"on_{t}"), F.lit(0)).alias(f"on_{t}") for t in MASTER_LIST_TYPES],
    )


def company_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned registry record per company of the run snapshot, with adverse-list flags."""
    master = master_frame(Inputs(spark, data_dir))
    return master.select("corp_code", "registry_id", "company_name", "province_code", "org_code", "is_active",
                         *[f"on_{t}" for t in MASTER_LIST_TYPES])


def clean_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid contact phones per company over all snapshots, with a mobile flag."""
    registry = read_table(spark, data_dir, "corp_registry")
    phones = registry.select("corp_code", clean_phone("contact_phone").alias("phone")).where(F.col("phone").isNotNull())
    return phones.distinct().select("corp_code", "phone", F.when(is_mobile("phone"), 1).otherwise(0).alias("is_mobile"))


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plausible emails per company over all snapshots."""
    registry = read_table(spark, data_dir, "corp_registry")
    return registry.select("corp_code", clean_email("email").alias("email")).where(F.col("email").isNotNull()).distinct()


def shared_attribute_conflicts(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """Phones, emails and addresses held by several companies: every holder but the first.

    Per (attribute, value) only the number of holders and the smallest one
    are aggregated, so a value shared by thousands of companies costs one
    aggregate row, not all pairs of holders.
    """
    rows = Inputs(spark, data_dir).registry(dt)
    stacked = rows.select("corp_code", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attr"), null_if_placeholder(a).alias("value"))
        for a in ("contact_phone", "email", "address")])).alias("kv")).select("corp_code", "kv.attr", "kv.value")
    holders = stacked.where(F.col("value").isNotNull()).distinct()
    per_value = holders.groupBy("attr", "value").agg(
        F.count("corp_code").alias("n_holders"), F.min("corp_code").alias("first_holder")).where("n_holders >= 2")
    return (holders.join(per_value, ["attr", "value"]).where(F.col("corp_code") != F.col("first_holder"))
            .select("attr", "value", "corp_code", "n_holders", "first_holder"))


def resolve_debtor_names(spark: SparkSession, data_dir: str, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """Each guarantee's debtor resolved to a registry company, or a hashed surrogate id."""
    inputs = Inputs(spark, data_dir)
    resolved = resolve_names(inputs.table("guarantees"), "debtor_name", inputs.registry(dt))
    return resolved.select("guar_id", "corp_match", "entity_id")


def data_anchor_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest business date of each dated table and the start of its trailing 12-month window."""
    frames = []
    for table, column in DATE_COLUMNS.items():
        frames.append(read_table(spark, data_dir, table).agg(F.max(column).alias("anchor"))
                      .select(F.lit(table).alias("table_name"), "anchor"))
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.select("table_name", "anchor", F.add_months("anchor", -12).alias("window_start"))


# Default name rules of the industry split: (label, substring), first match wins.
INDUSTRY_NAME_RULES = [
    ("trade", "贸易"), ("trade", "进出口"), ("logistics", "物流"), ("logistics", "供应链"),
    ("tech", "科技"), ("tech", "电子"), ("manufacturing", "机械"), ("manufacturing", "化工"),
    ("manufacturing", "纺织"),
]


def partner_flags(spark: SparkSession, data_dir: str, usd_rate: float = 7.0, capital_factor: float = 10.0) -> DataFrame:
    """Per payment: amount far above registered capital, and a company founded within a year before paying.

    ``reg_capital`` is in 10,000 yuan; amounts are US dollars converted at ``usd_rate``.
    """
    inputs = Inputs(spark, data_dir)
    companies = registry_survivors(inputs).select("corp_code", "reg_capital", "found_date")
    pays = inputs.table("fx_payments").select("rptno", "corp_code", "pay_date", "tx_amt_usd")
    joined = pays.join(companies, "corp_code")
    over = F.col("tx_amt_usd") * usd_rate > capital_factor * F.col("reg_capital") * 10000
    young = F.col("pay_date").between(F.col("found_date"), F.add_months("found_date", 12))
    return joined.select("rptno", "corp_code", "pay_date",
                         F.when(over, 1).otherwise(0).alias("over_capital"),
                         F.when(young, 1).otherwise(0).alias("young"))


# Adverse list types per sanction category.
SANCTION_CATEGORIES = {"penalty": ("penalty",), "default": ("default", "enforcement")}


def sanction_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies with penalty or default records: records and latest date per category.

    Records are aggregated per (registry_id, category) before the join, so the
    join sees one row per company and category however many records exist.
    """
    inputs = Inputs(spark, data_dir)
    category = None
    for name, types in SANCTION_CATEGORIES.items():
        cond = F.col("list_type").isin(list(types))
        category = F.when(cond, F.lit(name)) if category is None else category.when(cond, F.lit(name))
    records = (inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
               .withColumn("category", category).where(F.col("category").isNotNull())
               .groupBy("registry_id", "category")
               .agg(F.count(F.lit(1)).alias("n_records"), F.max("record_date").alias("last_date")))
    companies = registry_survivors(inputs).select("corp_code", "registry_id").where(F.col("registry_id").isNotNull())
    return companies.join(records, "registry_id").select("corp_code", "category", "n_records", "last_date")


def missing_filing_report(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Active companies without a year-end report for ``year``, counted per province and status."""
    inputs = Inputs(spark, data_dir)
    year_end = _dt.date(year, 12, 31)
    active = master_frame(inputs).where(
        (F.col("is_active") == 1) & (F.col("found_date").isNull() | (F.col("found_date") < F.lit(year_end))))
    filed = inputs.table("fin_reports").where(F.col("report_date") == F.lit(year_end)).select("registry_id")
    missing = active.join(filed, "registry_id", "left_anti")
    counts = missing.groupBy("province_code", "status").agg(F.count_distinct("corp_code").alias("n_missing"))
    return counts.orderBy(F.col("n_missing").desc(), F.col("province_code").asc_nulls_last(),
                          F.col("status").asc_nulls_last())

