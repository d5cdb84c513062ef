"""Reporting jobs: regional and hierarchy totals, category mixes, hiring
profiles, key-value count maps and monthly series with a published history.

Monthly series are built on a month spine generated per province with
``sequence``/``explode`` (no cross join), so every province has every month,
with zeros where nothing happened; stocks are running sums over that spine.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.functions.clean import headcount, is_blank, strip_ws
from corpflow.functions.text import education_label, salary_bounds
from corpflow.operators.ranking import running_total
from corpflow.operators.summaries import category_shares as category_shares_op
from corpflow.operators.summaries import count_map, hierarchy_totals as hierarchy_totals_op, nested_count_map, sum_map
from corpflow.plans.inputs import RUN_DATE, RUN_SNAPSHOT, Inputs, add_months
from corpflow.plans.registry import registry_survivors
from corpflow.session import cut_lineage, output_root
from corpflow.sources.files import kv_export, path_exists, run_folder, write_partitions


class EmptyPeriodError(ValueError):
    """The period to publish has no rows."""


def hierarchy_totals(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Receipts of one month totalled per county, per province and overall, each company counted once per member."""
    inputs = Inputs(spark, data_dir)
    first = _dt.date.fromisoformat(f"{month}-01")
    receipts = inputs.table("fx_receipts").where(
        (F.col("rcv_date") >= F.lit(first)) & (F.col("rcv_date") < F.lit(add_months(first, 1))))
    companies = registry_survivors(inputs).select("corp_code", "county_code", "province_code")
    joined = receipts.select("corp_code", "tx_amt_usd").join(companies, "corp_code")
    return hierarchy_totals_op(joined, [("county", F.col("county_code")), ("province", F.col("province_code"))],
                               "corp_code", "tx_amt_usd")


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the number of companies and the industry mix as a JSON array of counts and shares."""
    survivors = registry_survivors(Inputs(spark, data_dir))
    return category_shares_op(survivors, "province_code", "industry_code", "corp_code").select(
        "province_code", "n_companies", "mix")


def distinct_posts(inputs: Inputs) -> DataFrame:
    """Job posts with exact repeats counted once, and the headcount of each post."""
    return inputs.table("job_posts").distinct().withColumn("heads", headcount("headcount_text"))


def hiring_period_growth(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Headcount hired in the last three months against the three months before, per company."""
    posts = distinct_posts(Inputs(spark, data_dir)).where(F.col("registry_id").isNotNull())
    m3, m6 = F.add_months(F.lit(as_of), -3), F.add_months(F.lit(as_of), -6)
    recent_cond = (F.col("pub_date") > m3) & (F.col("pub_date") <= F.lit(as_of))
    prior_cond = (F.col("pub_date") > m6) & (F.col("pub_date") <= m3)
    sums = posts.where(recent_cond | prior_cond).groupBy("registry_id").agg(
        F.coalesce(F.sum(F.when(recent_cond, F.col("heads"))), F.lit(0)).cast("long").alias("recent"),
        F.coalesce(F.sum(F.when(prior_cond, F.col("heads"))), F.lit(0)).cast("long").alias("prior"))
    growth = (F.when(F.col("prior") > 0, (F.col("recent") - F.col("prior")) / F.col("prior"))
              .when(F.col("recent") > 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return sums.select("registry_id", "recent", "prior", growth.cast("double").alias("growth"))


def recruitment_profile(spark: SparkSession, data_dir: str, as_of: _dt.date = RUN_DATE) -> DataFrame:
    """Last year's hiring per company: headcount by education and by month as JSON maps, and the total."""
    posts = distinct_posts(Inputs(spark, data_dir)).where(
        F.col("registry_id").isNotNull() & F.col("pub_date").between(F.add_months(F.lit(as_of), -12), F.lit(as_of)))
    posts = posts.withColumn("education_label", education_label("education")).withColumn(
        "month_label", F.date_format("pub_date", "yyyy-MM"))
    by_edu = sum_map(posts, ["registry_id"], F.col("education_label"), "heads", "by_education")
    by_month = sum_map(posts, ["registry_id"], F.col("month_label"), "heads", "by_month")
    totals = posts.groupBy("registry_id").agg(F.sum("heads").cast("long").alias("total"))
    return totals.join(by_edu, "registry_id").join(by_month, "registry_id").select(
        "registry_id", "by_education", "by_month", "total")


def prospect_list(spark: SparkSession, data_dir: str, city: str = "上海") -> DataFrame:
    """Companies hiring in ``city`` only through a local branch: salary range and headcount by education."""
    posts = distinct_posts(Inputs(spark, data_dir)).where(F.col("city") == city)
    name = strip_ws("company_name")
    suffix = f"{city}分公司"
    posts = posts.withColumn("is_branch", name.endswith(suffix)).withColumn(
        "company", F.when(F.col("is_branch"), F.substring(name, F.lit(1), F.length(name) - len(suffix))).otherwise(name))
    branch_only = posts.groupBy("company").agg(F.bool_and("is_branch").alias("only_branch")).where("only_branch")
    low, high = salary_bounds("salary_text")
    kept = posts.join(branch_only.select("company"), "company").withColumn("_low", F.least(low, high)).withColumn(
        "_high", F.greatest(low, high))
    return kept.groupBy("company", education_label("education").alias("education")).agg(
        F.min("_low").alias("salary_min"), F.max("_high").alias("salary_max"),
        F.sum("heads").cast("long").alias("headcount"))


def event_count_frame(inputs: Inputs) -> DataFrame:
    records = inputs.table("adverse_records").where(F.col("registry_id").isNotNull())
    maps = count_map(records, ["registry_id", "list_type"], F.date_format("record_date", "yyyy-MM"), "counts", "total")
    return maps.select(F.concat_ws("|", "registry_id", "list_type").alias("rowkey"), "registry_id", "list_type",
                       "counts", F.col("total").cast("long").alias("total"))


def event_count_maps(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_ranges: int | None = None) -> DataFrame:
    """Per company and record type, a JSON map of adverse records per month, exported as key-value lines.

    The export is ``rowkey<TAB>counts`` text, range-partitioned and sorted by
    rowkey, written to ``out_dir``, which must not exist yet (default: a new
    run folder under ``exports/event_count_maps`` of the output root).
    """
    frame = cut_lineage(event_count_frame(Inputs(spark, data_dir)))  # exported and returned
    path = out_dir or run_folder(os.path.join(output_root(spark), "exports", "event_count_maps"))
    kv_export(frame, "rowkey", "counts", path, n_ranges)
    return frame


def event_breakdown_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, a nested JSON map of adverse records by year and record type."""
    records = Inputs(spark, data_dir).table("adverse_records").where(F.col("registry_id").isNotNull())
    category = F.when(is_blank("list_type"), F.lit("other")).otherwise(F.col("list_type"))
    maps = nested_count_map(records, ["registry_id"], F.date_format("record_date", "yyyy"), category, "breakdown")
    totals = records.groupBy("registry_id").agg(F.count(F.lit(1)).alias("n_records"))
    return maps.join(totals, "registry_id").select("registry_id", "breakdown", "n_records")


def month_spine(keys: DataFrame, start: _dt.date, end: _dt.date, month_col: str = "month") -> DataFrame:
    """Every month from ``start`` to ``end`` (first days) for each row of ``keys``; a generate, not a join."""
    months = F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 MONTH"))
    return keys.select("*", F.explode(months).alias(month_col))


def regional_monthly_frame(inputs: Inputs, start: _dt.date, end: _dt.date) -> DataFrame:
    companies = registry_survivors(inputs).where(F.col("found_date").isNotNull()).select(
        "corp_code", "province_code", "reg_capital", F.trunc("found_date", "month").alias("month"))
    provinces = registry_survivors(inputs).select("province_code").distinct()
    flows = companies.where(F.col("month").between(F.lit(start), F.lit(end))).groupBy("province_code", "month").agg(
        F.count_distinct("corp_code").alias("n_new"), F.sum(F.coalesce("reg_capital", F.lit(0.0))).alias("cap_new"))
    before = companies.where(F.col("month") < F.lit(start)).groupBy("province_code").agg(
        F.count_distinct("corp_code").alias("_base"))
    spine = month_spine(provinces, start, end)
    filled = (spine.join(flows, ["province_code", "month"], "left").join(before, "province_code", "left")
              .withColumn("n_new", F.coalesce("n_new", F.lit(0)).cast("long"))
              .withColumn("cap_new", F.coalesce("cap_new", F.lit(0.0)).cast("double"))
              .withColumn("_base", F.coalesce("_base", F.lit(0)).cast("long")))
    with_ytd = running_total(filled, ["province_code"], "month", "n_new", "n_ytd", reset=F.year("month"))
    with_stock = running_total(with_ytd, ["province_code"], "month", "n_new", "_cum")
    return with_stock.select("province_code", "month", "n_new", "cap_new", F.col("n_ytd").cast("long").alias("n_ytd"),
                             (F.col("_base") + F.col("_cum")).cast("long").alias("n_stock"))


def regional_monthly(spark: SparkSession, data_dir: str, start: _dt.date = _dt.date(2022, 1, 1),
                     end: _dt.date = _dt.date(2024, 3, 1), history_dir: str | None = None) -> DataFrame:
    """Monthly new companies and capital per province with year-to-date and cumulative stocks.

    The last month is appended to the published history (``history_dir``,
    default ``history/regional_monthly`` under the output root), replacing
    that month on a rerun.
    """
    frame = regional_monthly_frame(Inputs(spark, data_dir), start, end)
    history = history_dir or os.path.join(output_root(spark), "history", "regional_monthly")
    append_period(frame.where(F.col("month") == F.lit(end)), history, "month")
    return frame


def append_period(current: DataFrame, history_dir: str, period_col: str) -> DataFrame:
    """Publish one period into a history table partitioned by ``period_col``.

    Only the partitions present in ``current`` are replaced (dynamic
    partition overwrite), so other periods stay and a rerun replaces rather
    than doubles the period. An empty current period is an error. Returns the
    whole history as stored.
    """
    if current.limit(1).count() == 0:
        raise EmptyPeriodError(f"no rows to publish into {history_dir}")
    write_partitions(current, history_dir, [period_col])
    stored = current.sparkSession.read.schema(current.schema).parquet(history_dir)
    return stored.select(*current.columns)


def new_companies_by_month(inputs: Inputs, start: _dt.date, end: _dt.date, dt: str = RUN_SNAPSHOT) -> DataFrame:
    """(month, province_code, n_new): distinct codes of snapshot ``dt`` founded in each month of the range."""
    rows = inputs.registry(dt).where(F.col("found_date").isNotNull()).withColumn("month", F.trunc("found_date", "month"))
    return rows.where(F.col("month").between(F.lit(start), F.lit(end))).groupBy("month", "province_code").agg(
        F.count_distinct("corp_code").alias("n_new"))


def monthly_history_table(spark: SparkSession, data_dir: str, history_dir: str,
                          month: _dt.date = _dt.date(2024, 3, 1)) -> DataFrame:
    """Append ``month``'s new companies per province to the history at ``history_dir``.

    A missing history means the result is the month alone.
    """
    current = new_companies_by_month(Inputs(spark, data_dir), month, month)
    if not path_exists(spark, history_dir):
        if current.limit(1).count() == 0:
            raise EmptyPeriodError(f"no new companies in {month:%Y-%m}")
    return append_period(current.select("month", "province_code", "n_new"), history_dir, "month")
