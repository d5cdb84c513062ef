"""The wide risk table: the company spine left-joined to every indicator.

The run is built for a long job on a large cluster:

* indicators made only of measures are computed together, one aggregate per
  fact table and window, so each fact table is scanned once for all of them;
* indicators with their own frames are staged ``batch_size`` at a time (one by
  default: many small concurrent jobs measured faster than fewer wide ones);
* every indicator group is staged to Parquet before the merge, which cuts the
  lineage (a lost executor recomputes one stage, not the whole plan) and keeps
  the final plan small;
* an indicator that fails is logged and left NULL; the others still publish;
* the result is written as one ``as_of`` partition with dynamic partition
  overwrite, so a rerun of the same month replaces it and other months stay.
"""

from __future__ import annotations

import logging
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpflow.operators.indicators import IndicatorSpec, compute_indicators
from corpflow.plans.inputs import RUN_MONTH, Inputs
from corpflow.plans.risk import INDICATOR_SPECS
from corpflow.session import output_root
from corpflow.sources.tables import DATE_COLUMNS
from corpflow.sources.files import RunScratch, stage_parquet, write_partitions

log = logging.getLogger(__name__)


def wide_columns(spec: IndicatorSpec) -> list[tuple[str, str]]:
    """(column in the indicator's output, column in the wide table)."""
    names = spec.output_names
    if spec.name in names:
        return [(spec.name, spec.name)]
    return [(n, f"{spec.name}_{n}") for n in names]


# Types of the flags and counts, which an indicator that fails keeps; all other outputs are doubles.
OUTPUT_TYPES = dict.fromkeys((
    "black_abnormal", "entreport_no_income", "basic_multi_phone", "black_suspect_taxfraud_rel", "corp_same_payrcv_cp",
    "same_foreign_partner", "prepay_guar_interval", "export_higher_decleared", "same_person", "no_hiring", "no_change",
    "suspect_shell", "legal_multi_company", "rel_only_entreport", "rmb_exp_pay_circle", "basic_esage",
    "corp_cp_guar_consistent", "corp_capinc_multi_domcp", "suspect_illegal_rel"), "int") | dict.fromkeys((
        "corp_prepay_guaramt_prop", "n_days", "export_goods_ct"), "bigint")


def build_risk_table(inputs: Inputs, specs: list[IndicatorSpec], table_dir: str, as_of: str,
                     parallelism: int = 8, batch_size: int = 1) -> DataFrame:
    spark = inputs.spark
    scratch = RunScratch(spark, os.path.join(table_dir + "_staging", as_of))
    named = inputs.registry().select(
        "corp_code", "company_name",
        F.row_number().over(Window.partitionBy("corp_code").orderBy(
            F.col("updated_at").desc_nulls_last(), F.col("company_name").asc_nulls_last())).alias("rn"))
    wide = named.where("rn = 1").select("corp_code", "company_name", F.lit(as_of).alias("as_of"))

    shared = [s for s in specs if s.measures and s.frame is None]
    separate = [s for s in specs if s not in shared]
    failed: list[str] = []

    def stage(group: list[IndicatorSpec]) -> list[DataFrame]:
        try:
            name = group[0].name if len(group) == 1 else f"{group[0].name}_batch{len(group)}"
            renamed = compute_indicators(inputs, group).select(
                "corp_code", *[F.col(src).alias(tgt) for spec in group for src, tgt in wide_columns(spec)])
            return [stage_parquet(renamed, scratch.sub(name))]
        except Exception as error:  # one failing indicator must not stop the table
            if len(group) > 1:
                return [frame for spec in group for frame in stage([spec])]
            log.error("indicator %s failed: %s", group[0].name, error)
            failed.append(group[0].name)
            return []

    # Independent groups run as concurrent Spark jobs; the cluster scheduler
    # interleaves their tasks.
    groups = ([shared] if shared else []) + [separate[i:i + batch_size] for i in range(0, len(separate), batch_size)]
    for table in DATE_COLUMNS:
        inputs.anchor(table)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        staged = [frame for frames in pool.map(stage, groups) for frame in frames]
    for frame in staged:
        wide = wide.join(frame, "corp_code", "left")

    columns = [F.col("corp_code"), F.col("company_name"), F.col("as_of")]
    for spec in specs:
        for source, target in wide_columns(spec):
            if spec.name in failed:
                columns.append(F.lit(None).cast(OUTPUT_TYPES.get(source, "double")).alias(target))
            else:
                columns.append(F.col(target))
    result = wide.select(*columns)
    write_partitions(result, table_dir, ["as_of"])
    scratch.cleanup()
    if failed:
        log.warning("risk table %s published without: %s", as_of, ", ".join(failed))
    published = spark.read.schema(result.schema).parquet(table_dir).where(F.col("as_of") == as_of)
    return published.select(*result.columns)


def risk_indicator_table(spark: SparkSession, data_dir: str, as_of: str = RUN_MONTH) -> DataFrame:
    """Wide risk table of the run month, written to ``<output root>/risk_indicator_table``."""
    inputs = Inputs(spark, data_dir)
    table_dir = os.path.join(output_root(spark), "risk_indicator_table")
    return build_risk_table(inputs, [factory() for factory in INDICATOR_SPECS], table_dir, as_of)
