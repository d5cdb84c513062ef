"""Per-company cross-border payment risk indicators.

Each public function takes ``(spark, data_dir)`` and returns one row per
company of the run snapshot (the spine) with its indicator value. The specs
(``*_spec``) are what ``risk_indicator_table`` combines: measures over the
same table and window are computed in one shared aggregate.

Conventions used throughout:

* trailing windows run from ``add_months(A, -12)`` to ``A`` inclusive, where
  ``A`` is the latest business date of the table;
* every input row counts, exact repeats included;
* counterparty names are compared by a key: trimmed, upper-cased, a fixed
  character slice; NULL and placeholder names never match.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from corpflow.functions.clean import is_mobile, name_key, name_key_range, null_if_placeholder, raw_phone_digits
from corpflow.operators.graph import party_ends
from corpflow.operators.ranking import value_ranks
from corpflow.operators.indicators import (
    CAPITAL_CODES,
    GOODS_CODES,
    GOODS_PLUS_CODES,
    REEXPORT_CODES,
    IndicatorSpec,
    Measure,
    codes,
    compute_indicators,
    count_where,
    dispersion,
    flag,
    ratio_n,
    ratio_n1,
    ratio_z,
    sum_where,
)
from corpflow.plans.inputs import RUN_DATE, Inputs
from corpflow.session import cut_lineage

# List types that make a company adverse for the watchlist indicator.
ADVERSE_TYPES = ("penalty", "enforcement", "default", "court_notice", "lost_case", "tax_arrears")


def run_indicators(spark: SparkSession, data_dir: str, specs: list[IndicatorSpec]) -> DataFrame:
    return compute_indicators(Inputs(spark, data_dir), specs)


def _flag_frame(df: DataFrame, column: str) -> DataFrame:
    """Distinct companies of ``df`` with a constant 1 in ``column``."""
    return df.select("corp_code").distinct().withColumn(column, F.lit(1))


def shared_with_other(keys: DataFrame, holders: DataFrame) -> DataFrame:
    """Companies of ``keys`` (corp_code, key) sharing a key with a holder other than themselves.

    ``holders`` is (key, holder). Per key only the number of distinct holders
    and the smallest one are kept, so a key used by very many companies never
    turns into all pairs: a company matches when the key has two or more
    holders, or exactly one that is not the company itself.
    """
    per_key = holders.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count_distinct("holder").alias("n_holders"), F.min("holder").alias("some_holder")
    )
    hits = keys.where(F.col("key").isNotNull()).distinct().join(per_key, "key").where(
        (F.col("n_holders") >= 2) | (F.col("some_holder") != F.col("corp_code"))
    )
    return hits.select("corp_code").distinct()


# ---------------------------------------------------------------------------
# Amount, ratio and share indicators over one or two fact tables


def corp_inc_amt_spec() -> IndicatorSpec:
    return IndicatorSpec(
        "corp_inc_amt",
        measures=[Measure("fx_receipts", "corp_inc_amt__sum", sum_where(codes("tx_code", GOODS_CODES)))],
        outputs=[("corp_inc_amt", F.coalesce(F.col("corp_inc_amt__sum"), F.lit(0.0)))],
    )


def corp_inc_amt(spark: SparkSession, data_dir: str) -> DataFrame:
    """General-trade receipts in US dollars over the trailing 12 months, 0 if none."""
    return run_indicators(spark, data_dir, [corp_inc_amt_spec()])


def corp_exp_inc_prop_spec() -> IndicatorSpec:
    return IndicatorSpec(
        "corp_exp_inc_prop",
        measures=[
            Measure("fx_payments", "corp_exp_inc_prop__num", sum_where(codes("tx_code", GOODS_CODES))),
            Measure("fx_receipts", "corp_exp_inc_prop__den", sum_where(codes("tx_code", GOODS_CODES))),
        ],
        outputs=[("corp_exp_inc_prop", ratio_n(F.col("corp_exp_inc_prop__num"), F.col("corp_exp_inc_prop__den")))],
    )


def corp_exp_inc_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods payments over goods receipts, trailing 12 months, ratio policy N."""
    return run_indicators(spark, data_dir, [corp_exp_inc_prop_spec()])


def import_trade_prepay_prop_spec() -> IndicatorSpec:
    advance_goods = (F.col("rcvpay_attr_code") == "A") & codes("tx_code", GOODS_CODES)
    return IndicatorSpec(
        "import_trade_prepay_prop",
        measures=[
            Measure("fx_payments", "import_trade_prepay_prop__num", sum_where(advance_goods)),
            Measure("customs_lines", "import_trade_prepay_prop__den",
                    sum_where(F.col("direction") == "I", "deal_amt_usd")),
        ],
        outputs=[("import_trade_prepay_prop",
                  ratio_n1(F.col("import_trade_prepay_prop__num"), F.col("import_trade_prepay_prop__den")))],
    )


def import_trade_prepay_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods advance payments over declared imports, trailing 12 months, ratio policy N1."""
    return run_indicators(spark, data_dir, [import_trade_prepay_prop_spec()])


def import_fxpay_ratio_spec() -> IndicatorSpec:
    return IndicatorSpec(
        "import_fxpay_ratio",
        measures=[
            Measure("customs_lines", "import_fxpay_ratio__num", sum_where(F.col("direction") == "I", "deal_amt_usd")),
            Measure("fx_payments", "import_fxpay_ratio__den", sum_where(codes("tx_code", GOODS_PLUS_CODES))),
        ],
        outputs=[("import_fxpay_ratio", ratio_z(F.col("import_fxpay_ratio__num"), F.col("import_fxpay_ratio__den")))],
    )


def import_fxpay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared imports over goods-plus payments, trailing 12 months, ratio policy Z."""
    return run_indicators(spark, data_dir, [import_fxpay_ratio_spec()])


def entreport_wire_ratio_spec() -> IndicatorSpec:
    reexport = codes("tx_code", REEXPORT_CODES)
    wire = reexport & (F.col("settle_method_code") == "T")
    measures = []
    for table in ("fx_payments", "fx_receipts"):
        measures.append(Measure(table, f"entreport_wire_ratio__{table}_wire", count_where(wire)))
        measures.append(Measure(table, f"entreport_wire_ratio__{table}_all", count_where(reexport)))
    wire_n = F.coalesce(F.col("entreport_wire_ratio__fx_payments_wire"), F.lit(0)) + F.coalesce(
        F.col("entreport_wire_ratio__fx_receipts_wire"), F.lit(0))
    all_n = F.coalesce(F.col("entreport_wire_ratio__fx_payments_all"), F.lit(0)) + F.coalesce(
        F.col("entreport_wire_ratio__fx_receipts_all"), F.lit(0))
    return IndicatorSpec(
        "entreport_wire_ratio",
        measures=measures,
        outputs=[("entreport_wire_ratio", F.when(all_n > 0, wire_n / all_n).cast("double"))],
    )


def entreport_wire_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a company's re-export deals settled by wire, trailing 12 months."""
    return run_indicators(spark, data_dir, [entreport_wire_ratio_spec()])


def entreport_no_income_spec() -> IndicatorSpec:
    reexport = codes("tx_code", REEXPORT_CODES)
    pay = F.coalesce(F.col("entreport_no_income__pay"), F.lit(0.0))
    inc = F.coalesce(F.col("entreport_no_income__inc"), F.lit(0.0))
    return IndicatorSpec(
        "entreport_no_income",
        measures=[
            Measure("fx_payments", "entreport_no_income__pay", sum_where(reexport & (F.col("tx_ccy_code") != "CNY"))),
            Measure("fx_receipts", "entreport_no_income__inc", sum_where(reexport)),
        ],
        outputs=[("pay_amt", pay), ("inc_amt", inc),
                 ("entreport_no_income", flag((pay > 200000) & (inc < 10000)))],
    )


def entreport_no_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Large foreign-currency re-export payments with almost no re-export income."""
    return run_indicators(spark, data_dir, [entreport_no_income_spec()])


def special_export_ratio_spec(name: str = "special_export_ratio", direction: str = "E") -> IndicatorSpec:
    own = F.col("direction") == direction
    zone = own & (F.col("custom_trade_mode_code").endswith("33") | F.col("custom_trade_mode_code").endswith("34"))
    return IndicatorSpec(
        name,
        measures=[
            Measure("customs_lines", f"{name}__num", sum_where(zone, "deal_amt_usd")),
            Measure("customs_lines", f"{name}__den", sum_where(own, "deal_amt_usd")),
        ],
        outputs=[(name, ratio_z(F.col(f"{name}__num"), F.col(f"{name}__den")))],
    )


def special_export_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bonded-zone share of a company's declared exports, ratio policy Z."""
    return run_indicators(spark, data_dir, [special_export_ratio_spec()])


def export_goods_ct_spec(name: str = "export_goods_ct", direction: str = "E") -> IndicatorSpec:
    classes = F.count_distinct(F.when(F.col("direction") == direction, F.substring("merch_code", 1, 2)))
    return IndicatorSpec(
        name,
        measures=[Measure("customs_lines", f"{name}__n", classes)],
        outputs=[(name, F.coalesce(F.col(f"{name}__n"), F.lit(0)).cast("long"))],
    )


def export_goods_ct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct two-digit goods classes exported, trailing 12 months."""
    return run_indicators(spark, data_dir, [export_goods_ct_spec()])


def pivot_tx_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company, zero-filled payment totals by category over the trailing 12 months.

    Categories: goods (goods-plus codes), re_export, capital (codes starting
    622), services (codes starting 2) and other (the rest, and NULL codes).
    The pivot is a set of conditional sums in one aggregate, so no category
    list has to be collected first.
    """
    tx = F.col("tx_code")
    category = (
        F.when(tx.isin(list(GOODS_PLUS_CODES)), "goods")
        .when(tx.isin(list(REEXPORT_CODES)), "re_export")
        .when(tx.startswith("622"), "capital")
        .when(tx.startswith("2"), "services")
        .otherwise("other")
    )
    names = ["goods", "services", "capital", "re_export", "other"]
    spec = IndicatorSpec(
        "pivot_tx_categories",
        measures=[Measure("fx_payments", f"pivot__{n}", sum_where(category == n)) for n in names],
        outputs=[(n, F.coalesce(F.col(f"pivot__{n}"), F.lit(0.0))) for n in names],
    )
    return run_indicators(spark, data_dir, [spec])


def prepay_elsewhere_ratio_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        region = inputs.registry().groupBy("corp_code").agg(
            F.min(F.substring("province_code", 1, 2)).alias("region"))
        advances = inputs.window("fx_payments").where(F.col("rcvpay_attr_code") == "A")
        counts = advances.join(region, "corp_code").groupBy("corp_code").agg(
            count_where(F.substring("safecode", 1, 2) != F.col("region")).alias("num"),
            F.count(F.lit(1)).alias("den"),
        )
        num = F.when(F.col("num") > 0, F.col("num").cast("double"))
        den = F.when(F.col("den") > 0, F.col("den").cast("double"))
        return counts.select("corp_code", ratio_n1(num, den).alias("prepay_elsewhere_ratio__v"))

    return IndicatorSpec("prepay_elsewhere_ratio", frame=frame,
                         outputs=[("prepay_elsewhere_ratio", F.col("prepay_elsewhere_ratio__v"))])


def prepay_elsewhere_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of advance payments made through a bank branch outside the company's region (N1)."""
    return run_indicators(spark, data_dir, [prepay_elsewhere_ratio_spec()])


# ---------------------------------------------------------------------------
# Dispersion and event timing


def yf_prepay_amt_varicoef_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        rows = inputs.window("fx_payments").where(
            (F.col("rcvpay_attr_code") == "A") & codes("tx_code", GOODS_CODES))
        return dispersion(rows, "pay_date", F.col("tx_amt_usd")).withColumnRenamed("value", "yf_prepay_amt_varicoef__v")

    return IndicatorSpec("yf_prepay_amt_varicoef", frame=frame,
                         outputs=[("yf_prepay_amt_varicoef", F.col("yf_prepay_amt_varicoef__v"))])


def yf_prepay_amt_varicoef(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population variance over mean of monthly goods advance payments (active months)."""
    return run_indicators(spark, data_dir, [yf_prepay_amt_varicoef_spec()])


def _days(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_date(c)


def prepay_guar_interval_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        # Distinct event dates per company: a company's partition holds at most
        # one row per calendar day and kind, however many reports it files.
        pays = inputs.table("fx_payments").where(F.col("rcvpay_attr_code") == "A").select(
            "corp_code", F.col("pay_date").alias("d"), F.lit(1).alias("is_pay"))
        mats = inputs.table("guarantees").where(F.col("maturity_date").isNotNull()).select(
            "corp_code", F.col("maturity_date").alias("d"), F.lit(0).alias("is_pay"))
        events = pays.unionByName(mats).distinct().withColumn("day", _days("d"))
        ordered = Window.partitionBy("corp_code").orderBy("day")
        before = ordered.rangeBetween(Window.unboundedPreceding, 0)
        after = ordered.rangeBetween(0, Window.unboundedFollowing)
        pay_day = F.when(F.col("is_pay") == 1, F.col("day"))
        gaps = events.select(
            "corp_code", "is_pay", "day",
            F.max(pay_day).over(before).alias("prev_pay"),
            F.min(pay_day).over(after).alias("next_pay"),
        ).where(F.col("is_pay") == 0)
        gap = F.least(F.col("day") - F.col("prev_pay"), F.col("next_pay") - F.col("day"))
        return gaps.groupBy("corp_code").agg(F.min(gap).cast("int").alias("prepay_guar_interval__v"))

    return IndicatorSpec("prepay_guar_interval", frame=frame,
                         outputs=[("prepay_guar_interval", F.col("prepay_guar_interval__v"))])


def prepay_guar_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest day gap between an advance payment and the maturity of an own guarantee, all time."""
    return run_indicators(spark, data_dir, [prepay_guar_interval_spec()])


def corp_rmbpay_genrcv_gap_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        pays = inputs.window("fx_payments").where(F.col("tx_ccy_code") == "CNY").select(
            "corp_code", F.col("pay_date").alias("d")).distinct().select(
            "corp_code", "d", F.lit(0).cast("long").alias("n_rcv"))
        rcvs = inputs.window("fx_receipts").where(codes("tx_code", GOODS_CODES)).groupBy(
            "corp_code", F.col("rcv_date").alias("d")).agg(F.count(F.lit(1)).alias("n_rcv"))
        # As-of join as an ordered window over one row per company and day:
        # the latest payment day strictly before each receipt day.
        events = pays.withColumn("is_pay", F.lit(1)).unionByName(rcvs.withColumn("is_pay", F.lit(0)))
        events = events.withColumn("day", _days("d"))
        strictly_before = Window.partitionBy("corp_code").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
        asof = events.select(
            "corp_code", "is_pay", "day", "n_rcv",
            F.max(F.when(F.col("is_pay") == 1, F.col("day"))).over(strictly_before).alias("prev_pay"),
        ).where((F.col("is_pay") == 0) & F.col("prev_pay").isNotNull())
        return asof.groupBy("corp_code").agg(
            (F.sum((F.col("day") - F.col("prev_pay")) * F.col("n_rcv")) / F.sum("n_rcv")).cast("double")
            .alias("corp_rmbpay_genrcv_gap__v"))

    return IndicatorSpec("corp_rmbpay_genrcv_gap", frame=frame,
                         outputs=[("corp_rmbpay_genrcv_gap", F.col("corp_rmbpay_genrcv_gap__v"))])


def corp_rmbpay_genrcv_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from the latest earlier local-currency payment to each goods receipt."""
    return run_indicators(spark, data_dir, [corp_rmbpay_genrcv_gap_spec()])


def corp_prepay_guaramt_prop_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        adv = (inputs.window("fx_payments").where(F.col("rcvpay_attr_code") == "A")
               .groupBy("corp_code", F.trunc("pay_date", "month").alias("month"))
               .agg(F.sum("tx_amt_usd").alias("adv")))
        mat = (inputs.table("guarantees").where(F.col("maturity_date").isNotNull())
               .groupBy("corp_code", F.add_months(F.trunc("maturity_date", "month"), 1).alias("month"))
               .agg(F.sum("guar_amt_usd").alias("mat")))
        ratio = F.col("adv") / F.col("mat")
        hits = adv.join(mat, ["corp_code", "month"]).where(
            F.col("adv").isNotNull() & F.col("mat").isNotNull() & (F.col("mat") > 0) & (ratio > 0.7) & (ratio < 1.3))
        return hits.groupBy("corp_code").agg(F.count(F.lit(1)).alias("corp_prepay_guaramt_prop__n"))

    return IndicatorSpec("corp_prepay_guaramt_prop", frame=frame, outputs=[
        ("corp_prepay_guaramt_prop", F.coalesce(F.col("corp_prepay_guaramt_prop__n"), F.lit(0)).cast("long"))])


def corp_prepay_guaramt_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months whose advances are within 0.7-1.3 of the guarantee amount maturing the month before."""
    return run_indicators(spark, data_dir, [corp_prepay_guaramt_prop_spec()])


def equal_in_out_ratio_spec(tolerance: float = 1000.0) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        daily = inputs.window("acct_ledger").groupBy("corp_code", "deal_date").agg(
            F.sum(F.coalesce("credit_amt_usd", F.lit(0.0))).alias("cr"),
            F.sum(F.coalesce("debit_amt_usd", F.lit(0.0))).alias("db"),
        ).where((F.col("cr") > 0) | (F.col("db") > 0))
        w = Window.partitionBy("corp_code").orderBy("deal_date")
        prev_date = F.lag("deal_date").over(w)
        prev_cr = F.lag("cr").over(w)
        prev_db = F.lag("db").over(w)
        with_prev = daily.select("corp_code", "deal_date", "cr", "db",
                                 prev_date.alias("prev_date"), prev_cr.alias("prev_cr"), prev_db.alias("prev_db"))
        same_day = (F.col("cr") > 0) & (F.col("db") > 0) & (F.abs(F.col("cr") - F.col("db")) <= tolerance)
        cr2 = F.col("cr") + F.col("prev_cr")
        db2 = F.col("db") + F.col("prev_db")
        two_days = (F.datediff("deal_date", "prev_date") == 1) & (cr2 > 0) & (db2 > 0) & (
            F.abs(cr2 - db2) <= tolerance)
        passing = same_day | F.coalesce(two_days, F.lit(False))
        return with_prev.groupBy("corp_code").agg(
            count_where(passing).alias("equal_in_out__n"), F.count(F.lit(1)).alias("equal_in_out__active"))

    n = F.coalesce(F.col("equal_in_out__n"), F.lit(0)).cast("long")
    share = F.when(F.col("equal_in_out__active") > 0, n / F.col("equal_in_out__active")).cast("double")
    return IndicatorSpec("equal_in_out_ratio", frame=frame, outputs=[("n_days", n), ("share", share)])


def equal_in_out_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pass-through days (money in and out match within 1,000) and their share of active days."""
    return run_indicators(spark, data_dir, [equal_in_out_ratio_spec()])


# ---------------------------------------------------------------------------
# Registry attributes and watchlists


def basic_esage_spec(run_date: _dt.date = RUN_DATE) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        # A company has only a handful of rows per snapshot, so this window is small.
        ranked = inputs.registry().select(
            "corp_code", "found_date",
            F.row_number().over(Window.partitionBy("corp_code").orderBy(
                F.col("updated_at").desc_nulls_last(), F.col("found_date").asc_nulls_last())).alias("rn"))
        age = F.floor(F.datediff(F.lit(run_date), F.col("found_date")) / 365).cast("int")
        return ranked.where(F.col("rn") == 1).select("corp_code", age.alias("basic_esage__v"))

    return IndicatorSpec("basic_esage", frame=frame, outputs=[("basic_esage", F.col("basic_esage__v"))])


def basic_esage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company age in whole years (days / 365, floored) at the run date."""
    return run_indicators(spark, data_dir, [basic_esage_spec()])


def basic_multi_phone_spec(min_companies: int = 2) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        phones = inputs.table("corp_registry").select(
            "corp_code", raw_phone_digits("contact_phone").alias("phone")).where(is_mobile(F.col("phone"))).distinct()
        shared = phones.groupBy("phone").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_companies)
        return _flag_frame(phones.join(shared, "phone", "left_semi"), "basic_multi_phone__f")

    return IndicatorSpec("basic_multi_phone", frame=frame, outputs=[
        ("basic_multi_phone", F.coalesce(F.col("basic_multi_phone__f"), F.lit(0)))])


def basic_multi_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company uses a mobile number that at least two companies use, over all snapshots."""
    return run_indicators(spark, data_dir, [basic_multi_phone_spec()])


def black_abnormal_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        adverse = inputs.table("adverse_records").where(F.col("list_type").isin(list(ADVERSE_TYPES))).select(
            "registry_id")
        ids = inputs.registry().where(F.col("registry_id").isNotNull()).select("corp_code", "registry_id")
        return _flag_frame(ids.join(adverse, "registry_id", "left_semi"), "black_abnormal__f")

    return IndicatorSpec("black_abnormal", frame=frame,
                         outputs=[("black_abnormal", F.coalesce(F.col("black_abnormal__f"), F.lit(0)))])


def black_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company has a penalty, enforcement, default, court notice, lost case or tax arrears record."""
    return run_indicators(spark, data_dir, [black_abnormal_spec()])


def _listed_codes(inputs: Inputs, list_type: str) -> DataFrame:
    """corp_code of registry rows (any snapshot) whose registry_id has a record of ``list_type``."""
    ids = inputs.table("adverse_records").where(F.col("list_type") == list_type).select("registry_id")
    return inputs.table("corp_registry").join(ids, "registry_id", "left_semi").select("corp_code").distinct()


def black_suspect_taxfraud_rel_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        listed = _listed_codes(inputs, "tax_fraud")
        holders = inputs.table("fx_receipts").join(listed, "corp_code", "left_semi").select(
            name_key("cp_payer_name").alias("key"), F.col("corp_code").alias("holder"))
        keys = inputs.window("fx_receipts").select("corp_code", name_key("cp_payer_name").alias("key"))
        return _flag_frame(shared_with_other(keys, holders), "black_suspect_taxfraud_rel__f")

    return IndicatorSpec("black_suspect_taxfraud_rel", frame=frame, outputs=[
        ("black_suspect_taxfraud_rel", F.coalesce(F.col("black_suspect_taxfraud_rel__f"), F.lit(0)))])


def black_suspect_taxfraud_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company recently received money from a payer that a tax-fraud-listed company has ever used."""
    return run_indicators(spark, data_dir, [black_suspect_taxfraud_rel_spec()])


def suspect_illegal_rel_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        keys = inputs.table("fx_payments").select("corp_code", name_key_range("cp_rcver_name", 5, 20).alias("key")) \
            .unionByName(inputs.table("fx_receipts").select("corp_code",
                                                            name_key_range("cp_payer_name", 5, 20).alias("key")))
        keys = keys.where(F.col("key").isNotNull() & (F.col("key") != "")).distinct()
        defendants = _listed_codes(inputs, "underground_banking")
        holders = keys.join(defendants, "corp_code", "left_semi").select("key", F.col("corp_code").alias("holder"))
        return _flag_frame(shared_with_other(keys, holders), "suspect_illegal_rel__f")

    return IndicatorSpec("suspect_illegal_rel", frame=frame, outputs=[
        ("suspect_illegal_rel", F.coalesce(F.col("suspect_illegal_rel__f"), F.lit(0)))])


def suspect_illegal_rel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company shares a counterparty with an underground-banking defendant."""
    return run_indicators(spark, data_dir, [suspect_illegal_rel_spec()])


# ---------------------------------------------------------------------------
# Counterparty indicators


def corp_same_payrcv_cp_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        paid = inputs.window("fx_payments").where(codes("tx_code", GOODS_CODES)).select(
            "corp_code", name_key("cp_rcver_name").alias("key"))
        payers = inputs.window("fx_receipts").where(codes("tx_code", GOODS_CODES)).select(
            "corp_code", name_key("cp_payer_name").alias("key"))
        both = paid.where(F.col("key").isNotNull()).intersect(payers.where(F.col("key").isNotNull()))
        return _flag_frame(both, "corp_same_payrcv_cp__f")

    return IndicatorSpec("corp_same_payrcv_cp", frame=frame, outputs=[
        ("corp_same_payrcv_cp", F.coalesce(F.col("corp_same_payrcv_cp__f"), F.lit(0)))])


def corp_same_payrcv_cp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same goods counterparty both pays the company and is paid by it, trailing 12 months."""
    return run_indicators(spark, data_dir, [corp_same_payrcv_cp_spec()])


def same_foreign_partner_spec(min_companies: int = 10, limit: float = 0.5) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        window = inputs.window("fx_receipts").select(
            "corp_code", "tx_amt_usd", (F.col("settle_method_code") == "T").alias("wire"),
            name_key("cp_payer_name").alias("key"))
        wide = window.where(F.col("wire") & F.col("key").isNotNull()).groupBy("key").agg(
            F.count_distinct("corp_code").alias("n")).where(F.col("n") > min_companies).select(
            "key", F.lit(True).alias("wide"))
        marked = window.join(wide, "key", "left")
        sums = marked.groupBy("corp_code").agg(
            sum_where(F.col("wire") & F.col("wide")).alias("num"), F.sum("tx_amt_usd").alias("den"))
        share = F.when(F.col("den").isNull() | (F.col("den") == 0), F.lit(None).cast("double")).otherwise(
            F.coalesce(F.col("num"), F.lit(0.0)) / F.col("den"))
        return sums.select("corp_code", share.alias("same_foreign_partner__share"))

    share = F.col("same_foreign_partner__share")
    return IndicatorSpec("same_foreign_partner", frame=frame,
                         outputs=[("share", share), ("same_foreign_partner", flag(share > limit))])


def same_foreign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over half of a company's income comes from wire payers serving more than ten companies."""
    return run_indicators(spark, data_dir, [same_foreign_partner_spec()])


def corp_capinc_multi_domcp_spec(min_companies: int = 3) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        capital = inputs.window("fx_receipts").where(codes("tx_code", CAPITAL_CODES)).select(
            "corp_code", name_key("cp_payer_name").alias("key")).where(F.col("key").isNotNull())
        wide = capital.groupBy("key").agg(F.count_distinct("corp_code").alias("n")).where(
            F.col("n") > min_companies)
        return _flag_frame(capital.join(wide, "key", "left_semi"), "corp_capinc_multi_domcp__f")

    return IndicatorSpec("corp_capinc_multi_domcp", frame=frame, outputs=[
        ("corp_capinc_multi_domcp", F.coalesce(F.col("corp_capinc_multi_domcp__f"), F.lit(0)))])


def corp_capinc_multi_domcp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A capital payer of the company funds more than three companies."""
    return run_indicators(spark, data_dir, [corp_capinc_multi_domcp_spec()])


def corp_cp_guar_consistent_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        pays = inputs.window("fx_payments").where(F.col("rcvpay_attr_code") == "A").select(
            "corp_code", "pay_date", name_key("cp_rcver_name").alias("key")).where(F.col("key").isNotNull()).distinct()
        guars = inputs.table("guarantees").select(
            "corp_code", "maturity_date", name_key("debtor_name").alias("key")).where(
            F.col("key").isNotNull() & F.col("maturity_date").isNotNull()).distinct()
        hits = pays.join(guars, ["corp_code", "key"]).where(
            F.col("maturity_date").between(F.col("pay_date"), F.add_months("pay_date", 1)))
        return _flag_frame(hits, "corp_cp_guar_consistent__f")

    return IndicatorSpec("corp_cp_guar_consistent", frame=frame, outputs=[
        ("corp_cp_guar_consistent", F.coalesce(F.col("corp_cp_guar_consistent__f"), F.lit(0)))])


def corp_cp_guar_consistent(spark: SparkSession, data_dir: str) -> DataFrame:
    """An advance payee is the debtor of an own guarantee maturing within a month after the payment."""
    return run_indicators(spark, data_dir, [corp_cp_guar_consistent_spec()])


def top_buyer_share(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Share of a company's goods receipts from payers that rank it among their top ``k`` payees.

    Receipts are first reduced to one total per (payer key, company); the
    rank is then taken within each payer over those totals only, so a payer
    used by many companies ranks companies, not receipts. The rank comes from
    range-partitioned running counts (``value_ranks``), so even a payer
    serving a third of all companies is ranked by many tasks. NULL totals
    rank last and add nothing to the top share.
    """

    def frame(inputs: Inputs) -> DataFrame:
        totals = inputs.window("fx_receipts").where(codes("tx_code", GOODS_CODES)).select(
            "corp_code", "tx_amt_usd", name_key("cp_payer_name").alias("key")).where(
            F.col("key").isNotNull()).groupBy("key", "corp_code").agg(F.sum("tx_amt_usd").alias("total"))
        totals = cut_lineage(totals)  # ranked and joined by its sums, which another computation could round otherwise
        ranks = value_ranks(totals.where(F.col("total").isNotNull()), ["key"], "total").select(
            "key", F.col("_x").alias("total"), (F.col("_total") - F.col("_below") - F.col("_n") + 1).alias("r"))
        ranked = totals.join(ranks, ["key", "total"], "left")
        sums = ranked.groupBy("corp_code").agg(
            sum_where(F.col("r") <= k, "total").alias("top"), F.sum("total").alias("all"))
        share = F.when(F.col("all").isNull() | (F.col("all") == 0), F.lit(None).cast("double")).otherwise(
            F.coalesce(F.col("top"), F.lit(0.0)) / F.col("all"))
        return sums.select("corp_code", share.alias("top_buyer_share__v"))

    spec = IndicatorSpec("top_buyer_share", frame=frame, outputs=[("top_buyer_share", F.col("top_buyer_share__v"))])
    return run_indicators(spark, data_dir, [spec])


def export_higher_decleared_spec(factor: float = 3.0, name: str = "export_higher_decleared", direction: str = "E") -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        lines = inputs.window("customs_lines").where(
            (F.col("direction") == direction) & (F.col("qty") > 0) & F.col("deal_amt_usd").isNotNull()).select(
            "corp_code", "merch_code", "g_unit", (F.col("deal_amt_usd") / F.col("qty")).alias("unit_value"))
        peer = lines.groupBy("merch_code", "g_unit").agg(F.avg("unit_value").alias("peer_mean"))
        own = lines.groupBy("corp_code", "merch_code", "g_unit").agg(F.avg("unit_value").alias("own_mean"))
        hits = own.join(peer, ["merch_code", "g_unit"]).where(F.col("own_mean") > factor * F.col("peer_mean"))
        return _flag_frame(hits, f"{name}__f")

    return IndicatorSpec(name, frame=frame, outputs=[(name, F.coalesce(F.col(f"{name}__f"), F.lit(0)))])


def export_higher_decleared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company's mean export unit value for a goods code and unit exceeds three times the peer mean."""
    return run_indicators(spark, data_dir, [export_higher_decleared_spec()])


def export_goods_taxrate_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        anchor = inputs.anchor("customs_lines")
        start = inputs.window_start("customs_lines")
        exports = inputs.window("customs_lines").where(F.col("direction") == "E").select(
            "corp_code", "line_id", "merch_code", "deal_amt_usd")
        # Top line without a per-company sort: the largest amount per company,
        # then the smallest (merch_code, line_id) among the lines carrying it.
        top_amount = exports.groupBy("corp_code").agg(F.max("deal_amt_usd").alias("top_amt"))
        top = exports.join(top_amount, "corp_code").where(
            F.col("deal_amt_usd").eqNullSafe(F.col("top_amt"))).groupBy("corp_code").agg(
            F.min(F.struct("merch_code", "line_id")).alias("top"))
        top = top.select("corp_code", F.substring("top.merch_code", 1, 8).alias("goods_code"))
        if anchor is None:
            return top.select("corp_code", F.lit(None).cast("double").alias("export_goods_taxrate__v"))
        covering = inputs.table("rebate_rates").where(
            (F.col("start_date") <= F.lit(start)) & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(anchor))))
        best = covering.groupBy("goods_code").agg(
            F.max(F.struct("start_date", "tax_rebate_rate")).alias("best"))
        return top.join(best, "goods_code", "left").select(
            "corp_code", F.col("best.tax_rebate_rate").alias("export_goods_taxrate__v"))

    return IndicatorSpec("export_goods_taxrate", frame=frame,
                         outputs=[("export_goods_taxrate", F.col("export_goods_taxrate__v"))])


def export_goods_taxrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebate rate of the goods on the company's largest export line, when one rate covers the window."""
    return run_indicators(spark, data_dir, [export_goods_taxrate_spec()])


# ---------------------------------------------------------------------------
# Related-party indicators


def _company_ends(inputs: Inputs, degrees: tuple[int, ...]) -> DataFrame:
    """(corp_code, key) of non-person ends with a degree in ``degrees``."""
    ends = party_ends(inputs.table("party_relations"))
    return ends.where((F.col("isperson") == 0) & F.col("degree").isin(list(degrees))).select(
        "corp_code", "key").distinct()


def collect_relpay_ratio_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        ids = inputs.registry().where(F.col("registry_id").isNotNull()).select(
            F.col("registry_id").alias("key"), F.col("corp_code").alias("rel_code")).distinct()
        related = _company_ends(inputs, (0, 1, 2)).join(ids, "key").select("corp_code", "rel_code")
        related = related.unionByName(inputs.spine().select("corp_code", F.col("corp_code").alias("rel_code"))).distinct()
        # Aggregate payments per company first, then spread over the edges.
        paid = inputs.window("fx_payments").where(codes("tx_code", GOODS_CODES)).groupBy(
            F.col("corp_code").alias("rel_code")).agg(F.sum("tx_amt_usd").alias("paid"))
        den = related.join(paid, "rel_code").groupBy("corp_code").agg(F.sum("paid").alias("collect_relpay__den"))
        num = inputs.window("fx_receipts").where(codes("tx_code", GOODS_CODES)).groupBy("corp_code").agg(
            F.sum("tx_amt_usd").alias("collect_relpay__num"))
        return inputs.spine().join(num, "corp_code", "left").join(den, "corp_code", "left")

    return IndicatorSpec("collect_relpay_ratio", frame=frame, outputs=[
        ("collect_relpay_ratio", ratio_z(F.col("collect_relpay__num"), F.col("collect_relpay__den")))])


def collect_relpay_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own goods receipts over goods payments of self and degree-2 related companies (policy Z)."""
    return run_indicators(spark, data_dir, [collect_relpay_ratio_spec()])


def rel_abnormal_ratio_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        neighbours = _company_ends(inputs, (1,))
        marked_ids = inputs.table("adverse_records").where(F.col("registry_id").isNotNull()).select(
            F.col("registry_id").alias("key"), F.lit(1).alias("marked")).distinct()
        return neighbours.join(marked_ids, "key", "left").groupBy("corp_code").agg(
            (F.count("marked") / F.count(F.lit(1))).cast("double").alias("rel_abnormal_ratio__v"))

    return IndicatorSpec("rel_abnormal_ratio", frame=frame,
                         outputs=[("rel_abnormal_ratio", F.col("rel_abnormal_ratio__v"))])


def rel_abnormal_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a company's degree-1 related companies that have adverse records."""
    return run_indicators(spark, data_dir, [rel_abnormal_ratio_spec()])


def legal_multi_company_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        reps = inputs.registry().select(
            "corp_code", "registry_id", null_if_placeholder("frname").alias("rep")).where(
            F.col("rep").isNotNull() & F.col("registry_id").isNotNull())
        own_ids = inputs.registry().where(F.col("registry_id").isNotNull()).select(
            "corp_code", F.col("registry_id").alias("key"))
        related = _company_ends(inputs, (1, 2)).join(own_ids, ["corp_code", "key"], "left_anti")
        rep_of_key = reps.select(F.col("registry_id").alias("key"), "rep").distinct()
        related_reps = related.join(rep_of_key, "key").select("corp_code", "rep")
        own_reps = reps.select("corp_code", "rep").distinct()
        return _flag_frame(related_reps.join(own_reps, ["corp_code", "rep"], "left_semi"), "legal_multi_company__f")

    return IndicatorSpec("legal_multi_company", frame=frame, outputs=[
        ("legal_multi_company", F.coalesce(F.col("legal_multi_company__f"), F.lit(0)))])


def legal_multi_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company and a company within degree 2 share the same legal representative."""
    return run_indicators(spark, data_dir, [legal_multi_company_spec()])


def rel_only_entreport_spec() -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        flows = inputs.window("fx_payments").select("corp_code", "tx_code").unionByName(
            inputs.window("fx_receipts").select("corp_code", "tx_code"))
        only = flows.groupBy("corp_code").agg(
            F.bool_and(F.coalesce(codes("tx_code", REEXPORT_CODES), F.lit(False))).alias("only")).where("only").select(
            F.col("corp_code").alias("linked"))
        snapshot = inputs.registry()
        ids = snapshot.where(F.col("registry_id").isNotNull()).select(
            F.col("registry_id").alias("key"), F.col("corp_code").alias("linked")).distinct()
        # Linked through a degree-1 relation: bounded by the edge count.
        by_relation = _company_ends(inputs, (1,)).join(ids, "key").join(only, "linked", "left_semi").where(
            F.col("linked") != F.col("corp_code")).select("corp_code")
        # Linked through a shared phone: per phone, count re-export-only holders
        # instead of pairing all holders of a busy agent phone.
        phones = snapshot.select("corp_code", null_if_placeholder("contact_phone").alias("key")).where(
            F.col("key").isNotNull()).distinct()
        holders = phones.join(only.withColumnRenamed("linked", "corp_code"), "corp_code", "left_semi").select(
            "key", F.col("corp_code").alias("holder"))
        by_phone = shared_with_other(phones, holders)
        return _flag_frame(by_relation.unionByName(by_phone), "rel_only_entreport__f")

    return IndicatorSpec("rel_only_entreport", frame=frame, outputs=[
        ("rel_only_entreport", F.coalesce(F.col("rel_only_entreport__f"), F.lit(0)))])


def rel_only_entreport(spark: SparkSession, data_dir: str) -> DataFrame:
    """A degree-1 related or phone-linked company does nothing but re-export business."""
    return run_indicators(spark, data_dir, [rel_only_entreport_spec()])


def suspect_shell_spec(snapshots: tuple[str, ...] = ("20240131", "20240229", "20240331")) -> IndicatorSpec:
    def frame(inputs: Inputs) -> DataFrame:
        spine_rows = inputs.registry()
        rep = null_if_placeholder("frname")
        contact = null_if_placeholder("contact_name")
        same = spine_rows.groupBy("corp_code").agg(
            F.max(flag(rep.isNotNull() & contact.isNotNull() & (rep == contact))).alias("same_person"))
        hiring_ids = inputs.table("job_posts").where(F.col("registry_id").isNotNull()).select("registry_id").distinct()
        hires = spine_rows.join(hiring_ids, "registry_id", "left_semi").select("corp_code").distinct().withColumn(
            "hires", F.lit(1))
        history = inputs.table("corp_registry").where(F.col("dt").isin(list(snapshots)))
        change = history.groupBy("corp_code").agg(
            F.count_distinct(F.struct("frname", "county_code", "reg_capital")).alias("n_versions"))
        return (same.join(hires, "corp_code", "left").join(change, "corp_code", "left").select(
            "corp_code",
            F.col("same_person").alias("suspect_shell__same"),
            F.when(F.col("hires").isNull(), 1).otherwise(0).alias("suspect_shell__nohire"),
            flag(F.col("n_versions") == 1).alias("suspect_shell__nochange"),
        ))

    same, nohire, nochange = (F.col("suspect_shell__same"), F.col("suspect_shell__nohire"),
                              F.col("suspect_shell__nochange"))
    return IndicatorSpec("suspect_shell", frame=frame, outputs=[
        ("same_person", same), ("no_hiring", nohire), ("no_change", nochange),
        ("suspect_shell", flag((same == 1) & (nohire == 1) & (nochange == 1))),
    ])


def suspect_shell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspected shell: representative is also the contact, and no hiring or registry change exists."""
    return run_indicators(spark, data_dir, [suspect_shell_spec()])


def rmb_exp_pay_circle_spec(low: float = 0.7, high: float = 1.3, within_days: int = 30) -> IndicatorSpec:
    """Money paid out in local currency comes back: after a CNY payment to a
    payee, the company's ledger shows a credit from the same counterparty
    within ``within_days`` days of a size within (low, high) of the payment.

    The pairing join is on (company, counterparty key, period bucket, amount
    bucket): amounts are bucketed on a log scale with buckets as wide as the
    (low, high) band, so a credit can only match a payment of its own or a
    neighbouring amount bucket. Exact repeats are dropped first, since they
    cannot change whether a match exists. The exact date and ratio test is
    applied after the join, so the buckets only skip pairs that cannot match.
    """

    def frame(inputs: Inputs) -> DataFrame:
        width = math.log(high / low)
        pays = inputs.window("fx_payments").where(
            (F.col("tx_ccy_code") == "CNY") & (F.col("tx_amt_usd") > 0)).select(
            "corp_code", "pay_date", "tx_amt_usd", name_key("cp_rcver_name").alias("key")).where(
            F.col("key").isNotNull()).distinct()
        pays = pays.withColumn("bucket", F.floor(_days("pay_date") / within_days)).withColumn(
            "amount_bucket", F.floor(F.log("tx_amt_usd") / width))
        first, last = inputs.window_start("fx_payments"), inputs.anchor("fx_payments")
        credits = inputs.table("acct_ledger").where(
            (F.col("acct_type") == "RMB") & (F.col("credit_amt_usd") > 0)
            & F.col("deal_date").between(F.lit(first), F.date_add(F.lit(last), within_days))).select(
            "corp_code", "deal_date", "credit_amt_usd", name_key("cp_name").alias("key")).where(
            F.col("key").isNotNull()).distinct()
        base_bucket = F.floor(_days("deal_date") / within_days)
        base_amount = F.floor(F.log("credit_amt_usd") / width)
        credits = credits.withColumn("bucket", F.explode(F.array(base_bucket, base_bucket - 1))).withColumn(
            "amount_bucket", F.explode(F.array(base_amount - 1, base_amount, base_amount + 1)))
        ratio = F.col("credit_amt_usd") / F.col("tx_amt_usd")
        hits = pays.join(credits, ["corp_code", "key", "bucket", "amount_bucket"]).where(
            (F.col("deal_date") >= F.col("pay_date")) & (F.datediff("deal_date", "pay_date") <= within_days)
            & (ratio > low) & (ratio < high))
        return _flag_frame(hits, "rmb_exp_pay_circle__f")

    return IndicatorSpec("rmb_exp_pay_circle", frame=frame, outputs=[
        ("rmb_exp_pay_circle", F.coalesce(F.col("rmb_exp_pay_circle__f"), F.lit(0)))])


def rmb_exp_pay_circle(spark: SparkSession, data_dir: str) -> DataFrame:
    """A local-currency payment comes back as a matching inflow from the same counterparty."""
    return run_indicators(spark, data_dir, [rmb_exp_pay_circle_spec()])


# Every indicator spec, in the column order of the wide risk table.
INDICATOR_SPECS = (
    corp_inc_amt_spec, corp_exp_inc_prop_spec, yf_prepay_amt_varicoef_spec, black_abnormal_spec,
    import_trade_prepay_prop_spec, import_fxpay_ratio_spec, entreport_wire_ratio_spec, entreport_no_income_spec,
    basic_multi_phone_spec, black_suspect_taxfraud_rel_spec, corp_same_payrcv_cp_spec, same_foreign_partner_spec,
    collect_relpay_ratio_spec, rel_abnormal_ratio_spec, prepay_guar_interval_spec, corp_rmbpay_genrcv_gap_spec,
    corp_prepay_guaramt_prop_spec, export_higher_decleared_spec, equal_in_out_ratio_spec, export_goods_taxrate_spec,
    suspect_shell_spec, legal_multi_company_spec, rel_only_entreport_spec, rmb_exp_pay_circle_spec, basic_esage_spec,
    corp_cp_guar_consistent_spec, special_export_ratio_spec, export_goods_ct_spec, corp_capinc_multi_domcp_spec,
    prepay_elsewhere_ratio_spec, suspect_illegal_rel_spec,
)
