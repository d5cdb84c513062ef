"""Per-company risk indicators as declarative specs.

An indicator is either

* a set of **measures** -- aggregate expressions over one fact table (whole
  table or its trailing window), grouped by ``corp_code`` -- plus **outputs**,
  expressions over those measures; or
* a **frame** -- a function returning one row per company with its outputs,
  for indicators that need joins between tables or ordered windows.

``compute_indicators`` compiles any number of specs into one plan: measures
on the same table and window share one scan and one ``groupBy`` (partial
aggregation happens map-side, so a company holding a tenth of the rows costs
no more shuffle than any other), and every per-company result is left-joined
to the spine on ``corp_code``. All aggregates come out hash-partitioned on
``corp_code``, so the joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Transaction-code vocabularies of the cross-border reports.
GOODS_CODES = ("121010", "121020", "121040", "121080", "121090", "121990")
GOODS_PLUS_CODES = GOODS_CODES + ("121100", "121110")
REEXPORT_CODES = ("122010", "121030")
CAPITAL_CODES = ("622011", "622012", "622013")


@dataclass(frozen=True)
class Measure:
    """One aggregate of a fact table per ``corp_code``.

    ``window`` is ``"trailing"`` (12 months ending on the table's anchor) or
    ``"all"`` (every row).
    """

    table: str
    alias: str
    expr: Column
    window: str = "trailing"


@dataclass
class IndicatorSpec:
    """``outputs`` are (column name, expression) pairs over measure aliases and
    frame columns; measure aliases must be unique across the specs of one run."""

    name: str
    outputs: list[tuple[str, Column]] = field(default_factory=list)
    measures: list[Measure] = field(default_factory=list)
    frame: Callable[..., DataFrame] | None = None

    @property
    def output_names(self) -> list[str]:
        return [name for name, _ in self.outputs]


def _source(inputs, table: str, window: str) -> DataFrame:
    if window == "all":
        return inputs.table(table)
    return inputs.window(table)


def measure_frames(inputs, specs: Sequence[IndicatorSpec]) -> list[DataFrame]:
    """One grouped aggregate per (table, window) over all specs' measures."""
    groups: dict[tuple[str, str], list[Measure]] = {}
    for spec in specs:
        for m in spec.measures:
            groups.setdefault((m.table, m.window), []).append(m)
    frames = []
    for (table, window), measures in groups.items():
        source = _source(inputs, table, window)
        frames.append(source.groupBy("corp_code").agg(*[m.expr.alias(m.alias) for m in measures]))
    return frames


def compute_indicators(inputs, specs: Sequence[IndicatorSpec], spine: DataFrame | None = None) -> DataFrame:
    """Spine left-joined to every spec's outputs: one row per spine company."""
    result = spine if spine is not None else inputs.spine()
    for frame in measure_frames(inputs, specs):
        result = result.join(frame, "corp_code", "left")
    for spec in specs:
        if spec.frame is not None:
            result = result.join(spec.frame(inputs), "corp_code", "left")
    outputs = [expr.alias(name) for spec in specs for name, expr in spec.outputs]
    return result.select("corp_code", *outputs)


# ---------------------------------------------------------------------------
# Building blocks


def sum_where(cond: Column, value: str | Column = "tx_amt_usd") -> Column:
    """Conditional sum; NULL when no row matches or all matching values are NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(cond, v))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def codes(column: str, values: Sequence[str]) -> Column:
    return F.col(column).isin(list(values))


def flag(cond: Column) -> Column:
    """0/1 integer from a boolean that may be NULL (NULL counts as 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def ratio_n(num: Column, den: Column) -> Column:
    """Ratio policy N: NULL when both sides are NULL; a missing side counts as 1;
    a zero denominator gives NULL."""
    return F.when(num.isNull() & den.isNull(), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.coalesce(num, F.lit(1.0)), F.coalesce(den, F.lit(1.0))).cast("double")
    )


def ratio_n1(num: Column, den: Column) -> Column:
    """Ratio policy N1: as N, but a zero denominator counts as 1."""
    d = F.coalesce(den, F.lit(1.0))
    d = F.when(d == 0, F.lit(1.0)).otherwise(d)
    return F.when(num.isNull() & den.isNull(), F.lit(None).cast("double")).otherwise(
        (F.coalesce(num, F.lit(1.0)) / d).cast("double")
    )


def ratio_z(num: Column, den: Column) -> Column:
    """Ratio policy Z: a missing numerator is 0; a missing or zero denominator is 1."""
    d = F.when(den.isNull() | (den == 0), F.lit(1.0)).otherwise(den)
    return (F.coalesce(num, F.lit(0.0)) / d).cast("double")


def dispersion(df: DataFrame, date_col: str, value: Column, stat: str = "variance",
               total: Callable[[Column], Column] = F.sum) -> DataFrame:
    """Monthly dispersion per company over active months.

    Values are totalled per (company, calendar month), summed unless ``total``
    is another aggregate, such as a count of distinct ones; months whose
    values are all NULL are left out. The result is ``var_pop / mean`` of the
    monthly totals (``stddev_pop / mean`` with ``stat='stddev'``); NULL with
    no active month or a zero mean.
    """
    monthly = (
        df.groupBy("corp_code", F.trunc(date_col, "month").alias("month"))
        .agg(total(value).alias("total"))
        .where(F.col("total").isNotNull())
    )
    spread = F.var_pop("total") if stat == "variance" else F.stddev_pop("total")
    return monthly.groupBy("corp_code").agg(F.try_divide(spread, F.avg("total")).alias("value"))
