"""Relational building blocks: aligned unions, rosters, manual overrides,
collected value lists, per-partition statistics, cumulative counts at cut
dates, growth and share, and wide-header unpivots.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.functions.clean import is_blank
from corpflow.operators.ranking import join_group_stats


def union_sources(frames: Mapping[str, DataFrame], mappings: Mapping[str, Mapping[str, str]] | None = None,
                  distinct: bool = False, source_col: str = "source") -> DataFrame:
    """Align unlike sources to one schema and tag each row with its source name.

    ``mappings[source]`` renames source columns (source name -> common name);
    columns missing from a source are NULL.
    """
    aligned = []
    for name, frame in frames.items():
        renames = (mappings or {}).get(name, {})
        aligned.append(frame.select(*[F.col(c).alias(renames.get(c, c)) for c in frame.columns],
                                    F.lit(name).alias(source_col)))
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    if distinct:
        out = out.dropDuplicates([c for c in out.columns if c != source_col])
    return out


def roster(base: DataFrame, key: str, allow: DataFrame | None = None, deny: DataFrame | None = None) -> DataFrame:
    """Distinct keys of (base union allow) except deny."""
    keys = base.select(key)
    if allow is not None:
        keys = keys.unionByName(allow.select(key))
    keys = keys.where(F.col(key).isNotNull()).distinct()
    if deny is not None:
        keys = keys.join(deny.select(key), key, "left_anti")
    return keys


def apply_overrides(computed: DataFrame, manual: DataFrame, key: str, cols: Sequence[str],
                    master: DataFrame | None = None) -> DataFrame:
    """Non-blank manual values win over computed ones; keys only in ``manual`` are added, with their
    other attributes from ``master`` when given. One full outer join on the key."""
    m = manual.select(key, *[F.col(c).alias(f"_m_{c}") for c in cols])
    joined = computed.join(m, key, "full")
    out = joined.select(key, *[F.when(is_blank(F.col(f"_m_{c}").cast("string")), F.col(c)).otherwise(F.col(f"_m_{c}"))
                               .alias(c) if c in computed.columns else F.col(f"_m_{c}").alias(c) for c in cols],
                        *[F.col(c) for c in computed.columns if c != key and c not in cols])
    if master is not None:
        extra = [c for c in master.columns if c != key and c not in out.columns]
        if extra:
            out = out.join(master.select(key, *extra), key, "left")
    return out


def collect_values(df: DataFrame, keys: Sequence[str], col: str, sep: str | None = None,
                   out: str | None = None) -> DataFrame:
    """Sorted distinct values of ``col`` per key, as an array or joined by ``sep``."""
    values = F.array_sort(F.collect_set(col))
    expr = F.array_join(values, sep) if sep is not None else values
    return df.groupBy(*keys).agg(expr.alias(out or f"{col}_values"))


def partition_stats(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows, distinct values and the sorted value set of ``col`` per key, attached to every row.

    Computed as one aggregate joined back, not an unordered window. NULL keys form a group like any other.
    """
    stats = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"),
                                  F.count_distinct(col).alias("group_distinct"),
                                  F.array_sort(F.collect_set(col)).alias("group_values"))
    return join_group_stats(df, stats, keys)


def cumulative_at(df: DataFrame, dims: Sequence[str], entity: str, date_col: str, amount: str,
                  cutoffs: Sequence[_dt.date]) -> DataFrame:
    """Distinct entities and total amount up to each cut-off date, per ``dims``.

    Each entity's first date per ``dims`` is found once; rows are then
    tagged with every cut-off they fall under by exploding a bounded array
    of the given dates (no join to a date table).
    """
    cuts = F.array(*[F.lit(c) for c in sorted(cutoffs)])
    tagged = df.select(*dims, entity, date_col, amount, F.explode(F.filter(cuts, lambda c: F.col(date_col) <= c)).alias("cutoff"))
    return tagged.groupBy(*dims, "cutoff").agg(F.count_distinct(entity).alias("n_entities"),
                                               F.sum(amount).alias("amount"))


def growth_and_share(df: DataFrame, parent: str, child: str, now: str, then: str, years: float = 1.0) -> DataFrame:
    """Per child: growth ``(now / then) ^ (1 / years) - 1``, its share of the parent now and then, and the
    change of that share. Parent totals are aggregates joined back."""
    totals = df.groupBy(parent).agg(F.sum(now).alias("_pn"), F.sum(then).alias("_pt"))
    joined = df.join(totals, parent, "left")
    growth = F.pow(F.try_divide(F.col(now), F.col(then)), F.lit(1.0 / years)) - 1
    share_now = F.try_divide(F.col(now), F.col("_pn"))
    share_then = F.try_divide(F.col(then), F.col("_pt"))
    return joined.select(parent, child, now, then, growth.alias("growth"), share_now.alias("share"),
                         (share_now - share_then).alias("share_change"))


def unpivot_headers(df: DataFrame, id_cols: Sequence[str], pattern: str = r"^(\w+?)\[(\w+)\]\[(\w+)\]$") -> DataFrame:
    """Columns named ``metric[period][rank]`` become rows per (period, rank) with one column per metric.

    The header names are parsed on the driver (they are the schema, not
    data); rows are reshaped with ``stack``-like explode and a grouped
    pivot over the known metrics.
    """
    rx = re.compile(pattern)
    parsed = [(c, *rx.match(c).groups()) for c in df.columns if c not in id_cols and rx.match(c)]
    metrics = sorted({m for _, m, _, _ in parsed})
    cells = [F.struct(F.lit(p).alias("period"), F.lit(r).alias("rank"), F.lit(m).alias("metric"),
                      F.col(f"`{c}`").cast("string").alias("value")) for c, m, p, r in parsed]
    long = df.select(*id_cols, F.explode(F.array(*cells)).alias("cell")).select(
        *id_cols, "cell.period", "cell.rank", "cell.metric", "cell.value")
    return long.groupBy(*id_cols, "period", "rank").pivot("metric", metrics).agg(F.first("value", ignorenulls=True))
