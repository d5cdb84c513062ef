"""Summaries as serving records: count maps, nested maps, category shares,
hierarchy totals and period history.

JSON maps are built from sorted ``collect_list`` of (key, value) structs
after the counts are aggregated, so each collected list is bounded by the
number of distinct keys of one entity (months, years, categories), never by
its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_map(key: str, value: str, out: str) -> Column:
    """Aggregate expression: JSON object from ``key`` to ``value``, keys ascending, NULL or zero values left out."""
    entries = F.filter(F.collect_list(F.struct(F.col(key).cast("string").alias("k"), F.col(value).alias("v"))),
                       lambda e: e["v"].isNotNull() & (e["v"] != 0))
    return F.to_json(F.map_from_entries(F.array_sort(entries))).alias(out)


def count_map(df: DataFrame, keys: Sequence[str], key_expr: Column, out: str = "counts",
              total: str | None = "total") -> DataFrame:
    """Per ``keys``, a JSON object from ``key_expr`` to its row count (ascending keys) and the total."""
    counted = df.groupBy(*keys, key_expr.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    expr = json_map("_k", "_n", out)
    aggs = [expr] + ([F.sum("_n").alias(total)] if total else [])
    return counted.groupBy(*keys).agg(*aggs)


def sum_map(df: DataFrame, keys: Sequence[str], key_expr: Column, value: str | Column, out: str) -> DataFrame:
    """Per ``keys``, a JSON object from ``key_expr`` to the summed ``value``; zero sums left out."""
    v = F.col(value) if isinstance(value, str) else value
    summed = df.groupBy(*keys, key_expr.alias("_k")).agg(F.sum(v).alias("_v"))
    expr = json_map("_k", "_v", out)
    return summed.groupBy(*keys).agg(expr)


def nested_count_map(df: DataFrame, keys: Sequence[str], outer: Column, inner: Column, out: str) -> DataFrame:
    """Per ``keys``, ``{outer: {inner: count}}`` with both levels' keys ascending and no zeros."""
    counted = df.groupBy(*keys, outer.alias("_o"), inner.alias("_i")).agg(F.count(F.lit(1)).alias("_n"))
    inner_maps = counted.groupBy(*keys, "_o").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("_i").cast("string").alias("k"),
                                                                 F.col("_n").alias("v"))))).alias("_m"))
    entries = F.collect_list(F.struct(F.col("_o").cast("string").alias("k"), F.col("_m").alias("v")))
    by_key = F.array_sort(entries, lambda a, b: F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0))
    return inner_maps.groupBy(*keys).agg(F.to_json(F.map_from_entries(by_key)).alias(out))


def category_shares(df: DataFrame, key: str, category: str, entity: str, out: str = "mix",
                    digits: int = 4) -> DataFrame:
    """Per ``key``: entity count and a JSON array of {category, n, share} ordered by n desc, category asc.

    ``share`` is n over the key's entities, rounded half-even to ``digits``.
    """
    per_cat = df.groupBy(key, category).agg(F.count_distinct(entity).alias("n"))
    totals = df.groupBy(key).agg(F.count_distinct(entity).alias("n_companies"))
    joined = per_cat.join(totals, key)
    item = F.struct(F.col(category).alias(category), F.col("n"),
                    F.bround(F.col("n") / F.col("n_companies"), digits).alias("share"))
    items = F.collect_list(F.struct((-F.col("n")).alias("_o1"), F.col(category).alias("_o2"), item.alias("_item")))
    ordered = F.transform(F.array_sort(items), lambda e: e["_item"])
    return joined.groupBy(key, "n_companies").agg(F.to_json(ordered, {"ignoreNullFields": "false"}).alias(out))


def hierarchy_totals(df: DataFrame, levels: Sequence[tuple[str, Column]], entity: str, measure: str,
                     all_member: str = "ALL") -> DataFrame:
    """Totals at several levels: one row per (level, member) with distinct entities and the summed measure.

    ``levels`` is (level name, member expression); an ``'all'`` level keyed
    by ``all_member`` is added. Rows are first reduced to one per entity and
    membership, so each entity counts once per member; NULL members are left
    out of their level but counted in ``'all'``.
    """
    per_entity = df.groupBy(entity, *[expr.alias(f"_lvl{i}") for i, (_, expr) in enumerate(levels)]).agg(
        F.sum(measure).alias("_amount"))
    renamed = [F.struct(F.lit(name).alias("level"), F.col(f"_lvl{i}").cast("string").alias("member"))
               for i, (name, _) in enumerate(levels)]
    renamed.append(F.struct(F.lit("all").alias("level"), F.lit(all_member).alias("member")))
    exploded = per_entity.select(entity, "_amount", F.explode(F.array(*renamed)).alias("m")).where(
        F.col("m.member").isNotNull())
    return exploded.groupBy(F.col("m.level").alias("level"), F.col("m.member").alias("member")).agg(
        F.count_distinct(entity).alias("n_companies"), F.sum("_amount").alias("amount"))
