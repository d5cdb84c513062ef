"""Distributed scorecard operators: imputation, scaling, quantile points,
percentile stretch, pinned leaders and weighted module trees.

Every statistic is a grouped aggregate over all feature columns at once (one
pass per scoring level), joined back to the rows; global quantiles are one
exact ``percentile`` aggregate. Nothing is collected except scalar cut
points, whose number does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpflow.operators.ranking import group_percentiles, join_group_stats
from corpflow.session import cut_lineage


def is_missing(col: str | Column) -> Column:
    """NULL, NaN and infinities count as missing."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))


def impute_group_mean(df: DataFrame, cols: Sequence[str], group: Sequence[str], fallback: float = 0.0) -> DataFrame:
    """Missing values take the mean of the present values of their group, else ``fallback``."""
    means = df.groupBy(*group).agg(*[F.avg(F.when(~is_missing(c), F.col(c))).alias(f"_mean_{c}") for c in cols])
    joined = join_group_stats(df, means, group)
    filled = {c: F.when(is_missing(c), F.coalesce(F.col(f"_mean_{c}"), F.lit(fallback))).otherwise(F.col(c))
              for c in cols}
    return joined.select(*[filled[c].cast("double").alias(c) if c in filled else F.col(c) for c in df.columns])


def minmax_scale(df: DataFrame, cols: Sequence[str], group: Sequence[str], negative: Sequence[str] = (),
                 top: float = 99.0, constant: float = 50.0, prefix: str = "s_") -> DataFrame:
    """``top * (x - min) / (max - min)`` within each group; ``constant`` when max = min.

    Features listed in ``negative`` are reversed (``top - s``).
    """
    stats = df.groupBy(*group).agg(*[e for c in cols for e in (F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"))])
    joined = join_group_stats(df, stats, group)
    scores = []
    for c in cols:
        lo, hi = F.col(f"_min_{c}"), F.col(f"_max_{c}")
        s = F.when(hi == lo, F.lit(constant)).otherwise(top * (F.col(c) - lo) / (hi - lo))
        if c in negative:
            s = F.lit(top) - s
        scores.append(s.cast("double").alias(f"{prefix}{c}"))
    names = {f"{prefix}{c}" for c in cols}
    return joined.select(*[F.col(c) for c in df.columns if c not in names], *scores)


def zscore(df: DataFrame, col: str, group: Sequence[str], out: str | None = None) -> DataFrame:
    """``(x - mean) / sample std`` within each group; a single-row or constant group passes ``x`` through."""
    stats = df.groupBy(*group).agg(F.avg(col).alias("_mean"), F.stddev_samp(col).alias("_std"))
    joined = join_group_stats(df, stats, group)
    z = F.when(F.col("_std").isNull() | (F.col("_std") == 0) | F.isnan("_std"), F.col(col)).otherwise(
        (F.col(col) - F.col("_mean")) / F.col("_std"))
    return joined.withColumn(out or f"z_{col}", z.cast("double")).drop("_mean", "_std")


def exact_percentiles(df: DataFrame, cols: Sequence[str], points: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact percentiles of each column over all rows, linear interpolation between order statistics."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("_col"), F.col(c).cast("double").alias("_value")) for c in cols]))
    found = group_percentiles(df.select(pairs.alias("_pair")).select("_pair.*"), ["_col"], "_value", points)
    rows = {row["_col"]: list(row)[1:] for row in found.collect()}  # one row for each column
    return {c: rows.get(c, [None] * len(points)) for c in cols}


def quartile_points(df: DataFrame, col: str, top: float = 10.0, out: str = "points") -> DataFrame:
    """0 for x = 0; otherwise 25/50/75/100 % of ``top`` by global quartile, right-closed."""
    return quartile_points_many(df, [col], top, {col: out})


def quartile_points_many(df: DataFrame, cols: Sequence[str], top: float = 10.0,
                         outs: Mapping[str, str] | None = None) -> DataFrame:
    """Quartile points for several columns, with every column's quartiles from one pass.

    The rows are checkpointed, so that the values compared are the ones that the quartiles were taken from.
    """
    outs, df = outs or {c: f"p_{c}" for c in cols}, cut_lineage(df)
    quartiles = exact_percentiles(df, cols, [0.25, 0.5, 0.75])
    points = []
    for c in cols:
        (q1, q2, q3), x = quartiles[c], F.col(c)
        pts = (F.when(x == 0, F.lit(0.0))
               .when(x <= F.lit(q1), F.lit(0.25 * top)).when(x <= F.lit(q2), F.lit(0.5 * top))
               .when(x <= F.lit(q3), F.lit(0.75 * top)).otherwise(F.lit(float(top))))
        points.append(pts.cast("double").alias(outs[c]))
    return df.select(*[F.col(c) for c in df.columns if c not in set(outs.values())], *points)


def percentile_stretch(df: DataFrame, col: str, floor: float = 40.0, out: str = "stretched",
                       cuts: Sequence[float] = (0.7, 0.9)) -> DataFrame:
    """Map segments split at the 70th and 90th percentiles onto [floor, 60], [60, 80], [80, 99].

    Segments: x <= P70, P70 < x < P90, x >= P90. Each segment's observed
    range maps linearly onto its target; a constant segment takes the lower
    bound of its target.
    """
    df, x = cut_lineage(df), F.col(col)
    p70, p90 = exact_percentiles(df, [col], cuts)[col]
    seg = F.when(x <= F.lit(p70), F.lit(0)).when(x < F.lit(p90), F.lit(1)).otherwise(F.lit(2))
    tagged = df.withColumn("_seg", seg)
    ranges = tagged.groupBy("_seg").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    joined = tagged.join(F.broadcast(ranges), "_seg", "left")
    targets = {0: (floor, 60.0), 1: (60.0, 80.0), 2: (80.0, 99.0)}
    lo_t = F.when(F.col("_seg") == 0, F.lit(targets[0][0])).when(F.col("_seg") == 1, F.lit(targets[1][0])).otherwise(F.lit(targets[2][0]))
    hi_t = F.when(F.col("_seg") == 0, F.lit(targets[0][1])).when(F.col("_seg") == 1, F.lit(targets[1][1])).otherwise(F.lit(targets[2][1]))
    mapped = F.when(F.col("_hi") == F.col("_lo"), lo_t).otherwise(
        lo_t + (x - F.col("_lo")) * (hi_t - lo_t) / (F.col("_hi") - F.col("_lo")))
    return joined.withColumn(out, mapped.cast("double")).drop("_seg", "_lo", "_hi")


def pin_leaders(df: DataFrame, score: str, group: Sequence[str], leaders: DataFrame, key: str,
                divisor: float = 100.0, out: str | None = None) -> DataFrame:
    """Curated leaders get ``group max * (1 - rank / divisor)``; others keep their score.

    ``leaders`` is (key, rank); the group maximum is taken over the scores
    before pinning. Leaders are joined by key, never by position.
    """
    peaks = df.groupBy(*group).agg(F.max(score).alias("_peak"))
    joined = join_group_stats(df, peaks, group).join(leaders.select(key, F.col("rank").alias("_leader_rank")), key, "left")
    pinned = F.when(F.col("_leader_rank").isNotNull(),
                    F.col("_peak") * (1 - F.col("_leader_rank") / F.lit(divisor))).otherwise(F.col(score))
    return joined.withColumn(out or score, pinned.cast("double")).drop("_peak", "_leader_rank")


def score_tree(df: DataFrame, tree: Mapping[str, Mapping], group: Sequence[str], top: float = 99.0) -> DataFrame:
    """Weighted scorecard: module = mean of its indicators, min-max scaled within the group,
    total = weighted sum of module scores (weights normalised to 1).

    ``tree`` maps module -> {"weight": w, "indicators": [columns]}. Adds one
    ``m_<module>`` column per module and ``total``.
    """
    raw = [f"_raw_{m}" for m in tree]
    out = df.select("*", *[(sum((F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in spec["indicators"]), F.lit(0.0))
                           / len(spec["indicators"])).alias(f"_raw_{m}") for m, spec in tree.items()])
    scaled = minmax_scale(out, raw, group, top=top, prefix="s")
    weight_sum = float(sum(float(spec["weight"]) for spec in tree.values())) or 1.0
    total = sum((F.col(f"s_raw_{m}") * (float(spec["weight"]) / weight_sum) for m, spec in tree.items()), F.lit(0.0))
    keep = [F.col(c) for c in df.columns if c not in {f"m_{m}" for m in tree} | {"total"}]
    return scaled.select(*keep, *[F.col(f"s_raw_{m}").alias(f"m_{m}") for m in tree], total.cast("double").alias("total"))


def risk_class(score: str | Column, high_below: float = 30.0, medium_below: float = 60.0) -> Column:
    """'high' below ``high_below``, 'medium' below ``medium_below``, else 'low'."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s < high_below, F.lit("high")).when(s < medium_below, F.lit("medium")).otherwise(F.lit("low"))


def explain_scores(values: DataFrame, scores: DataFrame, key: str, indicators: Sequence[str],
                   score_prefix: str = "s_") -> DataFrame:
    """Long table (key, indicator, raw, score, risk_class) from wide raw values and scores."""
    wide = values.select(key, *indicators).join(scores.select(key, *[f"{score_prefix}{i}" for i in indicators]), key)
    stacked = wide.select(key, F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(i).cast("double").alias("raw"),
                 F.col(f"{score_prefix}{i}").cast("double").alias("score")) for i in indicators])).alias("e"))
    out = stacked.select(key, "e.indicator", "e.raw", "e.score")
    return out.withColumn("risk_class", risk_class("score"))


def score_rule(col: str | Column, kind: str, threshold, points: float, otherwise: float = 0.0) -> Column:
    """Points by rule: ``ge`` (value >= threshold), ``ne`` (value != threshold) or ``eq``; NULL earns ``otherwise``."""
    c = F.col(col) if isinstance(col, str) else col
    cond = {"ge": c >= threshold, "ne": c != threshold, "eq": c == threshold}[kind]
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(float(points))).otherwise(F.lit(float(otherwise)))


# Points of letter grades; a missing grade counts as B.
GRADE_POINTS = {"A": 99.0, "B": 60.0}


def grade_points(col: str | Column, grades: Mapping[str, float] = GRADE_POINTS, missing: str = "B") -> Column:
    """Points of a letter grade; a NULL grade counts as ``missing``, an unknown grade gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    table = F.create_map(*[F.lit(x) for kv in grades.items() for x in kv])
    return F.try_element_at(table, F.coalesce(c, F.lit(missing)))


def rank_compare(scores: DataFrame, expected: DataFrame, key: str, group: Sequence[str], score: str) -> DataFrame:
    """Model rank (descending score within the group, ties sharing the lowest rank) beside the curated
    ``expected`` rank (key, expected_rank), joined by key."""
    from corpflow.operators.ranking import value_ranks

    ranks = value_ranks(scores, group, score).select(
        *group, F.col("_x").alias(score), (F.col("_total") - F.col("_below") - F.col("_n") + 1).alias("model_rank"))
    ranked = scores.join(ranks, [*group, score], "left")
    return ranked.join(expected.select(key, "expected_rank"), key, "left")


def score_detail_json(df: DataFrame, key: str, tree: Mapping[str, Mapping], out: str = "detail") -> DataFrame:
    """``{module: {"score": m_<module>, "detail": {indicator: value}}}`` as JSON per row."""
    modules = [F.struct(F.col(f"m_{m}").alias("score"),
                        F.struct(*[F.col(i).alias(i) for i in spec["indicators"]]).alias("detail")).alias(m)
               for m, spec in tree.items()]
    return df.select(key, F.to_json(F.struct(*modules), {"ignoreNullFields": "false"}).alias(out))
