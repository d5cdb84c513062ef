"""Ranks, bands and period-over-period changes.

Window functions here are partitioned by a business group (industry,
province, company). Group statistics that need no order (counts, maxima,
means) are computed as aggregates and joined back instead of as unordered
windows, so they combine map-side and never sort a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Top-percent bands of a rank: the first edge with p < edge names the band.
DEFAULT_BAND_EDGES = (5, 10, 20, 30, 40, 50, 60, 70, 80, 90, 100)


def join_group_stats(df: DataFrame, stats: DataFrame, group: Sequence[str]) -> DataFrame:
    """Join per-group statistics back to rows, treating NULL group values as equal."""
    renamed = stats.select(*[F.col(g).alias(f"_g_{g}") for g in group],
                           *[c for c in stats.columns if c not in group])
    cond = None
    for g in group:
        part = df[g].eqNullSafe(renamed[f"_g_{g}"])
        cond = part if cond is None else cond & part
    if cond is None:
        row = stats.first()
        return df.select("*", *[F.lit(row[c]).alias(c) for c in stats.columns])
    return df.join(renamed, cond, "left").drop(*[f"_g_{g}" for g in group])


def value_ranks(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Rank statistics of every distinct (group, value): ``_n`` rows with the value, ``_below`` rows of
    the group with a smaller value, ``_total`` rows in the group.

    Built to survive a group holding a third of all rows: rows are first
    counted per distinct value (combined map-side), the distinct values are
    range-partitioned by (group, value) and checkpointed so that a hot group
    spans many partitions with stable partition ids, running sums are taken
    inside each partition, and each partition's offset within its group comes
    from the sums of the group's earlier partitions: a window with at most
    one row per partition and group. Nothing is collected to the driver.
    Values must not be NULL.
    """
    from corpflow.session import cut_lineage

    spark = df.sparkSession
    counts = df.groupBy(*group, F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.repartitionByRange(parts, *[F.col(g).asc_nulls_first() for g in group], F.col("_x")))
    with_pid = ranged.withColumn("_pid", F.spark_partition_id())
    sums = with_pid.groupBy("_pid", *group).agg(F.sum("_n").alias("_s"))
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sums.select(F.col("_pid").alias("_o_pid"), *[F.col(g).alias(f"_o_{g}") for g in group],
                          F.coalesce(F.sum("_s").over(earlier), F.lit(0)).cast("long").alias("_off"),
                          F.sum("_s").over(whole).cast("long").alias("_total"))
    w = Window.partitionBy("_pid", *group).orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = with_pid.withColumn("_cum", F.sum("_n").over(w))
    cond = cum["_pid"] == offsets["_o_pid"]
    for g in group:
        cond = cond & cum[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = cum.join(offsets, cond)
    return joined.select(*group, "_x", "_n", (F.col("_off") + F.col("_cum") - F.col("_n")).alias("_below"), "_total")


def group_percentiles(df: DataFrame, group: Sequence[str], value: str, points: Sequence[float]) -> DataFrame:
    """Exact percentiles ``p0``, ``p1``, ... of ``value`` per group, with linear interpolation between order statistics.

    The order statistics come from ``value_ranks``, so no task holds a group's
    values. NULLs don't count; a group of NULLs has no row.
    """
    ranks = value_ranks(df.where(F.col(value).isNotNull()), group, value)
    place = [(F.col("_total") - 1) * F.lit(float(p)) for p in points]
    picks = []
    for k, at in enumerate(place):
        for side, index in (("lo", F.floor(at)), ("hi", F.ceil(at))):
            held = (F.col("_below") <= index) & (index < F.col("_below") + F.col("_n"))
            picks.append(F.max(F.when(held, F.col("_x"))).alias(f"_{side}{k}"))
        picks.append(F.max(at - F.floor(at)).alias(f"_part{k}"))
    found = ranks.groupBy(*group).agg(*picks)
    return found.select(*group, *[(F.col(f"_lo{k}") + (F.col(f"_hi{k}") - F.col(f"_lo{k}")) * F.col(f"_part{k}")).alias(f"p{k}")
                                  for k in range(len(points))])


def row_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Numbers all rows from 1 by ``order``.

    Rows are range-partitioned and checkpointed; a row's position is that
    within its partition plus the sizes of the earlier ones, of which there is
    one number for each partition.
    """
    from corpflow.session import cut_lineage

    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(parts, *order)).withColumn("_pid", F.spark_partition_id())
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_pid", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    return ranged.withColumn(out, own).join(before, "_pid").withColumn(out, (F.col(out) + F.col("_before")).cast("long")).drop(
        "_pid", "_before")


def _attach(df: DataFrame, ranks: DataFrame, group: Sequence[str], x) -> DataFrame:
    """Join rank statistics back to rows on group (NULL-safe) and value."""
    r = ranks.select(*[F.col(g).alias(f"_r_{g}") for g in group], F.col("_x").alias("_r_x"),
                     *[c for c in ranks.columns if c not in set(group) | {"_x"}])
    cond = x == r["_r_x"]
    for g in group:
        cond = cond & df[g].eqNullSafe(r[f"_r_{g}"])
    return df.join(r, cond, "left").drop(*[f"_r_{g}" for g in group], "_r_x")


def midrank_percent(df: DataFrame, group: Sequence[str], value: str, out: str = "pct",
                    descending: bool = False) -> DataFrame:
    """Percent rank with ties at their mean rank, over the group's largest mean rank.

    NULL values count as 0. Ascending by default: 1, 2, 2 give 0.4, 1.0, 1.0.
    The mean rank of a value is (rows below it) + (ties + 1) / 2, from
    ``value_ranks``, so no task ever sorts a whole group.
    """
    x = F.coalesce(F.col(value).cast("double"), F.lit(0.0))
    keyed = df.withColumn("_key", -x if descending else x)
    ranks = value_ranks(keyed, group, "_key")
    mids = ranks.withColumn("_mid", F.col("_below") + (F.col("_n") + 1) / 2.0)
    tops = mids.groupBy(*group).agg(F.max("_mid").alias("_top"))
    scored = join_group_stats(mids, tops, group).select(*group, "_x", (F.col("_mid") / F.col("_top")).alias("_pct"))
    attached = _attach(keyed, scored, group, keyed["_key"])
    return attached.withColumnRenamed("_pct", out).drop("_key")


def rank_band(df: DataFrame, group: Sequence[str], score: str, edges: Sequence[int] = DEFAULT_BAND_EDGES,
              out: str = "band") -> DataFrame:
    """Top-percent band of each row's descending rank within its group.

    r is the descending rank (ties share the lowest rank: 1 + rows with a
    larger value), n the group size, p = 100 r / n; the band is the first
    edge with p < edge, and p = 100 is the last edge. Scores must not be NULL.
    """
    ranks = value_ranks(df, group, score)
    r = F.col("_total") - F.col("_below") - F.col("_n") + 1
    p = 100.0 * r / F.col("_total")
    band: Column | None = None
    for edge in edges:
        band = F.when(p < edge, F.lit(edge)) if band is None else band.when(p < edge, F.lit(edge))
    band = band.otherwise(F.lit(edges[-1]))
    banded = ranks.select(*group, "_x", band.cast("int").alias("_band"))
    return _attach(df, banded, group, df[score]).withColumnRenamed("_band", out)


def period_change(df: DataFrame, key: Sequence[str], period: str, value: str) -> DataFrame:
    """Previous value, delta, relative change and direction per key, ordered by period.

    ``rel`` is NULL when the previous value is 0 or NULL; ``trend`` is up,
    down or flat, NULL when the delta is NULL.
    """
    w = Window.partitionBy(*key).orderBy(period)
    prev = F.lag(value).over(w)
    out = df.withColumn("prev", prev).withColumn("delta", F.col(value) - F.col("prev"))
    rel = F.when((F.col("prev") != 0) & F.col("prev").isNotNull(), F.col("delta") / F.col("prev"))
    trend = (F.when(F.col("delta") > 0, F.lit("up")).when(F.col("delta") < 0, F.lit("down"))
             .when(F.col("delta") == 0, F.lit("flat")))
    return out.withColumn("rel", rel.cast("double")).withColumn("trend", trend)


def running_total(df: DataFrame, dims: Sequence[str], order: str, value: str, out: str,
                  reset: Column | None = None) -> DataFrame:
    """Cumulative sum of ``value`` per ``dims`` ordered by ``order``.

    With ``reset`` (an expression such as the year of the month) the total
    restarts whenever it changes: year to date.
    """
    parts = list(dims) + ([reset] if reset is not None else [])
    w = Window.partitionBy(*parts).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def scale_to_max(df: DataFrame, value: str, top: float = 100.0, out: str | None = None) -> DataFrame:
    """``top * x / max(x)`` over the whole table; the maximum is one scalar aggregate, used as a literal."""
    peak = df.agg(F.max(value)).first()[0]
    return df.withColumn(out or value, F.try_divide(F.col(value) * top, F.lit(peak).cast("double")))
