"""Entity operators: one surviving record per key, stable ids, name resolution.

Picking one record per key is written as an aggregate, ``min`` over a struct
of sort keys followed by the payload, rather than as a ``row_number`` window.
The aggregate combines map-side, so a key that holds a third of all rows is
reduced inside each input task before the shuffle, and no task ever has to
sort a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from corpflow.functions.clean import company_name_key, is_blank, null_if_placeholder

# Largest long, used to put NULLs last when a descending key is negated.
_LONG_MAX = 9223372036854775807


def _sort_key(df: DataFrame, column: str, descending: bool) -> list[Column]:
    """Struct fields that order ``column`` ascending or descending, NULLs last.

    Descending order is supported for numbers, dates and timestamps, which
    can be negated; strings sort ascending only.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if not descending:
        return [col.isNull(), col]
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        value = -F.unix_micros(col.cast("timestamp"))
    elif isinstance(dtype, DateType):
        value = -F.unix_date(col)
    elif isinstance(dtype, NumericType):
        value = -col.cast("double")
    else:
        raise TypeError(f"descending order is not supported for {column} ({dtype.simpleString()})")
    return [col.isNull(), F.coalesce(value, F.lit(_LONG_MAX))]


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, bool]],
                   payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order``.

    ``order`` is a list of (column, descending). Columns not in ``order``
    are appended as final ascending keys so the choice is a total order and
    repeat runs pick the same row. Returns ``keys`` plus ``payload`` columns.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    ordered = list(order) + [(c, False) for c in payload if c not in {o for o, _ in order}]
    fields = []
    for i, (column, descending) in enumerate(ordered):
        for j, part in enumerate(_sort_key(df, column, descending)):
            fields.append(part.alias(f"_k{i}_{j}"))
    fields += [F.col(c).alias(f"_v_{c}") for c in payload]
    best = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._v_{c}").alias(c) for c in payload])


def blank_count(columns: Sequence[str]) -> Column:
    """Number of ``columns`` that are NULL or a placeholder."""
    return sum((is_blank(c).cast("int") for c in columns), F.lit(0))


def survive_complete(df: DataFrame, key: str | Sequence[str], columns: Sequence[str], tie_order: Sequence[tuple[str, bool]],
                     clean: bool = True) -> DataFrame:
    """The record of each ``key`` (a column or several) with the fewest blank ``columns``.

    Ties follow ``tie_order`` (column, descending), then every other column.
    With ``clean`` the text columns of the result are trimmed and
    placeholders become NULL; ordering uses the cleaned values.
    """
    cleaned, keys = df, [key] if isinstance(key, str) else list(key)
    if clean:
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in keys]
        cleaned = df.select(*[null_if_placeholder(c).alias(c) if c in text else F.col(c) for c in df.columns])
    scored = cleaned.withColumn("_blanks", blank_count(columns))
    best = first_by_order(scored, keys, [("_blanks", False), *tie_order])
    return best.drop("_blanks")


def md5_id(prefix: str, *parts: str | Column) -> Column:
    """Lower-case hex md5 of ``prefix`` and the parts joined by ``|``."""
    cols = [F.lit(prefix)] + [F.col(p) if isinstance(p, str) else p for p in parts]
    return F.md5(F.concat_ws("|", *cols))


def resolve_names(df: DataFrame, name_col: str, registry: DataFrame, min_surrogate_len: int = 4) -> DataFrame:
    """Match names to registry companies by name key, with a hashed surrogate otherwise.

    ``registry`` is (corp_code, company_name). A key held by several codes
    resolves to the smallest code. Adds ``corp_match`` and ``entity_id``:
    ``'c:' + corp_match``, else ``'x:' + md5(key)`` when the key is longer
    than ``min_surrogate_len`` characters, else NULL.
    """
    names = (registry.select("corp_code", company_name_key("company_name").alias("_key"))
             .where(F.col("_key").isNotNull() & (F.col("_key") != ""))
             .groupBy("_key").agg(F.min("corp_code").alias("corp_match")))
    keyed = df.withColumn("_key", company_name_key(name_col))
    joined = keyed.join(names, "_key", "left")
    entity = (F.when(F.col("corp_match").isNotNull(), F.concat(F.lit("c:"), F.col("corp_match")))
              .when(F.length("_key") > min_surrogate_len, F.concat(F.lit("x:"), F.md5(F.col("_key")))))
    return joined.withColumn("entity_id", entity).drop("_key")


def survive_priority(sources: list[tuple[str, DataFrame]], key: str, tie_order: Sequence[tuple[str, bool]] = ()) -> DataFrame:
    """One record per key from ranked sources: the first source (in list order) that has the key wins;
    within a source ``tie_order`` and then every other column decide. Adds ``source``."""
    ranked = None
    for rank, (name, frame) in enumerate(sources):
        tagged = frame.withColumn("_priority", F.lit(rank)).withColumn("source", F.lit(name))
        ranked = tagged if ranked is None else ranked.unionByName(tagged, allowMissingColumns=True)
    best = first_by_order(ranked, [key], [("_priority", False), *tie_order])
    return best.drop("_priority")


def unify_persons(df: DataFrame, name: str, company: str, person_id: str, curated: DataFrame | None = None) -> DataFrame:
    """Persons with the same trimmed name at one company share one id: the greatest id among them, or
    the curated id (company, name, id) when one exists. Without a company or a name a person keeps their id."""
    from corpflow.functions.clean import strip_ws

    keyed = df.withColumn("_name", strip_ws(name))
    unified = keyed.groupBy(company, "_name").agg(F.max(person_id).alias("_unified"))
    out = keyed.join(unified, [company, "_name"], "left")
    if curated is not None:
        cur = curated.select(F.col(company), strip_ws(name).alias("_name"), F.col(person_id).alias("_curated"))
        out = out.join(cur, [company, "_name"], "left").withColumn(
            "_unified", F.coalesce(F.col("_curated"), F.col("_unified"))).drop("_curated")
    return out.withColumn(person_id, F.coalesce("_unified", person_id)).drop("_unified", "_name")
