"""Keyword classification into labels and taxonomy tags.

Rules are small parameter data compiled into column expressions, so
classifying any number of records is one scan with generated predicates and
an ``explode`` of the hits; no record is compared with a rules table through
a join.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpflow.functions.clean import strip_ws


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def term_found(text: Column, term: str) -> Column:
    """Literal ``term`` occurs in ``text``; a term with Latin letters must stand between non-letters."""
    if re.search(r"[A-Za-z]", term):
        return F.coalesce(text.rlike(r"(?<![A-Za-z])\Q" + term + r"\E(?![A-Za-z])"), F.lit(False))
    return F.coalesce(F.instr(text, term) > 0, F.lit(False))


def classify_multi(text: str | Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Sorted distinct labels of every (label, literal) rule found in ``text``."""
    hits = [F.when(term_found(_c(text), term), F.lit(label)) for label, term in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*hits))))


def keyword_hits(df: DataFrame, key: str, text: str, rules: Sequence[Sequence[str]], names: Sequence[str]) -> DataFrame:
    """Every rule whose last field, a literal keyword, occurs in ``text``: distinct (``key``, ``names`` of the other fields).

    Each text is cut once into the windows that begin at each of its places,
    and their first characters are looked up in the rules, so the work grows
    with the text and not with the number of rules. The rules are small
    parameter data and are broadcast. Case matters; a NULL text has no hits.
    """
    if not rules or any(not rule[-1] for rule in rules):
        raise ValueError("rules are needed, and none may have an empty keyword")
    shortest, longest = (how(len(rule[-1]) for rule in rules) for how in (min, max))
    table = df.sparkSession.createDataFrame([(rule[-1][:shortest], *rule) for rule in rules],
                                            ", ".join(f"{name} string" for name in ("_start", *names, "_keyword")))
    # Windows that begin further on are shorter than any keyword.
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - shortest + 1, F.lit(1)))
    windows = F.array_distinct(F.transform(starts, lambda at: F.substring(F.col(text), at, F.lit(longest))))
    cut = df.where(F.col(text).isNotNull()).select(key, F.explode(windows).alias("_window"))
    found = cut.withColumn("_start", F.substring("_window", 1, shortest)).join(F.broadcast(table), "_start")
    return found.where(F.col("_window").startswith(F.col("_keyword"))).select(key, *names).distinct()


@dataclass(frozen=True)
class TagRule:
    """A taxonomy rule: ``path`` from parent to leaf; it matches when every ``all_terms`` term or any
    ``any_terms`` term is found, unless the name contains an ``exclude`` term. ``leaf_terms`` found in
    the text are reported with the hit."""

    path: tuple[str, ...]
    all_terms: tuple[str, ...] = ()
    any_terms: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()
    leaf_terms: tuple[str, ...] = field(default=())


def clean_for_tagging(text: Column, noise: Sequence[str] = ()) -> Column:
    """Text without bracketed asides and noise phrases."""
    s = F.regexp_replace(strip_ws(text), r"[(（\[【][^)）\]】]*[)）\]】]", "")
    for phrase in noise:
        s = F.replace(s, F.lit(phrase), F.lit(""))
    return s


def tag_taxonomy(df: DataFrame, key: str, texts: Sequence[str], name: str, rules: Sequence[TagRule],
                 noise: Sequence[str] = ()) -> DataFrame:
    """One row per (key, level, tag) for every rule hit in any of ``texts``, with the leaf terms found.

    A hit emits each level of the rule's path (level 1 is the root).
    """
    cleaned = [clean_for_tagging(_c(t), noise) for t in texts]
    name_col = strip_ws(name)
    hits = []
    for i, rule in enumerate(rules):
        per_text = []
        for text in cleaned:
            cond = F.lit(False)
            if rule.all_terms:
                every = F.lit(True)
                for term in rule.all_terms:
                    every = every & term_found(text, term)
                cond = cond | every
            for term in rule.any_terms:
                cond = cond | term_found(text, term)
            per_text.append(cond)
        matched = per_text[0]
        for cond in per_text[1:]:
            matched = matched | cond
        for term in rule.exclude:
            matched = matched & ~term_found(name_col, term)
        if rule.leaf_terms:
            leaves = F.array_compact(F.array(*[F.when(_any([term_found(t, term) for t in cleaned]), F.lit(term))
                                               for term in rule.leaf_terms]))
        else:
            leaves = F.array().cast("array<string>")
        hits.append(F.when(matched, F.struct(F.lit(i).alias("rule"), leaves.alias("terms"))))
    exploded = df.select(key, F.explode(F.array_compact(F.array(*hits))).alias("hit"))
    paths = F.array(*[F.array(*[F.lit(level) for level in rule.path]) for rule in rules])
    levels = exploded.select(key, "hit.terms", F.posexplode(F.element_at(paths, F.col("hit.rule") + 1)).alias("pos", "tag"))
    grouped = levels.groupBy(key, (F.col("pos") + 1).alias("level"), "tag").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("terms")))).alias("terms"))
    return grouped


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for cond in conds:
        out = out | cond
    return out


def taxonomy_flags(tags: DataFrame, key: str, classes: Sequence[str], tag_col: str = "tag",
                   prefix: str = "is_") -> DataFrame:
    """One 0/1 column per class of the taxonomy and the sorted tag list, per key."""
    return tags.groupBy(key).agg(
        *[F.max(F.when(F.col(tag_col) == c, 1).otherwise(0)).alias(f"{prefix}{c}") for c in classes],
        F.array_sort(F.collect_set(tag_col)).alias("tags"))


def label_points(df: DataFrame, labels_col: str, points: Mapping[str, float], sep: str = ",",
                 out: str = "label_points") -> DataFrame:
    """Sum of the points of each label in a delimited list (unknown labels score 0)."""
    table = F.create_map(*[F.lit(x) for kv in points.items() for x in kv])
    labels = F.filter(F.transform(F.split(F.coalesce(F.col(labels_col), F.lit("")), re.escape(sep)), lambda x: F.trim(x)),
                      lambda x: x != "")
    scores = F.transform(labels, lambda x: F.coalesce(F.try_element_at(table, x), F.lit(0.0)).cast("double"))
    return df.withColumn(out, F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x))
