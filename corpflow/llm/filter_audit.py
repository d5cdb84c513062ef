"""How quality filters interact: what each one removes, in every order they could run in.

Each document either passes or fails each filter, so all that matters about a
part of the corpus is how many of its documents fall into each of the 2^k
combinations. Those counts are gathered in one pass and laid out as a tensor
with one axis of length two for each filter. Whatever a step of an order
removes, keeps or finds already gone is then a contraction of that tensor:
along each axis it takes the passing half, the failing half, or both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpflow.llm.words import per_text, small_batches, split_words

REPEATED = "E"
FILTERS = ("A", "B", "C", "D", REPEATED)
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


@dataclass(frozen=True)
class Limits:
    """When a text fails: A with fewer than ``words`` words; B with less than ``distinct`` percent different ones;
    C with more than ``capitals`` percent of its characters in A-Z; D with any of ``signs``."""

    words: int = 100
    distinct: int = 80
    capitals: int = 10
    signs: str = "#$%&*|"


def text_failures(texts: pa.Array, limits: Limits) -> np.ndarray:
    """One number for each text: bit 0 is set if it fails filter A, bit 1 for B, bit 2 for C and bit 3 for D."""
    words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), words.counts)
    forms = pd.DataFrame({"text": owner, "form": words.hashes(cased=True)}).drop_duplicates()["text"]
    distinct = np.bincount(forms, minlength=len(texts))
    upper = (words.data >= ord("A")) & (words.data <= ord("Z"))
    points = (words.data & 0xC0) != 0x80
    signs = np.isin(words.data, np.frombuffer(limits.signs.encode("ascii"), np.uint8))
    upper, points, signs = (per_text(x.astype(np.int64), words.offsets) for x in (upper, points, signs))
    return ((words.counts < limits.words) * 1 + (100 * distinct < limits.distinct * words.counts) * 2
            + (100 * upper > limits.capitals * points) * 4 + (signs > 0) * 8)


def document_failures(docs: DataFrame, limits: Limits = Limits(), part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` (null: empty), the ``digest`` of each whole text (null: empty) and what it ``fails``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            raw = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "part": batch.column("part"),
                "digest": pa.array([hashlib.sha256(text or b"").digest() for text in raw], pa.binary()),
                "fails": pa.array(text_failures(batch.column("text"), limits).astype(np.int32))})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                       F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"))
    return slim.mapInArrow(judge, "doc_id long, part string, digest binary, fails int")


def failure_counts(docs: DataFrame, labels: DataFrame, limits: Limits = Limits(), part: str = "lang") -> DataFrame:
    """Documents of each part by what they fail: ``part``, ``fails`` (as above, bit 4 for E), ``n``, ``good``, ``toxic``.

    A text fails E when a smaller ``doc_id`` has the same one anywhere in the
    table. Rows are counted by text before texts are compared, so a text that
    a third of all rows share comes to a few rows. A null ``doc_id`` counts as
    the smallest; a document labelled more than once is good, or toxic, if
    any label says so.
    """
    marks = labels.groupBy("doc_id").agg(*(F.max((F.col(name) == 1).cast("int")).alias(mark)
                                           for name, mark in (("quality", "good"), ("toxic", "toxic"))))
    kind = ["digest", "part", "fails", "good", "toxic"]
    known = document_failures(docs, limits, part).join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = known.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    kinds = rows.groupBy(*kind).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
    earliest = F.min("first.doc_id").over(Window.partitionBy("digest"))
    lone = F.when(F.col("first.doc_id").eqNullSafe(F.col("earliest")), F.col("first.n")).otherwise(0)
    split = kinds.withColumn("earliest", earliest).select(*kind[1:], F.explode(F.array(
        F.struct(F.lit(0).alias("again"), lone.alias("n")),
        F.struct(F.lit(1 << FILTERS.index(REPEATED)).alias("again"), (F.col("n") - lone).alias("n")))).alias("x"))
    return split.groupBy("part", (F.col("fails") + F.col("x.again")).alias("fails")).agg(
        F.sum("x.n").alias("n"), *(F.sum(F.col("x.n") * F.col(mark)).alias(mark) for mark in ("good", "toxic")))


def order_effects(counts: np.ndarray) -> pd.DataFrame:
    """Every step of every order, from a tensor of counts: (all, good, toxic) first, then one axis a filter (pass, fail).

    ``filter_order``, ``step`` from 1, ``kept`` (left after this step), ``removed`` (by it), ``redundant`` (failing it,
    but gone before), ``unique_fails`` (failing nothing else), ``good_lost`` and ``toxic_lost`` (labelled ones removed),
    and ``shapley``: what the step's filter removes, summed over all orders.
    """
    names = FILTERS[:counts.ndim - 1]
    orders = list(permutations(range(len(names))))
    steps = [(order, k) for order in orders for k in range(len(names))]

    def total(before: tuple, here: tuple, after: tuple) -> np.ndarray:
        """The counts for each step, taking of each axis the half that its filter's place in the order calls for."""
        halves = np.array([[before if order.index(axis) < k else here if order.index(axis) == k else after
                            for axis in range(len(names))] for order, k in steps])
        axes = [x for axis in range(len(names)) for x in (halves[:, axis], [0, axis + 2])]
        return np.einsum(counts, [1, *range(2, len(names) + 2)], *axes, [0, 1], optimize=True)

    removed = total(_PASS, _FAIL, _ALL)
    own = np.array([order[k] for order, k in steps])
    found = {"kept": total(_PASS, _PASS, _ALL)[:, 0], "removed": removed[:, 0],
             "redundant": total(_ALL, _FAIL, _ALL)[:, 0] - removed[:, 0], "unique_fails": total(_PASS, _FAIL, _PASS)[:, 0],
             "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
             "shapley": np.array([removed[own == axis, 0].sum() for axis in range(len(names))])[own]}
    return pd.DataFrame({"filter_order": ["".join(names[axis] for axis in order) for order, _ in steps],
                         "step": np.array([k + 1 for _, k in steps], np.int32), **{name: found[name] for name in _COUNTS}})


def interactions(counts: DataFrame) -> DataFrame:
    """``order_effects`` of every part of ``failure_counts``; a part has 2^5 rows of counts at most. No rows give none."""
    def contract(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.zeros((3, 1 << len(FILTERS)), np.int64)
        cells[:, rows["fails"]] = rows[["n", "good", "toxic"]].to_numpy(np.int64).T
        # The last filter holds the highest bit and so comes first when the cells are laid out.
        tensor = cells.reshape(3, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
        found = order_effects(tensor)
        found.insert(0, "part", rows["part"].iloc[0])
        return found

    return counts.groupBy("part").applyInPandas(
        contract, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _COUNTS))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction of all five filters over whole ``documents``, by language."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "labels"))
    return interactions(failure_counts(docs, labels))
