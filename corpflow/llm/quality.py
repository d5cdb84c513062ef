"""Text quality by positive-unlabelled learning.

Trusted good texts are known; all other web text is unlabelled, a mixture of
good and bad. A linear model over counts of characters, words and repetition
minimises the unbiased risk that such data allow, with the part that stands
for bad texts kept from going below zero. The share of good texts in the
mixture is estimated from the data: where a first model rates texts highest,
the unlabelled ones are good texts too, so their frequency there, relative to
the trusted ones', is that share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm.sampling import about, fold
from corpflow.llm.words import IN_WORD, mix, per_text, small_batches, split_words

TRAINING_DOCS = 12_000
STEPS = 400
GOOD_FROM = 0.7

# Kinds of bytes: line end, other space, small, capital, digit, then signs in groups, then other scripts.
_KINDS = np.full(256, 15)
for _kind, _signs in enumerate([b"\n\r", b" \t", b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                                b".", b",;:", b"!", b"?", b"'\"()", b"-_", b"|/\\", b"#*+=~^", b"$%&@", b"<>[]{}"]):
    _KINDS[list(_signs)] = _kind
KINDS = 16


@dataclass
class QualityModel:
    """Means and spreads of the features, the plane between good and bad, and the estimated share of good texts."""

    centre: np.ndarray
    spread: np.ndarray
    plane: np.ndarray
    prior: float


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text: shares of byte pairs by kind, then measures of size, word length and repetition."""
    words = split_words(texts)
    n = len(texts)
    owner = np.repeat(np.arange(n), np.diff(words.offsets))
    kinds = _KINDS[words.data]
    inner = owner[1:] == owner[:-1]
    pairs = np.bincount(((owner[:-1] * KINDS + kinds[:-1]) * KINDS + kinds[1:])[inner], minlength=n * KINDS ** 2)
    size = np.diff(words.offsets)
    shares = pairs.reshape(n, -1) / np.maximum(size, 1)[:, None]
    if not len(words.starts):
        return np.column_stack([np.sqrt(shares), np.zeros((n, 6))])
    hashes, text = words.hashes(), np.repeat(np.arange(n), words.counts)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    codes, _ = pd.factorize(hashes ^ mix(text.astype(np.uint64)))
    new = np.zeros(len(codes))
    new[np.unique(codes, return_index=True)[1]] = 1
    length = (words.ends - words.starts).astype(float)
    count = np.maximum(words.counts, 1)
    mean = per_text(length, words.bounds) / count
    more = [np.log1p(size), np.log1p(words.counts), np.minimum(mean, 30), per_text(again.astype(float), words.bounds) / count,
            per_text(new, words.bounds) / count, per_text((length > 20).astype(float), words.bounds) / count]
    return np.column_stack([np.sqrt(shares), *more])


WIDTH = KINDS ** 2 + 6


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, "text"):
        rows = features(batch.column("text")).astype(np.float32)
        yield pa.RecordBatch.from_pydict({"values": pa.array([row.tobytes() for row in rows], pa.binary())})


def _sample(texts: DataFrame) -> np.ndarray:
    rows = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_measured, "values binary").toPandas()
    return np.frombuffer(b"".join(rows["values"]), np.float32).reshape(-1, WIDTH).astype(float)


def fit_plane(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = STEPS) -> np.ndarray:
    """Minimises the non-negative unbiased risk of a linear model with logistic loss by Adam steps.

    When the risk on bad texts, estimated as that of the mixture less that of
    the good ones in it, falls below zero, a step goes the other way.
    """
    good, mixed = (np.column_stack([x, np.ones(len(x))]) for x in (good, mixed))
    plane, speed, power = (np.zeros(good.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        on_good, on_mixed = good @ plane, mixed @ plane
        chance_good, chance_mixed = 1 / (1 + np.exp(-on_good)), 1 / (1 + np.exp(-on_mixed))
        bad_risk = np.logaddexp(0, on_mixed).mean() - prior * np.logaddexp(0, on_good).mean()
        bad_slope = chance_mixed @ mixed / len(mixed) - prior * chance_good @ good / len(good)
        slope = -bad_slope if bad_risk < 0 else bad_slope + prior * (chance_good - 1) @ good / len(good)
        slope = slope + 1e-3 * plane
        speed, power = 0.9 * speed + 0.1 * slope, 0.999 * power + 0.001 * slope ** 2
        plane = plane - 0.05 * (speed / (1 - 0.9 ** step)) / (np.sqrt(power / (1 - 0.999 ** step)) + 1e-8)
    return plane


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """The share of good texts in the mixture, from the scores that first models give texts they weren't fitted on."""
    shares = []
    for own in (0, 1):
        half = fit_plane(good[own::2], mixed[own::2], 0.5)[:-1]
        on_good, on_mixed = good[1 - own::2] @ half, mixed[1 - own::2] @ half
        edges = np.quantile(on_good, np.linspace(0.02, 0.6, 30))
        shares.append([(on_mixed >= edge).mean() / max((on_good >= edge).mean(), 1e-9) for edge in edges])
    return float(np.clip(np.mean(shares, axis=0).min(), 0.05, 0.98))


def fit_quality(docs: DataFrame, trusted: DataFrame, most_docs: int = TRAINING_DOCS) -> QualityModel:
    """Learns from the documents whose ``doc_id`` is in ``trusted``, and all ``docs`` as the mixture.

    About ``most_docs`` of either are used. With fewer than ten of either,
    nothing is learned and every text scores 0.5.
    """
    rows = docs.select("doc_id", "text")
    good = _sample(about(rows.join(trusted.select("doc_id").distinct(), "doc_id"), most_docs))
    mixed = _sample(about(rows, most_docs))
    if min(len(good), len(mixed)) < 10:
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros(WIDTH + 1), 0.5)
    centre, spread = mixed.mean(axis=0), mixed.std(axis=0) + 1e-3
    good, mixed = (np.clip((x - centre) / spread, -8, 8) for x in (good, mixed))
    prior = estimate_prior(good, mixed)
    return QualityModel(centre, spread, fit_plane(good, mixed, prior), prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher for better) of every whole text; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in small_batches(batches, "text"):
            values = np.clip((features(batch.column("text")) - own.centre) / own.spread, -8, 8)
            chance = 1 / (1 + np.exp(-np.clip(values @ own.plane[:-1] + own.plane[-1], -50, 50)))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "score": pa.array(chance)})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return slim.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the good ``labels`` of three folds of four."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    known = fold("doc_id", 4) != 2
    model = fit_quality(docs.where(known), labels.where(known & (F.col("quality") == 1)))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                                             (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
