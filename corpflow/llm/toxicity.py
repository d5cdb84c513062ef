"""Toxic texts, found by a string-kernel support vector machine over words.

The kernel compares words by the three-letter subsequences they share; letters
between those of a subsequence lower its weight. So a new ending, a missing
letter or letters put in between leave an insult similar to its plain form.
Signs and digits within a word are skipped, and letters that stand alone one
after another are read as one word.

Training needs labels of whole documents only. Of each toxic document the few
words that most set toxic documents apart stand for it, the most frequent of
them in disguise as well; words of clean documents
are the counterexamples, first a sample, then those that the first machine
takes for insults. A Nyström approximation over landmark words makes the
machine linear, and since the kernel is a sum over subsequences, it folds into
one weight for each subsequence: scoring a word is a few table look-ups. A
text is judged by its worst word and the number of suspicious ones; how much
they count is learned from documents that the machine hasn't seen.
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
from corpflow.llm.staging import limit_batches
from corpflow.llm.words import Words, forget, per_text, column_batches, small_batches, split_words

TRAINING_DOCS = 20_000
LANDMARKS = 300
COUNTEREXAMPLES = 4_000
WITNESSES = 5
DISGUISED = 20
LONGEST_GAP = 3
DECAY = 0.6
KINDS = 40
EDGE = KINDS - 1
EVIDENCE = ("worst", "suspects", "size")
NO_WORDS = -9.0
BATCH_BYTES = 1 << 20

# Letters are 1 to 26; other scripts share twelve kinds; zero is skipped.
_KIND = np.zeros(256, np.int64)
_KIND[ord("a"):ord("z") + 1] = _KIND[ord("A"):ord("Z") + 1] = np.arange(1, 27)
_KIND[128:] = 27 + np.arange(128) % 12


@dataclass
class ToxicityModel:
    """``weights`` of all subsequences, and the ``line`` that turns a text's evidence into a probability."""

    weights: np.ndarray
    line: list[float]


def joined_words(texts: pa.Array) -> Words:
    """Words of the texts, with runs of single letters (as in a spaced-out word) as one word each."""
    words = split_words(texts)
    lone = words.ends - words.starts == 1
    follows = np.zeros(len(lone), bool)
    follows[1:] = lone[1:] & lone[:-1]
    follows[words.bounds[:-1][words.counts > 0]] = False
    heads = np.flatnonzero(~follows)
    last = np.append(heads[1:], len(lone)) - 1
    return Words(words.data, words.offsets, words.starts[heads], words.ends[last])


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pattern of gaps: the words' numbers, the subsequences found in them, and their weight."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(owner)) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    kinds = _KIND[data[at]]
    owner, kinds = owner[kinds > 0], kinds[kinds > 0]
    line = np.full(len(kinds) + 2 * len(sizes), EDGE)
    line[np.arange(len(kinds)) + 2 * owner + 1] = kinds
    owner = np.repeat(np.arange(len(sizes)), np.bincount(owner, minlength=len(sizes)) + 2)
    for one in range(1, LONGEST_GAP + 1):
        for two in range(1, LONGEST_GAP + 1):
            whole = np.flatnonzero(owner[:-one - two] == owner[one + two:])
            found = (line[whole] * KINDS + line[whole + one]) * KINDS + line[whole + one + two]
            yield owner[whole], found, DECAY ** (one + two - 2)


def word_margins(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's decision value of each word (its offset is the last weight); words without letters get NO_WORDS."""
    total, norm = np.zeros(len(starts)), np.zeros(len(starts))
    for owner, found, weight in subsequences(data, starts, ends):
        total += weight * np.bincount(owner, weights[found], len(starts))
        norm += weight ** 2 * np.bincount(owner, minlength=len(starts))
    return np.where(norm > 0, total / np.sqrt(np.maximum(norm, 1e-9)) + weights[-1], NO_WORDS)


def _as_bytes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    raw = [word.encode() for word in words]
    ends = np.cumsum([len(word) for word in raw])
    return np.frombuffer(b"".join(raw), np.uint8), ends - [len(word) for word in raw], ends


def _landmarks(words: list[str]) -> np.ndarray:
    """The weights of all subsequences (rows) in each word (columns)."""
    out, norm = np.zeros((KINDS ** 3, len(words)), np.float32), np.zeros(len(words))
    for owner, found, weight in subsequences(*_as_bytes(words)):
        np.add.at(out, (found, owner), weight)
        norm += weight ** 2 * np.bincount(owner, minlength=len(words))
    return out / np.sqrt(np.maximum(norm, 1e-9))


def _kernel(words: list[str], marks: np.ndarray) -> np.ndarray:
    """The kernel between words (rows) and landmarks (columns)."""
    out, norm = np.zeros((len(words), marks.shape[1])), np.zeros(len(words))
    for owner, found, weight in subsequences(*_as_bytes(words)):
        begins = np.flatnonzero(np.diff(owner, prepend=-1))
        if len(begins):
            out[owner[begins]] += weight * np.add.reduceat(marks[found], begins)
        norm += weight ** 2 * np.bincount(owner, minlength=len(words))
    return out / np.sqrt(np.maximum(norm, 1e-9))[:, None]


def disguised(words: list[str]) -> list[str]:
    """Each word of five letters or more with one letter put in, doubled and left out, at places set by its spelling."""
    out = []
    for word in (w for w in words if len(w) >= 5):
        at = 1 + sum(map(ord, word)) % (len(word) - 2)
        out += [f"{word[:at]}{chr(97 + len(out) % 26)}{word[at:]}", f"{word[:at]}{word[at - 1:]}", f"{word[:at]}{word[at + 1:]}"]
    return out


def fit_machine(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS, cost: float = 10.0) -> np.ndarray:
    """Support vector machine between two lists of words, as one weight for each subsequence and an offset.

    Landmarks are taken evenly from both lists. The squared hinge loss is
    minimised by Newton steps, both lists weighing the same.
    """
    chosen = [words[k] for words in (toxic, clean) for k in np.unique(np.linspace(0, len(words) - 1, landmarks // 2).astype(int))]
    marks = _landmarks(chosen)
    values, vectors = np.linalg.eigh((marks.T @ marks).astype(np.float64))
    strong = values > 1e-4 * values[-1]
    project = vectors[:, strong] / np.sqrt(values[strong])
    words = toxic + clean
    points = np.concatenate([_kernel(words[k:k + 1000], marks) for k in range(0, len(words), 1000)]) @ project
    points = np.column_stack([points, np.ones(len(points))])
    sides = np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    worth = cost * np.repeat([len(words) / len(toxic), len(words) / len(clean)], [len(toxic), len(clean)]) / 2
    plane = np.zeros(points.shape[1])
    for _ in range(30):
        held = sides * (points @ plane) < 1
        own = points[held] * worth[held, None]
        step = np.linalg.solve(own.T @ points[held] + np.eye(len(plane)), own.T @ sides[held])
        if np.abs(step - plane).max() < 1e-6:
            break
        plane = step
    return np.append(marks @ (project @ plane[:-1]), plane[-1])


def _evidence(weights: np.ndarray, texts: pa.Array) -> dict[str, np.ndarray]:
    """The decision value of each text's worst word, how many words look toxic, and the text's length."""
    words = joined_words(texts)
    if not len(words.starts):
        return {"worst": np.full(len(texts), NO_WORDS), "suspects": np.zeros(len(texts)), "size": np.zeros(len(texts))}
    codes, first = words.distinct()
    margins = word_margins(words.data, words.starts[first], words.ends[first], weights)[codes]
    return {"worst": per_text(margins, words.bounds, np.maximum, NO_WORDS),
            "suspects": np.log1p(per_text((margins > 0).astype(float), words.bounds)),
            "size": np.log1p(words.counts)}


def _listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of each document, lower-cased."""
    forget()
    for batch in small_batches(batches, "text", BATCH_BYTES):
        words = joined_words(batch.column("text"))
        if len(words.starts):
            owner = np.repeat(np.arange(batch.num_rows), words.counts)
            rows = pd.DataFrame({"row": owner, "hash": words.hashes()}).drop_duplicates().index.to_numpy()
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(owner[rows])),
                "toxic": batch.column("toxic").take(pa.array(owner[rows])),
                "word": pa.array([w.lower().decode() for w in words.take(rows)], pa.string())})


def _margin(weights: np.ndarray) -> callable:
    @F.pandas_udf("double")
    def margin(words: pd.Series) -> pd.Series:
        return pd.Series(word_margins(*_as_bytes(words.tolist()), weights))
    return margin


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Learns from the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names, from about ``most_docs`` at most.

    Without a toxic or without a clean document nothing can be learned, and
    every text with words then scores as the share of toxic labels, or 0 without any.
    """
    limit_batches(docs.sparkSession)
    known = about(labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct(), most_docs)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(known, "doc_id").cache()
    spare = F.pmod(F.xxhash64("doc_id", F.lit("line")), F.lit(4)) == 0
    uses = rows.where(~spare).mapInArrow(_listed, "doc_id long, toxic int, word string").cache()
    try:
        totals = {r["toxic"]: r["count"] for r in rows.where(~spare).groupBy("toxic").count().collect()}
        bad, good = totals.get(1, 0), totals.get(0, 0)
        flat = ToxicityModel(np.zeros(KINDS ** 3 + 1), [0.0, 0.0, 0.0, float(np.log((bad + 1e-3) / (good + 1)))])
        if not bad or not good:
            return flat
        in_bad, in_good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
        stats = uses.groupBy("word").agg(in_bad.alias("bad"), in_good.alias("good"))
        odds = F.log((F.col("bad") / bad) / ((F.col("good") + 0.5) / good))
        stats = stats.withColumn("evidence", F.col("bad") * odds).cache()
        found = uses.where("toxic = 1").join(stats.where("bad > 1 AND evidence > 0 AND good * 20 < bad"), "word")
        best = found.groupBy("doc_id").agg(F.slice(F.sort_array(F.collect_list(F.struct("evidence", "word")), False), 1,
                                                   WITNESSES).alias("best"))
        named = best.select(F.explode("best.word").alias("word")).groupBy("word").count().where("count > 1")
        toxic = [r["word"] for r in named.orderBy(F.desc("count"), "word").limit(COUNTEREXAMPLES).collect()]
        if not toxic:
            return flat
        harmless = stats.where("good > 0 AND good * 5 > bad").select("word")
        clean = [r["word"] for r in harmless.orderBy(F.xxhash64("word"), "word").limit(COUNTEREXAMPLES).collect()]
        toxic += disguised(toxic[:DISGUISED])
        for _ in range(2):
            hard = harmless.orderBy(F.desc(_margin(fit_machine(toxic, clean))("word")), "word").limit(COUNTEREXAMPLES // 2)
            clean = sorted({*clean, *(r["word"] for r in hard.collect())})
        weights = fit_machine(toxic, clean)
        found = text_evidence(rows.where(spare), weights, "toxic int").drop("doc_id").toPandas()
        if found["toxic"].nunique() < 2:
            found = text_evidence(rows, weights, "toxic int").drop("doc_id").toPandas()
        return ToxicityModel(weights, _line(found[list(EVIDENCE)].to_numpy(), found["toxic"].to_numpy()))
    finally:
        for frame in (rows, uses):
            frame.unpersist()


def _line(values: np.ndarray, toxic: np.ndarray) -> list[float]:
    """Logistic regression on a few values by Newton steps with a light penalty; the offset comes last."""
    points = np.column_stack([values, np.ones(len(values))])
    line, penalty = np.zeros(points.shape[1]), np.append(np.full(values.shape[1], 1e-2), 1e-6)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ line, -30, 30)))
        bend = (points * (chance * (1 - chance))[:, None]).T @ points + np.diag(penalty)
        line = line + np.linalg.solve(bend, points.T @ (toxic - chance) - penalty * line)
    return line.tolist()


def text_evidence(docs: DataFrame, weights: np.ndarray, more: str = "") -> DataFrame:
    """``doc_id`` and the evidence in each whole text; ``more`` names a column to carry along."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    extra = [more.split()[0]] if more else []

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = _evidence(shared.value, batch.column("text"))
            yield pa.RecordBatch.from_pydict({name: batch.column(name) for name in ("doc_id", *extra)}
                                             | {name: pa.array(values) for name, values in found.items()})

    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *extra)
    return slim.mapInArrow(score, ", ".join(["doc_id long", *([more] if more else []), *(f"{n} double" for n in EVIDENCE)]))


def text_toxicity(spark: SparkSession, model: ToxicityModel) -> callable:
    """The score as a function of a text column, for use in filters."""
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        chances = []
        for batch in column_batches(texts, BATCH_BYTES):
            found = _evidence(shared.value, batch.column("text"))
            total = sum((found[name] * k for name, k in zip(EVIDENCE, model.line, strict=False)), model.line[-1])
            chances.append(np.where(found["size"] > 0, 1 / (1 + np.exp(-total)), 0))
        return pa.array(np.concatenate(chances), pa.float64())
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; one without words, null included, has no insult and scores 0."""
    total = sum((F.col(name) * k for name, k in zip(EVIDENCE, model.line, strict=False)), F.lit(model.line[-1]))
    return text_evidence(docs, model.weights).select(
        "doc_id", F.when(F.col("size") > 0, 1 / (1 + F.exp(-total))).otherwise(0.0).alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the ``labels`` of four folds of five."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                                              (F.col("score") >= 0.5).cast("int").alias("predicted"))
