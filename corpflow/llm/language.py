"""Language identification by word frequencies, with character n-grams for unseen words.

Every word that was seen in training votes with its log frequency in each
language. A word that wasn't falls back to its longest n-grams of which any is
known, from five characters down to one, and votes with their mean. A word is
a run of letters in lower case.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm.sampling import fold
from corpflow.llm.staging import limit_batches
from corpflow.llm.words import forget, kept, per_text, column_batches, small_batches, split_words

DOCS_OF_A_LANGUAGE = 2_000
PATTERNS = 150_000
LONGEST_GRAM = 5
WORDS_KEPT = 100_000
BATCH_BYTES = 1 << 18
SURE_WORDS = 50
UNKNOWN = "und"

_LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``languages``, and for each known word and n-gram (edges as spaces) its log frequency in each of them."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray


def _grams(word: str, size: int) -> list[str]:
    edged = f" {word} " if size > 1 else word
    return [edged[k:k + size] for k in range(len(edged) - size + 1)]


def _letters(form: bytes) -> list[str]:
    """The words of letters in a form; numerals that count as word characters are none."""
    return [word for word in _LETTERS.findall(form.decode().lower()) if any(map(str.isalpha, word))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    counts: dict[int, Counter] = {}
    for batch in small_batches(batches, "text", BATCH_BYTES):
        words = split_words(batch.column("text"))
        if not len(words.starts):
            continue
        codes, first = words.distinct()
        forms, langs = words.take(first), np.repeat(batch.column("lang").to_numpy(), words.counts)
        for lang in np.unique(langs).tolist():
            own = counts.setdefault(lang, Counter())
            used = np.bincount(codes[langs == lang], minlength=len(forms))
            for k in np.flatnonzero(used):
                for word in _letters(forms[k]):
                    own[word] += int(used[k])
    for lang, own in counts.items():
        grams: Counter[str] = Counter()
        for word, n in own.items():
            for size in range(1, LONGEST_GRAM + 1):
                for gram in _grams(word, size):
                    grams[gram] += n
        for whole, found in ((True, own), (False, grams)):
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.int32()), "whole": pa.array([whole] * len(found)),
                "pattern": pa.array(list(found), pa.string()), "uses": pa.array(list(found.values()), pa.int64())})


def fit_languages(docs: DataFrame, most_docs: int = DOCS_OF_A_LANGUAGE) -> LanguageModel:
    """Learns from ``text`` and ``lang`` of about ``most_docs`` documents of each language; rows without ``lang`` don't count.

    ``PATTERNS`` words and as many n-grams are kept: those with the largest share of the uses in any one language,
    so that a language with few documents keeps its own.
    """
    known = docs.select("doc_id", F.col("text").cast("string").alias("text"), "lang").where("lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)))
    numbers = F.create_map(*(F.lit(x) for k, lang in enumerate(languages) for x in (lang, k)))
    shares = F.array(*(F.lit(int(min(1, most_docs / sizes[lang]) * (1 << 20))) for lang in languages))
    sample = known.withColumn("lang", numbers[F.col("lang")])
    sample = sample.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.get(shares, F.col("lang")))
    counts = sample.select("text", "lang").mapInArrow(_count, "lang int, whole boolean, pattern string, uses long")
    columns = [f"uses_{k}" for k in range(len(languages))]
    table = counts.groupBy("whole", "pattern").pivot("lang", list(range(len(languages)))).agg(F.sum("uses"))
    table = table.toDF("whole", "pattern", *columns).fillna(0).cache()
    totals = {whole: uses for whole, *uses in table.groupBy("whole").agg(*map(F.sum, columns)).collect()}
    found, scores = [], []
    for whole in (True, False):
        shares = [F.col(name) / max(1, n) for name, n in zip(columns, totals.get(whole, [1] * len(columns)), strict=True)]
        rows = table.where(F.col("whole") == whole).orderBy(F.desc(F.array_max(F.array(*shares))), "pattern").limit(PATTERNS).toPandas()
        uses = rows[columns].to_numpy(float) + 0.5
        found.append({pattern: k + sum(map(len, found)) for k, pattern in enumerate(rows["pattern"])})
        scores.append(np.log(uses / uses.sum(axis=0)) if len(rows) else np.zeros((0, len(languages))))
    table.unpersist()
    return LanguageModel(languages, *found, np.concatenate(scores))


class _Votes:
    """The votes of distinct words, each looked up once and remembered.

    Rows are numbered from the model's own scores on, so a form that is a
    known word needs no row of its own, and the model is never copied:
    ``table`` holds only what was added. The last column counts words of letters.
    """

    def __init__(self, model: LanguageModel):
        self.model, self.own = model, len(model.scores)
        self.table = np.zeros((WORDS_KEPT, len(model.languages) + 1))
        self._forget()

    def _forget(self) -> None:
        self.used, self.forms, self.words = 0, {}, {}

    def _add(self, votes: np.ndarray) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros((WORDS_KEPT, self.table.shape[1]))])
        self.table[self.used] = votes
        self.used += 1
        return self.own + self.used - 1

    def _rows(self, rows: list[int]) -> np.ndarray:
        at = np.array(rows, np.int64)
        out, known = np.ones((len(at), self.table.shape[1])), at < self.own
        out[known, :-1] = self.model.scores[at[known]]
        out[~known] = self.table[at[~known] - self.own]
        return out

    def _word(self, word: str) -> int:
        """The row of a word; one that isn't known takes the mean of its longest known n-grams."""
        row = self.model.words.get(word, self.words.get(word))
        if row is None:
            votes = np.zeros(self.table.shape[1])
            for size in range(LONGEST_GRAM, 0, -1):
                rows = [self.model.grams[gram] for gram in _grams(word, size) if gram in self.model.grams]
                if rows:
                    votes[:-1] = self.model.scores[rows].sum(axis=0) / len(rows)
                    break
            votes[-1] = 1
            row = self.words[word] = self._add(votes)
        return row

    def _form(self, form: bytes) -> int:
        rows = [self._word(word) for word in _letters(form)]
        row = self.forms[form] = rows[0] if len(rows) == 1 else self._add(self._rows(rows).sum(axis=0))
        return row

    def __call__(self, forms: list[bytes]) -> np.ndarray:
        if self.used > WORDS_KEPT:
            self._forget()
        return self._rows([self.forms[form] if form in self.forms else self._form(form) for form in forms])


def _predict(texts: pa.Array, votes: _Votes) -> tuple[np.ndarray, np.ndarray]:
    """The likeliest language of each text and its probability."""
    names, words = np.array([*votes.model.languages, UNKNOWN], object), split_words(texts)
    total = np.zeros((len(texts), len(names)))
    if len(words.starts):
        codes, first = words.distinct()
        total = per_text(votes(words.take(first))[codes], words.bounds)
    count, total = total[:, -1], total[:, :-1]
    if len(names) == 1:
        return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    total = total * np.minimum(1, SURE_WORDS / np.maximum(count, 1))[:, None]
    chance = np.exp(total - total.max(axis=1, keepdims=True))
    chance /= chance.sum(axis=1, keepdims=True)
    return names[np.where(count > 0, chance.argmax(axis=1), -1)], np.where(count > 0, chance.max(axis=1), 0)


def text_language(spark: SparkSession, model: LanguageModel) -> callable:
    """``lang`` and ``score`` as a function of a text column.

    A text that is null or has no letter is ``und`` with score 0. Probabilities
    are those of a text of at most ``SURE_WORDS`` words, so that long texts
    don't all come out as certain. Ties go to the language first in the
    alphabet.
    """
    limit_batches(spark)
    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        votes = kept(key, lambda: _Votes(shared.value))
        found = [_predict(batch.column("text"), votes) for batch in column_batches(texts, BATCH_BYTES)]
        langs, scores = (np.concatenate(values) for values in zip(*found, strict=True))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])
    return predict


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, the likeliest language ``lang_pred`` of each whole text, and its probability ``score``."""
    found = docs.select("doc_id", text_language(docs.sparkSession, model)(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from three folds of four."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify(docs, fit_languages(docs.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
