"""From raw documents to training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it lets through; the
result is written as Parquet and read again as the next stage's documents. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from corpflow.llm import exact_dedup, language, near_dedup, packing, toxicity
from corpflow.llm.staging import staged

TOXIC_FROM = 0.5
SURE_FROM = 0.5


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that a model of the ``labels`` in ``data_dir`` finds toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity.text_toxicity(spark, model)("text") < TOXIC_FROM)


def in_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents without letters and those that fit none of the languages in ``lang`` well."""
    found = language.text_language(spark, language.fit_languages(docs))("text")
    return docs.where((found["lang"] != language.UNKNOWN) & (found["score"] >= SURE_FROM))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of those with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 4,096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
