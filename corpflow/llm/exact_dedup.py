"""Exact copies of texts, found with two passes over a Bloom filter.

The first pass adds each text's digest to a filter; the second asks it which
digests may occur more than once. Only those rows are shuffled and compared by
their full SHA-256; all others pass straight through as the only ones of their
kind. A text counts as equal to another when both are the same after A-Z are
lower-cased; a null text counts as empty.

The filter has a fixed greatest size. A corpus with more digests than one
filter can hold apart is handled in slices of the digest space, one filter
each, so the share of rows that shuffle stays small. A worker asks all of them:
it needs 128 MB for every 33 million documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpflow.llm import bloom
from corpflow.llm.staging import staged
from corpflow.llm.words import forget

LARGEST = 1_000


def _digests(texts: pa.Array) -> list[bytes]:
    return [hashlib.sha256((text or b"").lower()).digest() for text in texts.cast(pa.large_binary()).to_pylist()]


def _keys(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), dtype=">i8")[::4].astype(np.int64)


def _hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget()
    for batch in batches:
        digests = _digests(batch.column("text"))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "digest": pa.array(digests, pa.binary()),
                                          "key": pa.array(_keys(digests))})


def text_digests(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per document: ``doc_id``, the ``digest`` of its text, a 64-bit ``key`` of it, and a ``row`` number.

    The table is written once, as both passes and the comparison read it; it
    takes some 50 bytes a document.
    """
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    hashed = slim.mapInArrow(_hash_rows, "doc_id long, digest binary, key long")
    return staged(hashed.withColumn("row", F.monotonically_increasing_id()))


def _maybe_repeated(keys: DataFrame, most_cells: int) -> list:
    """One broadcast filter for each slice of the digest space."""
    rows = keys.count()
    slices = -(-rows * bloom.CELLS_PER_KEY // most_cells) or 1
    return [bloom.bloom_filter(keys.where(F.pmod("key", F.lit(slices)) == k).select("key"),
                               bloom.cells_for(-(-rows // slices), most_cells)) for k in range(slices)]


def _ask(filters: list, keys: np.ndarray) -> np.ndarray:
    found = np.zeros(len(keys), bool)
    for k, planes in enumerate(filters):
        own = keys % len(filters) == k
        found[own] = bloom.repeated(planes.value, keys[own])
    return found


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Joins each row to its group's one row. The largest groups, of which there are at most ``LARGEST``, are broadcast,
    so the rows of a text that much of the corpus shares stay where they are."""
    groups = staged(groups)
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    large = F.col("group_size") > total / LARGEST
    found = rows.join(F.broadcast(groups.where(large)), "digest", "left")
    others = found.where("group_size IS NULL").select(*rows.columns).join(groups.where(~large), "digest")
    return found.where("group_size IS NOT NULL").unionByName(others)


def mark_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                most_cells: int = bloom.MOST_CELLS) -> DataFrame:
    """For every document which one of its equals stays.

    Returns ``doc_id``, ``keep_id`` (the largest ``doc_id`` among equal texts),
    ``group_size``, ``kept`` and ``text_sha256``. Exactly one row of a group is
    kept: of rows that repeat with the same ``doc_id``, one. A null ``doc_id``
    counts as smaller than any other. No rows give no rows.
    """
    digests = text_digests(docs, text, doc_id)
    filters = _maybe_repeated(digests, most_cells)

    @F.pandas_udf("boolean")
    def maybe(keys: pd.Series) -> pd.Series:
        return pd.Series(_ask(filters, keys.to_numpy(np.int64)))

    asked = digests.withColumn("maybe", maybe("key"))
    alone = asked.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
    rows = asked.where("maybe").drop("maybe", "key")
    groups = rows.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("stays"),
                                        F.count(F.lit(1)).alias("group_size"))
    compared = _with_groups(rows, groups).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("stays.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
    return alone.unionByName(compared)


def drop_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                most_cells: int = bloom.MOST_CELLS) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the largest ``doc_id`` stays. Rows whose text
    is unique are never shuffled; of the others each task first keeps the best
    of its own rows, so a text that a third of all rows share costs one row a
    task.
    """
    filters = _maybe_repeated(text_digests(docs, text, doc_id), most_cells)

    @F.pandas_udf("digest binary, maybe boolean")
    def ask(texts: pd.Series) -> pd.DataFrame:
        digests = _digests(pa.Array.from_pandas(texts, type=pa.large_string()))
        return pd.DataFrame({"digest": digests, "maybe": _ask(filters, _keys(digests))})

    asked = docs.select(F.struct("*").alias("doc"), ask(F.col(text).cast("string")).alias("asked"))
    best = F.max_by("doc", F.struct(F.col(f"doc.{doc_id}")))
    alone = asked.where("not asked.maybe").select("doc")
    compared = asked.where("asked.maybe").groupBy("asked.digest").agg(best.alias("doc")).select("doc")
    return reduce(DataFrame.unionByName, [alone, compared]).select("doc.*")


def exact_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies among all ``documents`` of ``data_dir``: see ``mark_copies``."""
    return mark_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
