"""Packing documents into training sequences: concatenate all token ids and cut.

All documents form one long run of tokens, which is cut into windows of equal
length, so only the last sequence needs padding. Two passes find each
document's place in the run. The first tokenizes every document once and notes
how many tokens its task had written before it; the totals of the tasks, one
number each, are summed up in order. The second adds the two and cuts each
document where a window ends.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm.staging import staged
from corpflow.llm.tokens import WordIds
from corpflow.llm.words import Words, forget, joined, kept, small_batches, split_words

WORDS_KEPT = 400_000
BATCH_BYTES = 1 << 20
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _without_stops(words: Words) -> Words:
    """Parts a full stop or comma from the letter before it, so that a word is one form with and without."""
    last, before = words.data[words.ends - 1], words.data[np.maximum(words.ends - 2, words.starts)]
    parted = np.flatnonzero(((last == ord(".")) | (last == ord(","))) & (before >= ord("a")) & (before <= ord("z")))
    stops = words.ends[parted] - 1
    return Words(words.data, words.offsets, np.insert(words.starts, parted + 1, stops), np.insert(words.ends, parted, stops))


def text_ids(texts: pa.Array, known: WordIds) -> list[np.ndarray]:
    """The ids of each text, from those of its words; null and empty texts have none.

    Right for tokenizers that drop white space and never join what it parts.
    """
    words = split_words(texts)
    if not len(words.starts):
        return [np.empty(0, np.uint32)] * len(texts)
    if known.lower:
        words = replace(words, data=_LOWER[words.data])
        words = _without_stops(words) if known.plain else words
    codes, first = words.distinct()
    ids, ends = joined(known(words.take(first)), codes)
    return np.split(ids, ends[words.bounds[1:-1]])


def _tokenize(settings: Broadcast, end_id: int) -> callable:
    key = uuid.uuid4().hex

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, before = kept(f"packing {key}", lambda: WordIds(settings.value, WORDS_KEPT)), 0
        task = TaskContext.get().partitionId()
        kind = np.uint16 if max(known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else np.uint32
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids = [np.append(x, end_id).astype(kind) for x in text_ids(batch.column("text"), known)]
            sizes = np.array([len(x) for x in ids])
            begins = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_pydict({
                "task": pa.array(np.full(len(ids), task, np.int32)), "before": pa.array(begins),
                "doc_id": batch.column("doc_id"), "doc_tokens": pa.array(sizes),
                "width": pa.array(np.full(len(ids), kind().itemsize, np.int32)),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary())})
    return tokenize


def _cut(places: Broadcast, length: int) -> callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in small_batches(batches, "ids"):
            out = {name: [] for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")}
            for task, before, doc_id, size, width, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, first = np.frombuffer(raw, f"<u{width}").astype("<u4"), places.value[task] + before
                edges = [0, *range(length - first % length, size, length), size]
                for start, stop in zip(edges, edges[1:], strict=False):
                    row = (doc_id, start, stop - start, size, *divmod(first + start, length), ids[start:stop].tobytes())
                    for values, value in zip(out.values(), row, strict=True):
                        values.append(value)
            yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.binary() if name == "ids" else pa.int64())
                                              for name, values in out.items()})
    return cut


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = 4096, text: str = "text",
         doc_id: str = "doc_id") -> DataFrame:
    """Cuts the tokens of all documents into sequences of ``length`` tokens.

    One row for each piece of a document: ``doc_id``, ``start`` (the document's
    tokens before it), ``length``, ``doc_tokens`` (all of the document's,
    ``end_id`` after its text included), ``sequence_id``, ``offset`` (place in
    that sequence) and ``ids`` (little-endian unsigned 32-bit integers).
    Sequences have no gaps and only the last is short. A null or empty text is
    one ``end_id``. Rows with the same ``doc_id`` are packed each on their own.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = context.broadcast(file.read())
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    tokens = staged(slim.mapInArrow(_tokenize(settings, end_id), "task int, before long, doc_id long, doc_tokens long, "
                                                                 "width int, ids binary"))
    places, total = {}, 0
    for row in tokens.groupBy("task").agg(F.sum("doc_tokens").alias("n")).orderBy("task").toLocalIterator():
        places[row["task"]] = total
        total += row["n"]
    return tokens.mapInArrow(_cut(context.broadcast(places), length), _PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4,096 tokens; a checksum stands for the ids of each piece."""
    pieces = pack(spark.read.parquet(f"{data_dir}/documents.parquet"),
                  os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
