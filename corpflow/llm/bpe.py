"""Byte-level BPE encoding and decoding of whole texts.

The most frequent words of the corpus are encoded once and compiled into a
transducer (see ``lexicon``) that every task maps into memory. A task looks up
the distinct words of a batch in it and merges only the unseen ones, by the
vocabulary's own merges, so the ids are those of the tokenizer library.

A word here is what the split pattern of such vocabularies can't join with its
neighbours: a run of other characters than ASCII white space with the one
space before it, or the rest of a run of white space. In texts with other
white space or with special tokens these borders can differ, so such a text is
merged as a whole.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpflow.llm.lexicon import Lexicon, compile_lexicon
from corpflow.llm.staging import shared_file
from corpflow.llm.tokens import SHIFTED, WordIds
from corpflow.llm.words import IN_WORD, Words, joined, small_batches, text_bytes

LEXICON_WORDS = 100_000
TASK_WORDS = 50_000
LONGEST_WORD = 64
WORDS_KEPT = 300_000
BATCH_BYTES = 2 << 20
OTHER_SPACES = "[\u0085   -     　]"
SPACE = 0x20


def split_units(texts: pa.Array, specials: tuple[str, ...] = ()) -> Words:
    """Cuts texts into words with their space, and white space; together they are the whole text."""
    texts = pc.fill_null(texts, "")
    data, offsets = text_bytes(texts)
    if not len(data):
        return Words(data, offsets, np.empty(0, np.int64), np.empty(0, np.int64))
    inside = IN_WORD[data]
    first = np.zeros(len(data), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    turns = first.copy()
    turns[1:] |= inside[1:] != inside[:-1]
    begins = turns.copy()
    after = np.flatnonzero(turns & inside & ~first)
    begins[after - 1] = True
    begins[after[data[after - 1] == SPACE]] = False
    whole = pc.match_substring_regex(texts, OTHER_SPACES)
    for special in specials:
        whole = pc.or_(whole, pc.match_substring(texts, special))
    for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
        begins[offsets[k] + 1:offsets[k + 1]] = False
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.append(starts[1:], len(data)))


def _specials(tokenizer: Tokenizer) -> tuple[str, ...]:
    return tuple(token.content for token in tokenizer.get_added_tokens_decoder().values())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in small_batches(batches, "text"):
        words = split_units(batch.column("text"))
        if len(words.starts):
            codes, first = words.distinct()
            short = words.ends[first] - words.starts[first] <= LONGEST_WORD
            counts.update(dict(zip(words.take(first[short]), np.bincount(codes)[short].tolist(), strict=True)))
        if len(counts) > 8 * TASK_WORDS:
            counts = Counter(dict(counts.most_common(4 * TASK_WORDS)))
    top = counts.most_common(TASK_WORDS)
    yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.binary()),
                                      "uses": pa.array([n for _, n in top], pa.int64())})


def frequent_words(texts: DataFrame, words: int = LEXICON_WORDS) -> list[bytes]:
    """The most frequent words of all texts; the choice decides only about speed, so each task reports its own top."""
    counted = texts.mapInArrow(_count, "word binary, uses long").groupBy("word").agg(F.sum("uses").alias("uses"))
    return [bytes(row["word"]) for row in counted.orderBy(F.desc("uses"), "word").limit(words).collect()]


@lru_cache(maxsize=2)
def _coder(settings: str, lexicon: str) -> tuple[WordIds, Lexicon]:
    """One for each Python worker, so that its tasks share the unseen words they have met."""
    return WordIds(settings, WORDS_KEPT), Lexicon(SparkFiles.get(lexicon))


def _encode(settings: Broadcast, lexicon: str) -> callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merge, known = _coder(settings.value, lexicon)
        specials = _specials(merge.tokenizer)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            words = split_units(batch.column("text"), specials)
            ids, bounds = np.empty(0, np.uint32), np.zeros(batch.num_rows + 1, np.int64)
            if len(words.starts):
                codes, first = words.distinct()
                places = known.places(words.data, words.starts[first], words.ends[first])
                parts = np.empty(len(first), object)
                seen = places >= 0
                for which, found in ((seen, known.outputs(places[seen])), (~seen, merge(words.take(first[~seen])))):
                    for k, part in zip(np.flatnonzero(which), found, strict=True):
                        parts[k] = part
                ids, ends = joined(parts, codes)
                bounds = ends[words.bounds]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))})
    return encode


def encode(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id",
           lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id`` and token ``ids`` of every whole text; a null or empty text has no ids."""
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = file.read()
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    words = frequent_words(slim.select("text"), lexicon_words)
    ids = [np.frombuffer(x, np.uint32).tolist() for x in WordIds(settings, len(words))(words)]
    lexicon = shared_file(spark, compile_lexicon(dict(zip(words, ids, strict=True))))
    return slim.mapInArrow(_encode(spark.sparkContext.broadcast(settings), lexicon), "doc_id long, ids array<int>")


@lru_cache(maxsize=2)
def _spellings(settings: str) -> list[bytes]:
    """The bytes of every token. Byte-level vocabularies write each byte as one printable character."""
    byte_of = {chr(SHIFTED.get(byte, byte)): byte for byte in range(256)}
    tokenizer = Tokenizer.from_str(settings)
    return [bytes(byte_of[c] for c in tokenizer.id_to_token(k)) for k in range(tokenizer.get_vocab_size())]


def _decode(settings: Broadcast) -> callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spellings = _spellings(settings.value)
        for batch in small_batches(batches, "ids", BATCH_BYTES):
            ids = batch.column("ids")
            bounds = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
            data, ends = joined(spellings, ids.flatten().to_numpy(zero_copy_only=False).astype(np.int64), np.uint8)
            raw, cuts = data.tobytes(), ends[bounds].tolist()
            texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts, cuts[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])
    return decode


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds the ``text`` of each row's ``ids``; bytes that aren't UTF-8 become U+FFFD, null ids an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        settings = encoded.sparkSession.sparkContext.broadcast(file.read())
    slim = encoded.select("doc_id", "ids")
    return slim.mapInArrow(_decode(settings), "doc_id long, ids array<int>, text string")


def coded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encodes and decodes all ``documents``; digests stand for the ids and the decoded text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = decode(encode(spark.read.parquet(f"{data_dir}/documents.parquet"), file), file)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
