"""Near copies of texts by MinHash with tensored bands, confirmed on full shingle sets.

Texts are compared by their sets of word shingles. Equal sets count as one.
Each set gets two small collections of hashes, and every pair of one hash from
either is the key of a table: a few dozen minhashes thus serve as many tables
as hundreds would, one by one. Sets that meet in a table are candidates.

Candidates aren't paired up. All sets that meet the same least set in some
table form a group, and one task compares the group's full sets: first with
the most typical one, then only those that aren't near it with all others. It
reports who belongs together, one link a set at most. Groups beyond a fixed
size are split into blocks, and every two blocks meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpflow.llm import bloom
from corpflow.llm.components import components
from corpflow.llm.staging import staged
from corpflow.llm.words import forget, mix, per_text, column_batches, small_batches, split_words

ROWS = 2
MISSED = 5e-4
BLOCK = 2_000_000
BATCH_BYTES = 1 << 20

_U64 = np.uint64


def bands_for(threshold: float) -> int:
    """Hashes in either collection, so that texts just similar enough are missed with a chance below ``MISSED``."""
    return ceil(log(MISSED / 2) / log(1 - threshold ** ROWS))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, and where each text's begin and the last end.

    A shingle is ``size`` words in a row, A-Z as a-z; a text with fewer words
    is one shingle, and one without words has none.
    """
    words = split_words(texts)
    count, hashes = words.counts, words.hashes()
    owner = np.repeat(np.arange(len(texts)), count)
    place = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], count)
    out = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        there = place + k < count[owner]
        shifted = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), np.uint64)])
        out = np.where(there, mix(out * _U64(0x9E3779B97F4A7C15) + shifted + _U64(k + 1)), out)
    whole = (place + size <= count[owner]) | (place == 0)
    out, owner = out[whole], owner[whole]
    codes, _ = pd.factorize(out ^ mix(owner.astype(np.uint64) + _U64(1)))
    first = np.ones(len(codes), bool)
    if len(codes):
        first[1:] = codes[1:] > np.maximum.accumulate(codes)[:-1]
    return out[first], np.searchsorted(owner[first], np.arange(len(texts) + 1))


def _nodes(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number for each set, the same for equal sets."""
    return mix(per_text(mix(values), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _sketch(size: int, bands: int) -> callable:
    factors = np.random.default_rng(11).integers(1, 1 << 63, (2 * bands, ROWS, 2), dtype=np.uint64) | _U64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            values, bounds = shingle_sets(batch.column("text"), size)
            keys = np.zeros((batch.num_rows, 2 * bands), np.uint64)
            for band, rows in enumerate(factors):
                for times, plus in rows:
                    keys[:, band] = mix(keys[:, band] + per_text(values * times + plus, bounds, np.minimum))
            sides = [pa.FixedSizeListArray.from_arrays(pa.array(part.ravel().view(np.int64)), bands).cast(pa.list_(pa.int64()))
                     for part in (np.ascontiguousarray(keys[:, :bands]), np.ascontiguousarray(keys[:, bands:]))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(np.diff(bounds)),
                                              "node": pa.array(_nodes(values, bounds)), "one": sides[0], "two": sides[1]})
    return sketch


def _full_sets(size: int, wanted) -> callable:
    """The full sets of candidates, each once a task."""
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given: set[int] = set()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            values, bounds = shingle_sets(batch.column("text"), size)
            nodes = _nodes(values, bounds)
            asked = np.flatnonzero(bloom.seen(wanted.value, nodes) & (np.diff(bounds) > 0))
            asked = [k for k in asked[np.unique(nodes[asked], return_index=True)[1]] if int(nodes[k]) not in given]
            given.update(nodes[asked].tolist())
            yield pa.RecordBatch.from_pydict({"node": pa.array(nodes[asked], pa.int64()), "shingles": pa.array(
                [values[bounds[k]:bounds[k + 1]].tobytes() for k in asked], pa.binary())})
    return full


def linked(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """For each set the number of the first one in its component, where sets at least ``threshold`` similar are linked."""
    sizes = np.array([len(s) for s in sets])
    owner, (codes, forms) = np.repeat(np.arange(len(sets)), sizes), pd.factorize(np.concatenate(sets))
    holders = owner[np.argsort(codes, kind="stable")]
    times = np.bincount(codes, minlength=len(forms))
    begins, ends, label = np.cumsum(times) - times, np.cumsum(sizes), np.arange(len(sets))
    per_mille = round(threshold * 1000)
    typical = int((np.add.reduceat(times[codes], ends - sizes) / sizes).argmax())
    near = np.zeros(len(sets), bool)
    for k in [typical, *range(len(sets))]:
        if near[k]:
            continue
        own = codes[ends[k] - sizes[k]:ends[k]]
        at = np.arange(times[own].sum()) + np.repeat(begins[own] - np.cumsum(times[own]) + times[own], times[own])
        common = np.bincount(holders[at], minlength=len(sets))
        found = 1000 * common >= per_mille * (sizes + sizes[k] - common)
        label[np.isin(label, label[found])] = label[found].min()
        if k == typical:
            near = found
    return label


def _link(threshold: float) -> callable:
    def link(rows: pa.Table) -> pa.Table:
        """Links within each group of a bundle: every set to the first one of its component."""
        groups, a, b = rows["group"].to_numpy(), [], []
        nodes, raw = rows["node"].to_numpy(), rows["shingles"]
        order = np.argsort(groups, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
            if len(own) > 1:
                first = nodes[own][linked([np.frombuffer(raw[int(k)].as_py(), np.uint64) for k in own], threshold)]
                a += nodes[own][first != nodes[own]].tolist()
                b += first[first != nodes[own]].tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return link


def _links(docs: DataFrame, sketches: DataFrame, size: int, threshold: float, block: int) -> DataFrame:
    """Links that join all sets which meet in a table and are similar enough."""
    nodes = staged(sketches.where("n_shingles > 0").select("node", "n_shingles", "one", "two").dropDuplicates(["node"]))
    pairs = nodes.select("node", F.posexplode("one").alias("i", "x"), "two").select(
        "node", "i", "x", F.posexplode("two").alias("j", "y"))
    keys = pairs.select("node", F.xxhash64("i", "x", "j", "y").alias("key"))
    ends = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"))
    shared = staged(ends.where("hub <> last").drop("last"))
    members = keys.join(shared, "key").select("hub", "node").distinct().join(nodes.select("node", "n_shingles"), "node")
    members = staged(members)
    sizes = staged(members.groupBy("hub").agg(F.ceil(F.sum("n_shingles") / block).cast("int").alias("blocks")))
    total = members.agg(F.sum("n_shingles").alias("n"), F.count(F.lit(1)).alias("rows")).first()
    wanted = bloom.bloom_filter(members.select("node").distinct(), bloom.cells_for(total["rows"]))
    sets = docs.mapInArrow(_full_sets(size, wanted), "node long, shingles binary").dropDuplicates(["node"])
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = members.join(sizes, "hub").select("hub", "node", "blocks", own.alias("own"), other.alias("other"))
    met = met.select("node", "blocks", F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("group"))
    bundles = max(1, int(total["n"] or 0) // block)
    # Small groups share a bundle; two blocks of a large one are a bundle of their own, however many blocks there are.
    bundle = F.when(F.col("blocks") > 1, F.col("group")).otherwise(F.pmod("group", F.lit(bundles)))
    rows = met.join(sets, "node").select("node", "group", "shingles", bundle.alias("bundle"))
    return rows.groupBy("bundle").applyInArrow(_link(threshold), "a long, b long")


def near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8, block: int = BLOCK) -> DataFrame:
    """Groups of texts that are linked by a similarity of at least ``threshold``, over any number of steps.

    Returns for each row of ``docs`` (``doc_id``, ``text``): ``doc_id``,
    ``n_shingles`` of its set, ``component_id`` (the smallest ``doc_id`` of its
    group), ``kept`` (whether that is its own) and ``node``, a number that
    equal sets share. Similarity is that of the sets (shared shingles over
    all). A text without words is alone. A null ``doc_id`` is kept only in a
    group without any other.
    """
    slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = staged(slim.mapInArrow(_sketch(size, bands_for(threshold)),
                                      "doc_id long, n_shingles long, node long, one array<long>, two array<long>"))
    roots = components(_links(slim, sketches, size, threshold, block))
    rows = sketches.select("doc_id", "n_shingles", "node")
    least = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    rooted = staged(least.join(roots, "node", "left").select("node", "doc_id", F.coalesce("root", "node").alias("root")))
    firsts = staged(rooted.groupBy("root").agg(F.min("doc_id").alias("component_id")))
    named = staged(rooted.join(firsts, "root").select("node", "component_id"))
    grouped = rows.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id", "node")
    alone = rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "node")
    return grouped.unionByName(alone).select("doc_id", "n_shingles", "component_id",
                                             F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "node")


def drop_near_copies(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without near copies, with all their columns: of each group the one with the smallest ``doc_id`` stays.

    Texts without words all stay. Of rows that repeat with the same ``doc_id`` and words, one stays.
    """
    found = near_copies(docs, size, threshold).where("kept")
    stays = staged(found.groupBy("doc_id", "node").agg(F.max("n_shingles").alias("n"), F.count(F.lit(1)).alias("times")))

    @F.pandas_udf("long")
    def node(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([_nodes(*shingle_sets(b.column("text"), size)) for b in column_batches(texts, BATCH_BYTES)]))

    rows = docs.select(F.struct("*").alias("doc"), node(F.col("text").cast("string")).alias("own"))
    kept = rows.join(stays, F.col("doc.doc_id").cast("long").eqNullSafe(stays["doc_id"]) & (F.col("own") == stays["node"]))
    single = (F.col("times") == 1) | (F.col("n") == 0)
    again = kept.where(~single).groupBy("doc.doc_id", "own").agg(F.first("doc").alias("doc"))
    return kept.where(single).select("doc").unionByName(again.select("doc")).select("doc.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents``: three-word shingles, similarity of 0.85 or more."""
    found = near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, threshold=0.85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")
