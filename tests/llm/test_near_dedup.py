"""Near copies compared with all pairs and a plain union of groups, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from corpflow.llm import near_dedup
from corpflow.llm.components import components
from corpflow.llm.near_dedup import drop_near_copies, near_copies

SCHEMA = "doc_id long, text string, node string, kept int"


def texts():
    rng = random.Random(8)
    words = [f"w{k}" for k in range(400)]
    out = [None, "", "  ", "One", "one ", "a b", "A  B", "b a", "a b c", "Ä b c", "ä b c"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 120))
        out += [" ".join(base), "\n".join(base).upper()]
        for _ in range(rng.randint(0, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            out.append(" ".join(copy))
    return out + ["very long text " + " ".join(words) * 90, " ".join(words) * 90]


def expected(rows, size, threshold):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 1000 * len(a & sets[j]) >= round(1000 * threshold) * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None) for g in set(group)}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True)]


@pytest.mark.parametrize(("size", "threshold", "block"), [(3, 0.85, 2_000_000), (5, 0.8, 600)])
def test_matches_all_pairs(spark, size, threshold, block):
    rows = [(k, t, "x", 1) for k, t in enumerate(texts())]
    rows += [(50, rows[50][1], "again", 2), (None, rows[60][1], None, None), (None, "no other has these words", "", 0)]
    got = near_copies(spark.createDataFrame(rows, SCHEMA).repartition(4), size, threshold, block).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter(expected(rows, size, threshold))
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_tasks_hold_a_few_blocks_of_a_large_group(spark, monkeypatch):
    def measure(threshold):
        return lambda rows: pa.table({"a": [sum(len(s.as_py()) // 8 for s in rows["shingles"])], "b": [len(rows)]})

    rng = random.Random(5)
    base = [f"w{k}" for k in range(100)]
    copies = [" ".join([*base[:k % 100], f"other{k}", *base[k % 100 + 1:]]) for k in range(400)]
    rng.shuffle(copies)
    monkeypatch.setattr(near_dedup, "_link", measure)
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    sketches = docs.mapInArrow(near_dedup._sketch(3, near_dedup.bands_for(0.85)),
                               "doc_id long, n_shingles long, node long, one array<long>, two array<long>")
    held = [r.a for r in near_dedup._links(docs, sketches, 3, 0.85, 2000).collect()]
    assert sum(held) > 400 * 98 and max(held) <= 4 * 2000


def test_one_whole_row_of_each_group_stays(spark):
    rows = [(k, t, f"n{k}", k) for k, t in enumerate(texts())]
    docs = spark.createDataFrame([*rows, rows[20], rows[20]], SCHEMA)
    left = drop_near_copies(docs)
    assert left.schema == docs.schema
    want = sorted(doc_id for doc_id, n, first in expected(rows, 5, 0.8) if doc_id == first)
    got = left.collect()
    assert sorted(r.doc_id for r in got) == want and all(tuple(r) in set(rows) for r in got)


def test_empty_table_and_long_chains(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_copies(docs).count() == 0 and drop_near_copies(docs).count() == 0
    chain = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {(r.node, r.root) for r in components(chain).collect()} == {*((k, 0) for k in range(1, 61)), (101, 100)}
