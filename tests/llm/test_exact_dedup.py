"""Exact copies compared with a plain grouping in Python, on rows built here."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from corpflow.llm import bloom
from corpflow.llm.exact_dedup import drop_copies, mark_copies

SCHEMA = "doc_id long, text string, digest string, row int"


def rows():
    texts = ["Same Text", "same text", "sämé", "SÄMÉ", "sÄmÉ", None, "", " ", "one", "long " * 60_000, "LONG " * 60_000]
    out = [(k, text, f"d{k}", k % 3) for k, text in enumerate(texts)]
    out += [(100 + k, "hot", None, None) for k in range(400)] + [(200, "hot", "again", 1)] * 3
    return out + [(1000 + k, f"text {k}", "x", k) for k in range(500)] + [(None, "no id", "x", 1), (None, None, None, None)]


def normal(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("most_cells", [bloom.MOST_CELLS, 1 << 11])
def test_marks_match_grouping(spark, most_cells):
    data = rows()
    got = mark_copies(spark.createDataFrame(data, SCHEMA), most_cells=most_cells).collect()
    groups = defaultdict(list)
    for doc_id, text, *_ in data:
        groups[hashlib.sha256(normal(text)).hexdigest()].append(doc_id)
    assert Counter((r.doc_id, r.text_sha256) for r in got) == Counter((i, h) for h, ids in groups.items() for i in ids)
    kept = Counter()
    for r in got:
        ids = groups[r.text_sha256]
        known = [i for i in ids if i is not None]
        assert r.keep_id == (max(known) if known else None) and r.group_size == len(ids)
        assert not r.kept or r.doc_id == r.keep_id
        kept[r.text_sha256] += r.kept
    assert set(kept.values()) == {1}


def test_drop_keeps_one_whole_row_of_each(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    left = drop_copies(docs)
    assert left.schema == docs.schema
    got = left.collect()
    assert len(got) == len({normal(r[1]) for r in rows()}) == len({normal(r.text) for r in got})
    assert all(tuple(r) in set(rows()) for r in got)
    assert next(r for r in got if r.text == "hot").doc_id == 499


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_copies(docs).count() == 0 and drop_copies(docs).count() == 0


def test_filter_never_misses(spark):
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 3000)
    frame = spark.createDataFrame([(int(k),) for k in [*keys, *keys[:700]]], "key long").repartition(7)
    planes = bloom.bloom_filter(frame, bloom.cells_for(3700)).value
    assert bloom.seen(planes, keys).all() and bloom.repeated(planes, keys[:700]).all()
    assert bloom.repeated(planes, keys[700:]).mean() < 0.05
    assert bloom.seen(planes, np.arange(5000)).mean() < 0.05
