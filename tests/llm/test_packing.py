"""Packed pieces compared with the tokenizer library's own ids, on odd texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpflow.llm.packing import pack
from samples import odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, offset int"


@pytest.mark.parametrize("length", [16, 4096])
def test_pieces_rebuild_every_document(spark, length):
    texts = [*odd_texts(300), "tail of a long text " * 9000]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(5)
    rows = pack(docs, FILE, end_id=2, length=length).collect()
    library = Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        own = sorted(pieces[k])
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for _, ids, _ in own for i in ids] == want
        assert [s for s, *_ in own] == np.cumsum([0, *(len(ids) for _, ids, _ in own[:-1])]).tolist()
        assert {n for *_, n in own} == {len(want)}
    assert sorted(sequences) == list(range(len(sequences)))
    for k, parts in sequences.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at == length or k == len(sequences) - 1 and at < length


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b", "", 0), (1, "a b", "", 0), (None, "c", "", 0)], SCHEMA)
    assert Counter(r.doc_id for r in pack(docs, FILE, end_id=2).collect()) == {1: 2, None: 1}


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], SCHEMA), FILE, end_id=2).count() == 0
