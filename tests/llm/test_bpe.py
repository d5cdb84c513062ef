"""Ids and decoded texts compared with the tokenizer library, on odd texts; the transducer with a dictionary."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from corpflow.llm.bpe import decode, encode
from corpflow.llm.lexicon import Lexicon, compile_lexicon
from samples import odd_texts

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("lexicon_words", [1, 300])
def test_matches_library(spark, lexicon_words):
    texts = [*odd_texts(400), *odd_texts(30), "a b\n\nc   " * 30_000, "x" * 5000]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, ids string, n int")
    coded = encode(docs.repartition(4), FILE, lexicon_words=lexicon_words)
    library = Tokenizer.from_file(FILE)
    rows = decode(coded, FILE).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == want, repr(texts[r.doc_id])
        assert r.text == library.decode(want, skip_special_tokens=False)


def test_broken_characters_decode_like_the_library(spark):
    ids = [list(range(120, 260)), [50256, 0], [], None]
    got = decode(spark.createDataFrame(list(enumerate(ids)), "doc_id long, ids array<int>"), FILE).collect()
    library = Tokenizer.from_file(FILE)
    assert [r.text for r in sorted(got)] == [library.decode(x or [], skip_special_tokens=False) for x in ids]


def test_empty_table(spark):
    coded = encode(spark.createDataFrame([], "doc_id long, text string"), FILE)
    assert decode(coded, FILE).count() == 0


def test_transducer_matches_dictionary(tmp_path):
    rng = random.Random(5)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): rng.choices(range(99), k=rng.randint(0, 4)) for _ in range(900)}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    asked = [*words, *(bytes(rng.choices(b"abcd", k=rng.randint(1, 9))) for _ in range(900))]
    data = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum([len(w) for w in asked])
    places = lexicon.places(data, ends - [len(w) for w in asked], ends)
    found = lexicon.outputs(places[places >= 0])
    assert [w for w, p in zip(asked, places, strict=True) if p >= 0] == [w for w in asked if w in words]
    assert [np.frombuffer(x, np.uint32).tolist() for x in found] == [words[w] for w in asked if w in words]
    assert len(lexicon.final) < sum(map(len, words)) / 4
