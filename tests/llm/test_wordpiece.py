"""Counts compared with the library's word-piece model and with a plain longest match."""

from __future__ import annotations

import os
import random

import numpy as np
from tokenizers import Tokenizer, models

from corpflow.llm.wordpiece import compile_pieces, count_tokens, pieces_of
from samples import odd_texts


def test_matches_library_on_random_vocabularies():
    rng = random.Random(6)
    for _ in range(60):
        first = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 14))}
        later = {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 14))}
        vocabulary = {w: k for k, w in enumerate([*sorted(first), *("##" + w for w in sorted(later)), "[UNK]"])}
        library = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10_000))
        words = ["".join(rng.choices("abcd" if k % 9 == 0 else "abc", k=rng.randint(1, 14))) for k in range(300)]
        words += ["".join(rng.choices("abc", k=size)) for size in (100, 101, 3000)] + ["a" * 101]
        ends = np.cumsum([len(w) for w in words])
        counter = compile_pieces([w.encode() for w in first], [w.encode() for w in later])
        got = counter.counts(np.frombuffer("".join(words).encode(), np.uint8), ends - [len(w) for w in words], ends)
        assert got.tolist() == [len(library.encode(w).ids) for w in words]


def test_whole_texts_match_longest_match(spark):
    first, later = pieces_of(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    heads, tails = set(first), set(later)

    def pieces(word):
        at, n, known = 0, 0, heads
        while at < len(word):
            size = next((k for k in range(min(len(word) - at, 130), 0, -1) if word[at:at + k] in known), 0)
            if not size:
                return 1
            at, n, known = at + size, n + 1, tails
        return n

    unspaced = ["这是一个没有空格的句子，" * 20, "https://example.org/" + "path/to-page?x=1&" * 30, "QUJDREVGR0hJSktMTU5PUA" * 5000]
    assert all(pieces(text.encode()) > 50 for text in unspaced)
    texts = [*odd_texts(200), "long text " * 50_000, *unspaced, *("长" * k + "x" * k for k in range(30, 130))]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    for r in count_tokens(docs, compile_pieces(first, later)).collect():
        words = (texts[r.doc_id] or "").encode().split()
        assert (r.n_words, r.n_tokens) == (len(words), sum(map(pieces, words)))
    assert count_tokens(docs.limit(0), compile_pieces(first, later)).count() == 0
