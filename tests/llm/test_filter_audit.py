"""Filter interactions compared with running every order over the documents one by one."""

from __future__ import annotations

import re
from itertools import permutations

from corpflow.llm.filter_audit import failure_counts, interactions

WORDS = " ".join(f"w{k}" for k in range(120))
# Made-up texts around each limit.
TEXTS = [WORDS, WORDS, WORDS + " #", WORDS.upper(), "short", None, "", " \x0b\x1c ", "ÄÖ AB", "word " * 150, "Word word " * 60 + "|",
         " ".join(["x"] * 21 + [f"v{k}" for k in range(79)]), " ".join(["x"] * 20 + [f"v{k}" for k in range(80)]),
         "A" + "b" * 9, "A" + "b" * 8, "long word " * 40_000, WORDS]
DOCS = [(k, text, ("en", "de", None)[k % 3], "made up") for k, text in enumerate(TEXTS)]
DOCS += [(100 + k, "hot text", "en", "x") for k in range(50)] + [(100, "hot text", "en", "x"), (7, None, "", "x")]
LABELS = [(0, 1, 0), (1, 1, 0), (2, 0, 1), (4, 1, 1), (5, None, None), (103, 1, 0), (104, 0, 1), (104, 0, 1), (999, 1, 1)]


def failures(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    earlier = any((other or "") == text and i < doc_id for i, other, *_ in DOCS)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": earlier}


def one_by_one():
    good, toxic = {i for i, q, _ in LABELS if q}, {i for i, _, t in LABELS if t}
    parts = {}
    for doc_id, text, lang, _ in DOCS:
        parts.setdefault(lang or "", []).append((doc_id, failures(doc_id, text)))
    want, removals = {}, {}
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone, left = [d for d in left if d[1][name]], [d for d in left if not d[1][name]]
                failing = [fails for _, fails in docs if fails[name]]
                removals[part, name] = removals.get((part, name), 0) + len(gone)
                want[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), sum(sum(fails.values()) == 1 for fails in failing),
                    sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone))
    return {key: (*counts, removals[key[0], key[1][key[2] - 1]]) for key, counts in want.items()}


def test_matches_running_every_order(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string, lang string, part string").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = interactions(failure_counts(docs, labels)).collect()
    assert {tuple(row)[:3]: tuple(row)[3:] for row in got} == one_by_one() and len(got) == 3 * 120 * 5


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert interactions(failure_counts(docs, labels)).count() == 0
    one = spark.createDataFrame([(1, None, None)], docs.schema)
    assert interactions(failure_counts(one, labels)).where("kept + removed > 1").count() == 0
