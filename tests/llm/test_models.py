"""Language and toxicity models on texts made up for the tests; the insults are invented too."""

from __future__ import annotations

import random

import numpy as np

from corpflow.llm import language
from corpflow.llm.language import fit_languages, identify
from corpflow.llm.quality import fit_quality, score_quality
from corpflow.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"north": "ka to mi re su no".split(), "south": "blu dorf gen schi wer tz".split()}
DOCS = "doc_id long, text string, lang string, score string"


def invented(rng, lang, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_languages_on_unseen_texts(spark):
    rng = random.Random(2)
    train = [(k, invented(rng, lang), lang, "x") for k, lang in enumerate(["north", "south"] * 60)]
    train += [(900, "zzz", None, None), (901, None, "north", None), (None, "ka to", "north", None)]
    model = fit_languages(spark.createDataFrame(train, DOCS))
    texts = {k: (invented(rng, lang, rng.randint(2, 50)), lang) for k, lang in enumerate(["north", "south"] * 40)}
    odd = {100: None, 101: "", 102: " 12 ½ ² --", 103: "SCHIWER", 104: "schiwer, " * 50_000}
    rows = [(k, t, "?", "") for k, (t, _) in texts.items()] + [(k, t, None, None) for k, t in odd.items()]
    got = {r.doc_id: r for r in identify(spark.createDataFrame(rows, DOCS).repartition(3), model).collect()}
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[k].lang_pred == lang for k, (_, lang) in texts.items()) >= 78
    assert [got[k].lang_pred for k in odd] == ["und"] * 3 + ["south"] * 2 and got[100].score == 0


def test_rare_language_keeps_its_patterns(spark, monkeypatch):
    """The rare language has the letters of the other one in another order, so single letters can't tell them apart."""
    monkeypatch.setattr(language, "PATTERNS", 60)
    monkeypatch.setitem(SYLLABLES, "rare", [part[::-1] for part in SYLLABLES["north"]])
    rng = random.Random(7)
    langs = ["rare"] * 3 + ["north"] * 300
    model = fit_languages(spark.createDataFrame([(k, invented(rng, lang), lang, "") for k, lang in enumerate(langs)], DOCS))
    rows = [(k, invented(rng, "rare"), "", "") for k in range(40)]
    assert sum(r.lang_pred == "rare" for r in identify(spark.createDataFrame(rows, DOCS), model).collect()) >= 38
    assert len({f" {part}" for part in SYLLABLES["rare"]} & set(model.grams)) >= 2


def test_more_new_words_than_the_table_has_room_for(monkeypatch):
    monkeypatch.setattr(language, "WORDS_KEPT", 3)
    model = language.LanguageModel(["north"], {"ka": 0}, {"k": 0}, np.zeros((1, 1)))
    assert language._Votes(model)([b"k" * n for n in range(1, 12)]).shape == (11, 2)


def test_votes_do_not_copy_the_model(monkeypatch):
    """Beside the model, a worker holds only what new words add; those take the mean of their longest known n-grams."""
    monkeypatch.setattr(language, "WORDS_KEPT", 3)
    scores = np.arange(12.0).reshape(6, 2)
    votes = language._Votes(language.LanguageModel(["north", "south"], {"ka": 0, "mo": 1, "ti": 2}, {"k": 3, "x": 4, "ax": 5}, scores))
    assert votes([b"mo", b"ka-ti", b"kx", b"ax"]).tolist() == [[2, 3, 1], [4, 6, 2], [7, 8, 1], [10, 11, 1]]
    assert not {"ka", "mo", "ti"} & set(votes.words) and len(votes.table) == 3


def test_languages_with_awkward_labels(spark):
    """Labels that differ in case only, or that are names of columns or signs of SQL."""
    labels = {"en": "north", "EN": "south", "whole": "north", "a`b": "south", "": "north"}
    rng = random.Random(3)
    docs = spark.createDataFrame([(k, invented(rng, labels[lang]), lang, "") for k, lang in enumerate([*labels] * 20)], DOCS)
    found = identify(docs, fit_languages(docs)).collect()
    assert {r.lang_pred for r in found} <= set(labels)
    assert all(labels[r.lang_pred] == labels[[*labels][r.doc_id % 5]] for r in found)


def test_languages_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None, "")], DOCS)
    assert [r.lang_pred for r in identify(docs, fit_languages(docs.limit(0))).collect()] == ["und"]


def test_toxicity_on_unseen_and_disguised_insults(spark):
    rng = random.Random(4)
    insults = ["grobnak", "plimfart", "vexdrool"]

    def text(toxic, spell=str):
        words = invented(rng, "north", 40).split()
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), spell(rng.choice(insults)))
        return " ".join(words)

    train = [(k, text(k % 4 == 0), "", "") for k in range(1200)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(1200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = fit_toxicity(spark.createDataFrame(train, DOCS), labels)
    kinds = [str, lambda w: "-".join(w), lambda w: " ".join(w), lambda w: w[:4] + "x" + w[4:], lambda w: w + "ish", str.upper]
    rows = [(k, text(False), "", "") for k in range(60)]
    rows += [(1000 + k, text(True, kinds[k % len(kinds)]), "", "") for k in range(60)]
    rows += [(2000, None, None, None), (2001, "", "", ""), (2002, "12 -- ½", "", ""), (2003, "ka to " * 80_000, "", "")]
    got = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, DOCS).repartition(3), model).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert sum(got[k] < 0.5 for k in range(60)) >= 58
    assert sum(got[1000 + k] >= 0.5 for k in range(60)) >= 55
    assert got[2000] == got[2001] == 0 and got[2002] < 0.5 and got[2003] < 0.5
    assert score_toxicity(spark.createDataFrame([], DOCS), model).count() == 0


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "abc", "", "")], DOCS)
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in score_toxicity(docs, model).collect()] == [True]


def test_quality_from_good_and_unlabelled_texts(spark):
    rng = random.Random(9)

    def text(good):
        if good:
            return " ".join(invented(rng, "north", rng.randint(4, 15)).capitalize() + "." for _ in range(rng.randint(1, 9)))
        return rng.choice([lambda: "##$ %".join(invented(rng, "north").split()), lambda: (invented(rng, "north", 2) + " ") * 30])()

    kinds = {k: rng.random() < 0.7 for k in range(1500)}
    docs = spark.createDataFrame([(k, text(good), "", "") for k, good in kinds.items()], DOCS)
    trusted = spark.createDataFrame([(k,) for k, good in kinds.items() if good and k % 3 == 0] + [(None,)], "doc_id long")
    model = fit_quality(docs, trusted)
    assert abs(model.prior - 0.7) < 0.08
    new = {2000 + k: k % 2 == 0 for k in range(100)}
    rows = [(k, text(good), None, None) for k, good in new.items()] + [(1, None, "", ""), (1, "", "", ""), (1, "Ka to. " * 50_000, "", "")]
    got = score_quality(spark.createDataFrame(rows, DOCS).repartition(3), model).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert sum((r.score >= 0.7) == new[r.doc_id] for r in got if r.doc_id != 1) >= 95
    assert {r.score for r in score_quality(docs.limit(3), fit_quality(docs.limit(0), trusted)).collect()} == {0.5}
