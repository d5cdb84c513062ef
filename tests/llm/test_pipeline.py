"""The whole pipeline over small documents made up for the test."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from test_models import invented

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    clean = {k: invented(rng, "north", 60) for k in range(300)}
    toxic = {1000 + k: f"{invented(rng, 'north', 20)} grobnak {invented(rng, 'north', 9)} grobnak" for k in range(100)}
    copies = {2000 + k: clean[k].upper() for k in range(20)}
    near = {3000 + k: clean[k] + " ka" for k in range(20, 40)}
    odd = {4000: None, 4001: "", 4002: "12 34 --"}
    rows = [(k, t, "north" if t else None, "s", len(t or ""), "x") for k, t in (clean | toxic | copies | near | odd).items()]
    folder = str(tmp_path)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k in [*clean, *toxic]], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        out.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(left["toxicity"] & set(toxic)) <= 3 and len(set(clean) - left["toxicity"]) <= 6
    assert left["toxicity"] - left["language"] == set(odd)
    dropped = left["language"] - left["exact copies"]
    assert dropped <= set(range(20)) and len(dropped) >= 18
    assert left["exact copies"] - left["near copies"] <= set(near) and len(left["exact copies"] - left["near copies"]) >= 18
    pieces = corpus_pipeline.packed(spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == left["near copies"] and sum(p.length for p in pieces) == sum(len(p.ids) // 4 for p in pieces)
    assert all(np.frombuffer(p.ids, "<u4").max() < 49408 for p in pieces)
