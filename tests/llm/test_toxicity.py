"""Toxicity against held-out labels and the places of planted sentences."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tasador.llm import toxicity


def _bags(seed, count):
    """Made-up documents: toxic ones hold one or two sentences with an inflected swear word of an invented language."""
    r = random.Random(seed)
    for i in range(count):
        sentences = [" ".join("".join(r.choices("abcdeé", k=r.randrange(2, 9))) for _ in range(r.randrange(4, 12))) for _ in range(r.randrange(1, 20))]
        toxic = int(r.random() < 0.3)
        bad = r.sample(range(len(sentences)), min(len(sentences), r.randrange(1, 3))) if toxic else []
        for b in bad:
            sentences[b] += " Zork" + r.choice(["", "é", "ing", "s", "ified"])
        yield i + 1000 * seed, ". ".join(sentences) + ".", toxic, [sentences[b] for b in bad]


def test_toxic_sentences_are_found_from_document_labels(spark):
    given, unseen = list(_bags(1, 600)), list(_bags(2, 300))
    documents = spark.createDataFrame([b[:2] for b in given] + [(7, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(b[0], b[2]) for b in given] + [(1000, None), (None, 1), given[0][::2][:2]], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    table = spark.createDataFrame([(*b[:2], "old") for b in unseen] + [(1, None, "old"), (2, "", "old"), (3, " .. ", "old")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in toxicity.score(table, model).collect()}
    assert len(found) == 303 and [found[i].score for i in (1, 2, 3)] == [0.0] * 3
    assert np.mean([found[i].predicted == label for i, _, label, _ in unseen]) >= 0.97
    for i, text, _, bad in unseen:
        places = [text[s.start : s.end] for s in found[i].toxic_sentences]
        assert sorted(places) == sorted(bad) or found[i].predicted == 0


def test_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = toxicity.held_out(F.col("doc_id"))
    scored = toxicity.score(documents, toxicity.train(documents, labels.where(~held_out))).join(labels, "doc_id").where(held_out).toPandas()
    toxic, clean = (scored[scored["toxic"] == label]["score"].to_numpy() for label in (1, 0))
    assert (toxic[:, None] > clean).mean() >= 0.9  # a toxic document scores above a clean one


def test_without_labels_nothing_is_toxic(spark):
    documents = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    for labels in ([], [(1, 1)]):
        model = toxicity.train(documents, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert toxicity.score(documents, model).first().score == 0.0
    assert toxicity.score(documents.limit(0), model).count() == 0


def test_long_texts_and_growing_letters():
    model = toxicity.ToxicityModel(np.array(sorted(int.from_bytes(b"zork", "little") for _ in range(1)), dtype=np.uint64), np.array([20.0]), -9.0)
    text = "word " * 300_000 + "İİ zorky " + "ß " * 10  # one letter that becomes two in lower case
    scores, spans = model.judge([text, "zor k"])
    assert scores[0] > 0.99 and scores[1] < 0.01 and len(spans[0]) == 1 and not spans[1]
    assert "zorky" in text[spans[0][0]["start"] : spans[0][0]["end"]]
