"""Toxicity on held-out documents, its sentences, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.llm import toxicity
from eventlens.llm.toxicity import score_documents, train

# Made-up insults stand for toxic language.
INSULTS = ["blorg", "snarf", "grubnik"]


def made_up_documents(n, seed):
    rng = random.Random(seed)
    words = ["river", "stone", "paper", "music", "winter", "garden", "letter", "bread", "window", "road"]
    rows = []
    for i in range(n):
        sentences = [" ".join(rng.choices(words, k=7)) for _ in range(6)]
        toxic = i % 5 == 0
        if toxic:
            sentences[rng.randrange(6)] = f"you {rng.choice(INSULTS)} {rng.choice(words)}"
        rows.append((i, ". ".join(sentences) + ".", int(toxic), "x"))
    return rows


def test_held_out_documents_and_their_sentences(spark):
    rows = made_up_documents(600, 1)
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score string")
    model = train(documents.drop("toxic"), documents.select("doc_id", "toxic"), F.col("doc_id") < 400)
    scored = score_documents(documents, model).where("doc_id >= 400").collect()
    assert sum((row.score >= 0.5) == (row.toxic == 1) for row in scored) >= 0.98 * len(scored)
    for row in scored:
        if row.toxic and row.score >= 0.5:
            assert any(insult in sentence for sentence in row.offending for insult in INSULTS)


def test_training_gathers_only_telling_words(spark, monkeypatch):
    rows = made_up_documents(600, 3)
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other string")
    gathered, fit = [], toxicity.fit
    monkeypatch.setattr(toxicity, "fit", lambda parts: gathered.extend(parts) or fit(parts))
    train(documents, documents.select("doc_id", "toxic"))
    words = sum(len(text.split()) for _, text, _, _ in rows)
    assert sum(len(labels) for *_, labels in gathered) == len(rows)
    assert 0 < sum(part[0].size for part in gathered) < words / 10


def test_odd_texts_are_scored(spark):
    rows = [(1, None), (2, ""), (3, " .. !\n"), (None, "blorg"), (4, "é" * 300_000), (4, "word " * 200_000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 1), (4, 0), (4, 1)], "doc_id long, toxic int")
    scored = score_documents(documents, train(documents, labels)).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)


def test_all_sentences_of_a_long_offending_text_are_named(spark):
    rows = made_up_documents(600, 2)
    documents = spark.createDataFrame(rows, "doc_id long, text string, toxic int, other string")
    model = train(documents, documents.select("doc_id", "toxic"))
    # Made up: 40,000 offending sentences in one text, between two texts with one each.
    texts = [(1, "you blorg river."), (2, "you snarf stone. " * 40_000), (3, "you grubnik bread.")]
    found = {row.doc_id: row.offending for row in score_documents(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert found == {1: ["you blorg river."], 2: ["you snarf stone."] * 40_000, 3: ["you grubnik bread."]}


def test_no_labels_and_no_documents(spark):
    documents = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = train(documents, labels)
    assert score_documents(documents, model).first().score < 0.5
    assert score_documents(documents.limit(0), model).collect() == []


def test_whole_corpus_held_out_accuracy(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(documents, labels, ~held_out)
    right = score_documents(documents, model).join(labels.where("toxic is not null"), "doc_id").where(held_out)
    assert right.select(F.avg(((F.col("score") >= 0.5) == (F.col("toxic") == 1)).cast("int"))).first()[0] > 0.96
