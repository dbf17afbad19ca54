"""Document labels learnt from words and character n-grams, and odd texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.llm.queries import quality_scores
from eventlens.llm.subword_classifier import PIECE, features, score_documents, train


def made_up_documents(n, seed):
    """Made-up texts; a third of them has words with an ending that no other text has."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        stems = ["".join(rng.choices("abdeiklmnorstu", k=5)) for _ in range(40)]
        rows.append((i, " ".join(stem + ("zyx" if i % 3 == 0 and rng.random() < 0.3 else "en") for stem in stems), int(i % 3 != 0)))
    return rows


def test_unseen_words_are_judged_by_their_characters(spark):
    documents = spark.createDataFrame(made_up_documents(900, 1), "doc_id long, text string, good int")
    model = train(documents.drop("good"), documents.select("doc_id", "good"), "good", F.col("doc_id") < 600)
    scored = score_documents(documents, model).join(documents, "doc_id").where("doc_id >= 600").collect()
    assert len(scored) == 300
    assert sum((row.score >= 0.5) == (row.good == 1) for row in scored) >= 0.97 * 300


def test_features_do_not_depend_on_how_a_text_is_cut():
    text = "".join(random.Random(4).choices("aé \n", weights=[5, 2, 1, 1], k=3 * PIECE + 5))
    whole, cut = [], []
    for slots in features(text):
        cut.extend(slots.tolist())
    for word in text.split():
        for slots in features(word):
            whole.extend(slots.tolist())
    # Cut or not, every word has the same features; only word pairs need a neighbour.
    assert len(cut) > len(whole) and set(whole) <= set(cut)


def test_odd_texts_are_scored(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (None, "word"), (4, "é" * 300_000), (4, "word " * 200_000), (5, "a")]
    documents = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (3, None), (None, 1), (4, 0), (4, 1), (5, 0)], "doc_id long, good int")
    scored = score_documents(documents, train(documents, labels, "good")).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (1, 2, 3)}) == 1
    assert score_documents(documents.limit(0), train(documents, labels.limit(0), "good")).collect() == []
    assert score_documents(documents, train(documents, labels.limit(0), "good")).first().score == 0.5


def test_held_out_accuracy_on_the_corpus(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    scored = quality_scores(spark, f"{data_root}/sf0.1").where("held_out").join(labels, "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")))
    assert all(share > 0.97 for _, share in right.collect())
