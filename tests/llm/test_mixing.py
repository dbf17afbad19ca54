"""Quotas, flows and chosen documents of a weighted mix."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.llm.mixing import fill_quotas, mix, route


def test_full_sources_pass_on_what_is_over():
    assert fill_quotas({"a": 10, "b": 100, "c": 100}, {"a": 3, "b": 1, "c": 2}, 120, 2) == {"a": 20.0, "b": pytest.approx(100 / 3), "c": pytest.approx(200 / 3)}
    assert fill_quotas({"a": 0, "b": 4}, {"a": 1, "b": 1}, 6, 2) == {"a": 0.0, "b": 6.0}
    assert fill_quotas({}, {}, 0, 2) == {}


def test_flow_leaves_shared_words_to_the_source_that_needs_them():
    flows = route({("a",): 10, ("a", "b"): 10}, {"a": 10, "b": 10}, 2)
    assert flows == {(("a",), "a"): 10, (("a", "b"), "b"): 10}


def test_repeating_costs_more_than_new_words():
    flows = route({("a",): 10, ("a", "b"): 30}, {"a": 25, "b": 0}, 2)
    assert flows == {(("a",), "a"): 10, (("a", "b"), "a"): 15}
    assert sum(route({("a",): 10}, {"a": 50}, 2).values()) == 20


def test_words_taken_come_near_the_targets(spark):
    rows = [(i, "word " * (1 + i % 37), f"s{i % 4}" if i % 3 else "hot", "x") for i in range(4000)]
    rows += [(1, None, None, "x"), (None, "one two", None, "x"), (2, "", "s1", "x"), (3, "same row", "s1", "x"), (3, "same row", "s1", "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0))
    chosen = mix(documents, words, F.array("source")).cache()
    assert chosen.count() == len(rows)
    assert chosen.where("taken not in (0, size, 2 * size)").count() == 0
    sources = chosen.groupBy("sources").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum("size").alias("own")).collect()
    for row in sources:
        assert row.own == row["size"] and abs(row.taken - row.target) <= 40 and row.target <= 2 * row.own
    again = mix(documents.repartition(7), words, F.array("source"))
    assert chosen.exceptAll(again).count() == 0


def test_overlapping_sources_fill_their_quotas(spark):
    rows = [(i, 10, ["a"] if i % 2 else ["b", "a"]) for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, words int, groups array<string>")
    chosen = mix(documents, F.col("words"), F.col("groups"), cycle=(1, 1), share=1.0)
    taken = chosen.agg(F.sum("taken")).first()[0]
    assert abs(taken - 10_000) <= 40


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(documents, F.length("text"), F.array("source")).collect() == []
