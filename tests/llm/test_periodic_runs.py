"""Periodic runs of words against a search over all stretches, and odd texts."""

from __future__ import annotations

import random

import numpy as np

from eventlens.llm.periodic_runs import CommonExtensions, collapse_runs


def runs_by_trying_all(words):
    """For every period, every longest stretch of equal words one period apart."""
    runs = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(6, 4 * q):
                runs.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((start, length, q) for (start, length), q in runs.items())


def what_is_left(words, runs):
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def repetitive_texts(rng):
    """Made-up texts of few different words, in which short passages repeat."""
    for _ in range(400):
        words = []
        while len(words) < rng.randrange(1, 90):
            passage = rng.choices("abé"[: rng.randrange(1, 4)], k=rng.randrange(1, 9))
            words += passage * rng.randrange(1, 9)
            words = words[: len(words) - rng.randrange(3)]
        yield words


def test_runs_equal_those_of_a_full_search(spark):
    texts = dict(enumerate(repetitive_texts(random.Random(3))))
    rows = [(i, random.Random(i).choice([" ", "\n", " \t "]).join(words)) for i, words in texts.items()]
    found = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        expected = runs_by_trying_all(words)
        assert (row.n_words, [tuple(run) for run in row.runs]) == (len(words), expected)
        assert row.collapsed == what_is_left(words, expected)


def test_common_extensions_equal_those_counted_word_by_word():
    rng = np.random.default_rng(5)
    values = np.append(np.tile(rng.integers(0, 3, 37), 9), 7)
    one, other = rng.integers(0, len(values), (2, 3000))
    one, other = one[one != other], other[one != other]
    for i, j, length in zip(one, other, CommonExtensions(values)(one, other), strict=True):
        equal = values[i : len(values) - max(j - i, 0)][: len(values) - j] == values[j:][: len(values) - i]
        assert length == (len(equal) if equal.all() else equal.argmin())


def test_odd_rows_and_long_texts(spark):
    many = "one two three " * 150_000
    rows = [(1, None), (1, None), (2, ""), (3, " \t\n"), (None, "x " * 6), (5, many), (6, "y" * 2_000_000), (7, "go " * 5)]
    documents = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, runs string")
    found = sorted((row.doc_id or 0, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in collapse_runs(documents).collect())
    assert found == [
        (0, 6, [(0, 6, 1)], "x"),
        (1, 0, [], ""),
        (1, 0, [], ""),
        (2, 0, [], ""),
        (3, 0, [], ""),
        (5, 450_000, [(0, 450_000, 3)], "one two three"),
        (6, 1, [], "y" * 2_000_000),
        (7, 5, [], "go go go go go"),
    ]
    assert collapse_runs(documents.limit(0)).collect() == []
