"""Vector searches against brute force, with odd vectors among the rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlens.llm.exact_search import top_k_by_terms
from eventlens.llm.one_bit_search import nearest_by_codes

SCHEMA = "vec_id long, embedding array<double>, rank int"


def made_up_rows(n=700, width=24, seed=3):
    """Random vectors around a few centres; every tenth repeats the one before."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((6, width))
    rows = [(i, (centres[i % 6] + 0.6 * rng.standard_normal(width)).tolist(), 0) for i in range(n)]
    for i in range(10, n, 10):
        rows[i] = (i, rows[i - 1][1], 0)
    return rows


ODD_ROWS = [
    (9000, None, 0),
    (9020, [math.nan] * 24, 0),
    (9040, [math.inf] + [0.0] * 23, 0),
    (9060, [None] + [1.0] * 23, 0),
    (None, [1.0] * 24, 0),
]


def brute_force(rows, asked, k, change=lambda x: x):
    ids = np.array([r[0] for r in rows])
    vectors = change(np.array([r[1] for r in rows]))
    out = {}
    for i in np.flatnonzero(asked(ids)):
        score = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:k]
        out[int(ids[i])] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def by_query(frame):
    out = {}
    for row in frame.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append((row.vec_id, float(row.score)))
    return out


def test_codes_find_nearly_all_neighbours(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows + ODD_ROWS + [(9080, [0.0] * 24, 0)], SCHEMA)
    found = by_query(nearest_by_codes(table, table.where("vec_id % 20 = 0"), 20))
    expected = brute_force(rows, lambda ids: ids % 20 == 0, 20)
    assert found.keys() == expected.keys()
    hits = sum(len({v for v, _ in found[q]} & {v for v, _ in expected[q]}) for q in expected)
    assert hits >= 0.99 * 20 * len(expected)
    for query, pairs in found.items():
        scores = dict(expected[query])
        assert all(score == pytest.approx(scores[v]) for v, score in pairs if v in scores)


def test_terms_find_exactly_the_largest_products(spark):
    rows = made_up_rows()
    table = spark.createDataFrame(rows + ODD_ROWS, SCHEMA)
    found = by_query(top_k_by_terms(table, table.where("vec_id % 50 = 0"), 10))
    assert found == brute_force(rows, lambda ids: ids % 50 == 0, 10, lambda x: np.floor(1024 * x))


def test_fewer_candidates_than_k_and_ties(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 1), (5, [1.0, 0.0], 1), (3, [1.0, 0.0], 1), (7, [2.0], 1)], SCHEMA)
    asked = table.where("vec_id = 0")
    assert by_query(nearest_by_codes(table, asked, 5)) == {0: [(7, 2.0), (3, 1.0), (5, 1.0)]}
    assert by_query(top_k_by_terms(table, asked, 2, scale=1)) == {0: [(7, 2.0), (3, 1.0)]}


def test_zero_vectors_take_part_in_exact_search_only(spark):
    table = spark.createDataFrame([(0, [1.0, 1.0], 1), (1, [0.0, 0.0], 1), (2, [-1.0, 0.0], 1)], SCHEMA)
    assert by_query(top_k_by_terms(table, table.where("vec_id = 0"), 5, scale=1)) == {0: [(1, 0.0), (2, -1.0)]}
    assert by_query(nearest_by_codes(table, table.where("vec_id = 0"), 5)) == {0: [(2, -1.0)]}


def test_large_components_count_in_full(spark):
    table = spark.createDataFrame([(0, [1e6, 1.0], 1), (1, [2e6, 0.0], 1), (2, [3e6, -1.0], 1)], SCHEMA)
    found = top_k_by_terms(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in found] == [(2, 3 * 1024**2 * 10**12 - 1024**2), (1, 2 * 1024**2 * 10**12)]


def test_scores_beyond_a_long_raise_an_error(spark):
    table = spark.createDataFrame([(0, [1e7], 1), (1, [1e7], 1)], SCHEMA)
    with pytest.raises(Exception, match="range of a long"):
        top_k_by_terms(table, table.where("vec_id = 0"), 5).collect()


@pytest.mark.parametrize("search", [nearest_by_codes, top_k_by_terms])
def test_empty_table(spark, search):
    table = spark.createDataFrame([], SCHEMA)
    assert search(table, table).collect() == []


def test_repeated_ids_count_once(spark):
    table = spark.createDataFrame([(0, [1.0], 1), (1, [3.0], 1), (1, [2.0], 2), (1, [2.0], 2)], SCHEMA)
    assert by_query(top_k_by_terms(table, table.where("vec_id = 0"), 5, scale=1)) == {0: [(1, 2.0)]}
