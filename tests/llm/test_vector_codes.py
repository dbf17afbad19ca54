"""Vector codes against a plain search of all entries in every round, and odd vectors."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from eventlens.llm.queries import vector_codes_with_errors
from eventlens.llm.vector_codes import Assigner, compress_vectors


def coded_by_full_search(vectors, scale, positions, entries, rounds):
    """``vectors`` by id; whole-number k-means in which every part measures every entry."""
    whole = np.array([[int(np.floor(x * scale)) for x in vector] for _, vector in sorted(vectors.items())])
    parts = whole.reshape(len(whole), positions, -1).transpose(1, 0, 2)
    codebooks = parts[:, :entries].copy()

    def distances():
        return ((parts[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)

    for _ in range(rounds):
        own = distances().argmin(axis=2)
        for p in range(positions):
            for e in set(own[p].tolist()):
                codebooks[p, e] = parts[p, own[p] == e].sum(axis=0) // (own[p] == e).sum()
    found = distances()
    return found.argmin(axis=2).T, found.min(axis=2).sum(axis=0), codebooks


@pytest.mark.parametrize(("spread", "entries", "rounds"), [(0.02, 40, 4), (0.3, 64, 2), (0.3, 5, 3)])
def test_codes_equal_those_of_a_full_search(spark, spread, entries, rounds):
    rng = random.Random(1)
    # Small spreads give many parts that are equally far from several entries.
    vectors = {i * 7 % 997: [rng.gauss(0, spread) for _ in range(12)] for i in range(900)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>").repartition(5)
    codes, codebooks = compress_vectors(table, positions=4, entries=entries, rounds=rounds)
    code, error, expected = coded_by_full_search(vectors, 256, 4, entries, rounds)
    assert (codebooks == expected).all()
    found = {row.vec_id: (list(row.code), row.error) for row in codes.collect()}
    assert found == {i: (code[n].tolist(), error[n]) for n, i in enumerate(sorted(vectors))}


def test_bounds_hold_after_entries_moved():
    rng = np.random.default_rng(2)
    parts, before = rng.integers(-90, 90, (3000, 4)).astype(float), rng.integers(-90, 90, (64, 4))
    nearest, bounds = Assigner(before, None, 8).search(parts)
    for kept in (8, 5, 3):
        entries = before + rng.integers(-4, 5, before.shape)
        nearest, bounds, looked = Assigner(entries, before, kept).update(parts, nearest, bounds)
        distances = np.sqrt(((parts[:, None] - entries) ** 2).sum(axis=2))
        assert (nearest[:, 0] == distances.argmin(axis=1)).all()
        assert (bounds[:, :-1] <= np.take_along_axis(distances, nearest, axis=1)).all()
        others = distances.copy()
        np.put_along_axis(others, nearest, np.inf, axis=1)
        assert (bounds[:, -1] <= others.min(axis=1)).all()
        assert (looked < 64).mean() > 0.5
        before = entries


def test_odd_vectors(spark):
    rows = [(3, [0.5, 1.0, 0.25]), (3, [0.5, 1.0, 0.25]), (1, None), (2, [0.1, None, 0.0]), (4, [float("nan")] * 3), (5, [float("inf")] * 3), (None, [0.5]), (6, [])]
    table = spark.createDataFrame([(*row, "own") for row in rows], "vec_id long, embedding array<double>, code string")
    codes, codebooks = compress_vectors(table, positions=2, entries=3)
    found = sorted((row.vec_id or 0, bytes(row.code), row.error) for row in codes.collect())
    # With the NULL id first, then 3 and 3 again: 6 is nearest to the first entry.
    assert [row[0] for row in found] == [0, 3, 3, 6]
    assert found[1] == found[2] and found[1][2] == 0
    assert codebooks.shape == (2, 3, 2)
    assert compress_vectors(table.limit(0))[0].collect() == []
    with pytest.raises(Exception, match="too large"):
        compress_vectors(spark.createDataFrame([(1, [1e9])], "vec_id long, embedding array<double>"))


def test_whole_table_with_errors_by_label(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding is not null").collect()
    labels = {row.vec_id: row.label for row in rows}
    code, error, codebooks = coded_by_full_search({row.vec_id: row.embedding for row in rows}, 256, 16, 64, 2)
    totals = Counter()
    for n, i in enumerate(sorted(labels)):
        totals[labels[i]] += int(error[n])
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    expected = {(i, bytes(code[n].tolist()).hex(), int(error[n]), totals[labels[i]], digest) for n, i in enumerate(sorted(labels))}
    assert {tuple(row) for row in vector_codes_with_errors(spark, folder).collect()} == expected
