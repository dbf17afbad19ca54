"""Near-copy classes and link counts against comparing all pairs."""

from __future__ import annotations

import random

from eventlens.llm import shingle_join
from eventlens.llm.components import connected_components
from eventlens.llm.shingle_join import prefix_length, similar_documents
from eventlens.session import setting, stored


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    sets = [shingle_set(text) for _, text in rows]
    links, parent = [0] * len(rows), list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        names.setdefault(root(i), []).append(doc_id)
    return sorted((doc_id, min(names[root(i)]), links[i]) for i, (doc_id, _) in enumerate(rows))


def made_up_texts(seed=5):
    """Invented texts: unrelated ones, copies, and chains of small edits."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 150]))
        rows.append((len(rows), " ".join(words)))
        for _ in range(i % 4):
            words = list(words)
            words[rng.randrange(len(words))] = "changed"
            rows.append((len(rows), "  ".join(words)))
    return rows


def test_classes_and_links_equal_all_pairs(spark):
    rows = [*made_up_texts(), (900, None), (901, ""), (902, " \n"), (903, "one two"), (904, "one two"), (905, "one two three")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, row string")
    found = sorted(tuple(row) for row in similar_documents(table, recall=0.9999).collect())
    assert found == brute_force(rows)


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("eventlens.llm.shingle_join.BLOCK_TEXTS", 7)
    base = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join([*base[:i], "new", *base[i:]])) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(row) for row in similar_documents(table, recall=0.9999).collect()) == brute_force(rows)


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    table = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "other words here")], "doc_id long, text string")
    found = sorted((tuple(row) for row in similar_documents(table).collect()), key=str)
    assert found == [(1, 1, 2), (1, 1, 2), (None, 1, 2), (None, None, 0)]
    assert similar_documents(table.limit(0)).collect() == []


def test_prefixes_shorten_with_the_similarity():
    assert prefix_length(0.95, 0.99) > prefix_length(0.8, 0.99) > prefix_length(0.5, 0.99) >= 1


def test_components_of_chains_and_rings(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 102), (102, 100), (200, 200), (7, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {**dict.fromkeys(range(1, 61), 1), 100: 100, 101: 100, 102: 100}
    assert len(found) == 63


def test_texts_stay_in_place_while_few_are_compared(spark, monkeypatch, tmp_path):
    plans = {}

    def noted(frame, purpose):
        plans[purpose] = frame._jdf.queryExecution().executedPlan().toString()
        return stored(frame, purpose)

    monkeypatch.setattr(shingle_join, "stored", noted)
    texts = [(i, " ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=400))) for i in range(2000)]
    spark.createDataFrame(texts, "row long, text string").write.parquet(f"{tmp_path}/texts")
    spark.createDataFrame([(i, i // 2, 1, i) for i in range(40)], "key long, component long, copies long, row long").write.parquet(f"{tmp_path}/candidates")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100000"):
        found = shingle_join._compare(spark.read.parquet(f"{tmp_path}/texts"), spark.read.parquet(f"{tmp_path}/candidates"), 0.8)
    assert found.count() == 40
    assert "SortMergeJoin" not in plans["shingle-links"]
