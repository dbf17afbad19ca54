"""Repeated word and byte runs against sets of all earlier runs."""

from __future__ import annotations

import random
import re

import numpy as np

from eventlens.llm.repeats import in_other_runs, pack_anchors
from eventlens.llm.substring_dedup import front_code, merge_order, read_front_coded, remove_repeated_bytes, remove_repeated_words


def brute_force(rows, size, by_word):
    units = [re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode()) if by_word else [bytes([b]) for b in (t or "").encode()] for _, t in rows]
    place = [2**63 if i is None else i for i, _ in rows]
    first = {}
    for p, u in sorted(zip(place, units, strict=True), key=lambda x: x[0]):
        for s in range(len(u) - size + 1):
            first.setdefault(tuple(u[s : s + size]), p)
    out = []
    for (doc_id, _), p, u in zip(rows, place, units, strict=True):
        gone, seen = set(), set()
        for s in range(len(u) - size + 1):
            run = tuple(u[s : s + size])
            if first[run] < p or (by_word and run in seen):
                gone |= set(range(s, s + size))
            seen.add(run)
        spans = sum(i - 1 not in gone for i in gone)
        out.append((doc_id, len(u), len(gone), spans, (b" " if by_word else b"").join(x for i, x in enumerate(u) if i not in gone)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Invented texts that share passages, among them equal rows and odd ones."""
    rng = random.Random(seed)
    passages = [" ".join("".join(rng.choices("abcé", k=rng.randint(1, 5))) for _ in range(40)) for _ in range(6)]
    rows = []
    for i in range(40):
        own = " ".join("".join(rng.choices("abcdef", k=4)) for _ in range(rng.randint(0, 60)))
        cut = rng.randint(0, 60)
        rows.append((i * 7 % 40, f"{own} {rng.choice(passages)[cut:]}\n{rng.choice(passages)[: 200 - cut]}"))
    return rows + [(3, rows[0][1]), rows[5], rows[5], (None, passages[0]), (50, None), (51, ""), (52, "x y " * 60), (53, "\x00" * 80), (54, "\x00" * 70)]


def check(spark, remove, size, by_word):
    rows = made_up_rows(size)
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, slice int").repartition(5)
    found = [(r.doc_id, r.n_units, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove(table, size).collect()]
    assert sorted(found, key=str) == brute_force(rows, size, by_word)
    assert remove(table.limit(0), size).collect() == []


def test_words(spark):
    check(spark, remove_repeated_words, 20, True)


def test_bytes(spark):
    check(spark, remove_repeated_bytes, 50, False)


def test_bytes_in_short_and_long_windows(spark):
    check(spark, remove_repeated_bytes, 10, False)
    check(spark, remove_repeated_bytes, 90, False)


def test_merge_of_front_coded_runs():
    rng = random.Random(1)
    for runs in (1, 2, 5, 8):
        strings = [sorted({bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randint(1, 30))}) for _ in range(runs)]
        coded = [front_code(np.array(s, "S6")) for s in strings]
        assert [[s for s, _ in read_front_coded(c)] for c in coded] == strings
        merged, last = [], b""
        for run, string, shared in merge_order([read_front_coded(c) for c in coded]):
            assert string in strings[run]
            assert string[:shared] == last[:shared] and (shared == 6 or not last or string[shared] != last[shared])
            merged.append(string)
            last = string
        assert merged == sorted(s for part in strings for s in part)


def test_keys_are_packed_before_they_are_sent():
    rng = random.Random(4)
    words = ["river", "stone", "paper", "music", "winter", "garden", "letter", "bread", "window", "road"]
    keys = np.unique(np.array([" ".join(rng.choices(words, k=20))[:80] for _ in range(500)], "S80"))
    assert len(front_code(keys)) < keys.nbytes / 2

    runs = [np.unique(np.random.default_rng(i).integers(0, 2**64, 1000, np.uint64)) for i in range(2)]
    runs.append(np.sort(np.concatenate([runs[0][::10], runs[1][::10]])))
    packed = [pack_anchors(run) for run in runs]
    assert all(len(p) <= 5 * len(run) for p, run in zip(packed, runs, strict=True))
    for run, found in zip(runs, in_other_runs(packed, []), strict=True):
        assert found.tolist() == [sum(key in other for other in runs) > 1 for key in run]
