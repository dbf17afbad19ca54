"""Repeated lines against a plain loop over all lines."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventlens.llm.line_dedup import drop_repeated_lines, edits_by_word, shared_buckets


def kept_texts(frame):
    return sorted(((row.doc_id, row.text, row.n_lines, row.n_removed) for row in frame.collect()), key=str)


def test_equal_lines_stay_once(spark):
    rows = [
        (3, "Common line here\nonly in three", "x"),
        (1, "first\ncommon LINE here \n\nfirst\n\n", "x"),
        (2, "common line here", "x"),
        (None, "first\nlast of all", "x"),
        (5, None, "x"),
        (6, "", "x"),
    ]
    found = kept_texts(drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, gone string")))
    expected = [
        (1, "first\ncommon LINE here \n\n\n", 6, 1),
        (2, "", 1, 1),
        (3, "only in three", 2, 1),
        (None, "last of all", 2, 1),
        (5, None, 0, 0),
        (6, "", 1, 0),
    ]
    assert found == sorted(expected, key=str)


def test_repeated_rows_keep_the_same_lines(spark):
    table = spark.createDataFrame([(1, "a b\nc d"), (1, "a b\nc d"), (2, "c d\ne f")], "doc_id long, text string")
    assert kept_texts(drop_repeated_lines(table)) == [(1, "a b\nc d", 2, 0), (1, "a b\nc d", 2, 0), (2, "e f", 2, 1)]


def test_near_lines_are_verified_and_grouped(spark):
    # Invented lines: a long one, the same with a changed letter in its last word, and a stranger.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    table = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-1], "changed"])), (3, " ".join(reversed(words)))], "doc_id long, text string")
    assert [n for _, _, _, n in kept_texts(drop_repeated_lines(table))] == [0, 1, 0]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def groups_by_all_pairs(lines):
    """The number of groups that an edit similarity of 0.8 chains the lines into."""
    parent = list(range(len(lines)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(lines):
        for j in range(i):
            if root(i) != root(j) and edits(a, lines[j]) <= int(max(len(a), len(lines[j])) * 0.2 + 1e-9):
                parent[root(i)] = root(j)
    return len({root(i) for i in range(len(lines))})


def test_lines_with_one_changed_word_are_found(spark):
    # Invented lines of 8 to 50 words, each followed in another document by itself with one word changed.
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(3000)]
    lines = [rng.choices(vocabulary, k=8 + i % 43) for i in range(430)]
    changed = [list(line) for line in lines]
    for line in changed:
        line[rng.randrange(len(line))] = rng.choice(vocabulary)
    expected = sum(edits(a, b) <= int(max(len(a), len(b)) * 0.2 + 1e-9) for a, b in ((" ".join(a), " ".join(b)) for a, b in zip(lines, changed, strict=True)))
    table = spark.createDataFrame([(n, "\n".join(map(" ".join, part))) for n, part in enumerate((lines, changed))], "doc_id long, text string")
    removed = [n for _, _, _, n in kept_texts(drop_repeated_lines(table))]
    assert expected > 400 and removed[0] == 0 and 0.99 * expected <= removed[1] <= expected


def test_white_space_inside_a_line_does_not_count(spark):
    table = spark.createDataFrame([(1, "a b\n\t\n"), (2, "\ta \t b \n\t")], "doc_id long, text string")
    assert kept_texts(drop_repeated_lines(table)) == [(1, "a b\n\t\n", 3, 0), (2, "\t", 2, 1)]


def test_lines_of_a_bucket_are_compared_beyond_its_head(spark, monkeypatch):
    # Invented table rows, which all meet in one bucket here.
    monkeypatch.setattr("eventlens.llm.line_dedup.RUN_PATTERN", "^()")
    rng = random.Random(9)
    lines = sorted({f"| {rng.choice(['milk', 'bread', 'butter', 'oranges', 'tea'])} | {rng.randrange(1000)} | {rng.randrange(100)} |" for _ in range(90)})
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    assert drop_repeated_lines(table).first().n_removed == len(lines) - groups_by_all_pairs(lines)


def test_empty_table_and_very_long_line(spark):
    table = spark.createDataFrame([(1, "word " * 300_000)], "doc_id long, text string")
    assert drop_repeated_lines(table.limit(0)).collect() == []
    assert drop_repeated_lines(table).first().n_removed == 0


def test_other_columns_stay(spark):
    table = spark.createDataFrame([(1, "a b", "x", 1, [2]), (2, "a b", "y", 3, None)], "doc_id long, text string, document string, _row int, _gone array<int>")
    found = drop_repeated_lines(table).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == [(1, "a b", "x", 1, [2], 1, 0), (2, "", "y", 3, None, 1, 1)]


def test_lines_are_dealt_into_buckets_once(spark):
    # Every exchange of all lines by bucket takes more disk than the lines themselves.
    sketched = spark.createDataFrame([(key, 1, [key // 2] * 16) for key in range(2, 7)], "line_key long, kind int, values array<int>")
    met = shared_buckets(sketched)
    assert not any("parquet" in name for name in met.inputFiles())
    assert met._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(bucket") == 1
    assert {(row.line_key, row.head) for row in met.collect()} == {(2, 2), (3, 2), (4, 4), (5, 4)}


def test_edits_by_word_are_never_too_few(spark):
    # Invented lines with words changed, left out and put in.
    rng, pairs = random.Random(4), []
    for _ in range(200):
        words = ["".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(rng.randint(1, 12))]
        other = [w for word in words for w in rng.choice([[word]] * 6 + [[], [word, "new"], ["b" + word]])]
        pairs.append((" ".join(words), " ".join(other)))
    found = spark.createDataFrame([*pairs, ("one two three", "one three"), ("one three", "one two three")], "x string, y string")
    rows = found.select("x", "y", edits_by_word(F.col("x"), F.col("y")).alias("n")).collect()
    assert all(row.n >= edits(row.x, row.y) for row in rows) and [row.n for row in rows[-2:]] == [4, 4]
