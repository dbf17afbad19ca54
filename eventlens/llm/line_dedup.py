"""Removes fuzzily repeated lines, keeping one occurrence per group; DataFrame functions only.

Lines are normalised and each distinct one gets MinHash values of its pieces: character
runs for short lines, longer ones for middling lines, neighbouring words for long ones.
Lines that agree in one of several small sets of values meet in a bucket, which finds lines
with a few changed words almost surely. Edit similarity alone decides which of them are
alike, alike lines join into connected groups, and only the first line of a group stays.

A bucket's lines are first compared with one of them. Those that this leaves in other
groups are then compared with all lines of the bucket outside their group, so a large
group of near copies never turns into all its pairs, and no two groups stay apart unseen.
A line's key tells about how long it is, so lines that are too unlike in length are never
paired, and no text is sent for them.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.session import stored

# Lines below the second length are cut into character runs, lines from the first on into
# words. Alike lines differ by a fifth in length at most, so both have one kind in common.
WORDS_FROM, RUNS_BELOW = 160, 200
# The same for lines with few spaces, by characters per word.
RUNS_FROM_WIDTH, WORDS_BELOW_WIDTH = 16, 24
# The same for short runs, which a change spoils fewer of, and long ones, which fewer unlike lines share.
LONG_RUNS_FROM, SHORT_RUNS_BELOW = 40, 50
# Overlapping runs of four and of six characters.
RUN_PATTERN = r"(?s)(?=(.{4}))"
LONG_RUN_PATTERN = r"(?s)(?=(.{6}))"
VALUES = 16
# Places of the values that make up a bucket, counted from its first. Unlike lines share more
# short runs than other pieces, so a bucket of these asks for one value more.
STEPS = (0, 1, 4)
SHORT_RUN_STEP = 6
# One change spoils more of the long runs, so lines cut into these are dealt into further buckets.
LONG_RUN_STEPS = (0, 2, 7)
# Steps of length that a line's key tells apart while the length grows by the factor e.
LENGTH_STEPS = 12


@contextmanager
def _unchecked_products(spark: SparkSession) -> Iterator[None]:
    """Products in expressions built here wrap around, as hashing wants, where ANSI mode would raise an error.

    The session's setting is put back at once.
    """
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def split_lines(rows: DataFrame) -> DataFrame:
    """Every line that isn't blank: the other columns of ``rows``, ``line_no, line, line_key``.

    Lines are in lower case, without outer white space and with single spaces inside. The
    last byte of ``line_key`` grows with the line's length; the rest is a hash.
    """
    others = [c for c in rows.columns if c != "text"]
    even = F.transform(F.split("text", "\n"), lambda line: F.trim(F.regexp_replace(F.lower(line), r"\s\s+|[^\S ]", " ")))
    lines = rows.select(*others, F.posexplode(even).alias("line_no", "line")).where("line <> ''")
    length = F.floor(F.log(F.length("line").cast("double")) * LENGTH_STEPS).cast("long")
    key = F.shiftleft(F.xxhash64("line"), 8).bitwiseOR(length)
    return lines.withColumn("line_key", key)


def near_in_length(a: str, b: str, similarity: float) -> Column:
    """Whether the lines of two keys may be near enough in length to be alike."""
    most = math.ceil(-math.log(similarity) * LENGTH_STEPS) if similarity > 0 else 255
    return F.abs(F.col(a).bitwiseAND(255) - F.col(b).bitwiseAND(255)) <= most


def hashed_lines(rows: DataFrame) -> DataFrame:
    """Every line that isn't blank: ``row, place, line_no, line_key``; ``rows`` has ``row, id, text``.

    ``place`` orders all lines by id, then row, then line.
    """
    place = F.expr("cast(id as decimal(38,0)) * 10000000000000000000BD + pmod(row, 1000000000) * 10000000000BD + line_no").cast("decimal(38,0)")
    return split_lines(rows).select("row", place.alias("place"), "line_no", "line_key")


def sketches(rows: DataFrame) -> DataFrame:
    """``line_key, kind`` and the MinHash ``values`` of every distinct line's pieces."""
    lines = split_lines(rows.select("text")).select("line", "line_key", F.split("line", " ").alias("words"))
    length, width = F.length("line"), F.length("line") / F.size("words")

    def runs(pattern: str) -> Column:
        return F.transform(F.regexp_extract_all(F.concat(F.lit(" "), "line", F.lit("  ")), F.lit(pattern), 1), lambda run: F.xxhash64(run))

    pairs = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1)))
    kinds = F.array(
        F.when(length < SHORT_RUNS_BELOW, runs(RUN_PATTERN)),
        F.when((length >= LONG_RUNS_FROM) & ((length < RUNS_BELOW) | (width > RUNS_FROM_WIDTH)), runs(LONG_RUN_PATTERN)),
        F.when((length >= WORDS_FROM) & (width < WORDS_BELOW_WIDTH), pairs),
    )
    pieces = lines.select("line_key", F.posexplode(kinds).alias("kind", "pieces")).select("line_key", "kind", F.explode("pieces").alias("piece"))
    rng = random.Random(11)
    with _unchecked_products(rows.sparkSession):
        values = [F.min(F.shiftright(F.col("piece") * F.lit(rng.getrandbits(63) | 1), 32).cast("int")) for _ in range(VALUES)]
        least = pieces.groupBy("line_key", "kind").agg(*[value.alias(f"v{i}") for i, value in enumerate(values)])
    return least.select("line_key", "kind", F.array(*[f"v{i}" for i in range(VALUES)]).alias("values"))


def shared_buckets(sketched: DataFrame) -> DataFrame:
    """``bucket, line_key, head`` of the lines that meet another one; ``head`` is the bucket's smallest key."""
    more = [F.when(F.col("kind") == 0, F.col("values")[(i + SHORT_RUN_STEP) % VALUES]) for i in range(VALUES)]
    buckets = [F.xxhash64("kind", F.lit(i), *[F.col("values")[(i + step) % VALUES] for step in STEPS], more[i]) for i in range(VALUES)]
    long_runs = [F.xxhash64("kind", F.lit(VALUES + i), *[F.col("values")[(i + step) % VALUES] for step in LONG_RUN_STEPS]) for i in range(VALUES)]
    buckets = F.when(F.col("kind") == 1, F.array(*buckets, *long_runs)).otherwise(F.array(*buckets))
    # Five bytes tell buckets apart well enough; those left zero take no room on disk.
    dealt = sketched.select("line_key", F.explode(buckets).alias("bucket")).withColumn("bucket", F.shiftleft("bucket", 24))
    bucket = Window.partitionBy("bucket")
    met = dealt.select("bucket", "line_key", F.min("line_key").over(bucket).alias("head"), F.max("line_key").over(bucket).alias("last"))
    return met.where("head <> last").select("bucket", "line_key", "head")


def edits_by_word(x: Column, y: Column) -> Column:
    """Edits that turn one line into the other word by word, in one pass: the edit distance or more.

    Where words differ, it skips a word of either line if the other line's word comes next
    there, and changes the word otherwise.
    """
    old, new = F.split(x, " "), F.split(y, " ")

    def state(at: Column, edits: Column, words: Column) -> Column:
        return F.struct(at.alias("at"), edits.alias("edits"), words.alias("words"))

    def step(now: Column, pair: Column) -> Column:
        at, edits, words, word = now["at"], now["edits"], now["words"], pair["word"]
        here = F.get(words, at)
        return (
            F.when(word == here, state(at + 1, edits, words))
            .when(word == F.get(words, at + 1), state(at + 2, edits + F.length(here) + 1, words))
            .when(here.isNull() | (here == pair["next"]), state(at, edits + F.length(word) + 1, words))
            .otherwise(state(at + 1, edits + F.levenshtein(word, here), words))
        )

    def end(now: Column) -> Column:
        rest = F.slice(now["words"], now["at"] + 1, F.size(now["words"]))
        return F.aggregate(rest, now["edits"], lambda edits, word: edits + F.length(word) + 1)

    # What a step needs travels with it; a column would be split anew for every word.
    pairs = F.zip_with(old, F.slice(old, 2, F.size(old)), lambda word, after: F.struct(word.alias("word"), after.alias("next")))
    return F.aggregate(pairs, state(F.lit(0), F.lit(0), new), step, end)


def alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of line keys whose ``texts`` have the edit similarity."""
    both = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    most = F.floor(F.greatest(F.length("x"), F.length("y")) * (1 - similarity) + 1e-9).cast("int")
    near = both.withColumn("most", most).where("abs(length(x) - length(y)) <= most")
    # The exact distance takes time that grows with the square of the length; most alike lines don't need it.
    return near.where((edits_by_word(F.col("x"), F.col("y")) <= F.col("most")) | F.expr("levenshtein(x, y, most) >= 0")).select("a", "b")


def similar_lines(rows: DataFrame, similarity: float) -> DataFrame:
    """``line_key, component`` of the distinct lines that have a similar one."""
    met = stored(shared_buckets(sketches(rows)), "line-buckets")
    asked = stored(met.select("line_key").distinct(), "line-keys")
    texts = split_lines(rows.select("text")).join(asked, "line_key", "left_semi").select("line_key", "line")
    texts = stored(texts.dropDuplicates(["line_key"]), "line-texts")

    with_head = met.where("line_key <> head").where(near_in_length("line_key", "head", similarity))
    near_head = stored(alike(with_head.select(F.col("head").alias("a"), F.col("line_key").alias("b")).distinct(), texts, similarity), "line-pairs")
    groups = stored(connected_components(near_head), "line-groups")

    of_line, of_head = groups.toDF("line_key", "line_group"), groups.toDF("head", "head_group")
    grouped = met.join(of_line, "line_key", "left").join(of_head, "head", "left")
    grouped = grouped.select("bucket", "line_key", "head", F.coalesce("line_group", "line_key").alias("line_group"), F.coalesce("head_group", "head").alias("head_group"))
    apart = grouped.where("line_group <> head_group").select("bucket", F.col("line_key").alias("a"), F.col("line_group").alias("a_group"))
    others = grouped.where("line_key <> head").select("bucket", F.col("line_key").alias("b"), F.col("line_group").alias("b_group"), (F.col("line_group") != F.col("head_group")).alias("b_apart"))
    across = apart.join(others, "bucket").where("a_group <> b_group and (a < b or not b_apart)").where(near_in_length("a", "b", similarity))
    across = across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return connected_components(near_head.unionAll(alike(across, texts, similarity))).withColumnRenamed("node", "line_key")


def drop_repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8) -> DataFrame:
    """``documents`` without repeated lines, and ``n_lines`` and ``n_removed``.

    Lines repeat if they are equal once normalised, or chained by lines that meet in a
    bucket and have an edit similarity of ``similarity`` or more. The occurrence in the smallest id stays,
    NULL last, and there the first line. Blank lines always stay. Rows alike in id and text
    are one document and keep the same lines. NULL texts stay NULL. Every row is returned,
    one whose lines all repeat with an empty text. Existing columns named like the new ones
    are replaced.
    """
    kept = documents.drop("n_lines", "n_removed")
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = kept.select(row.alias("row"), F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id"), F.col(text_col).alias("text"))
    lines = stored(hashed_lines(rows), "line-hashes")

    grouped = lines.join(similar_lines(rows, similarity), "line_key", "left").select("row", "place", "line_no", F.coalesce("component", "line_key").alias("line_group"))
    first = grouped.groupBy("line_group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = grouped.join(first, "line_group").where("place <> first").groupBy("row").agg(F.collect_set("line_no").alias("gone"))
    # Written down, its size is known before the join, which then moves no documents while the list is small.
    gone = stored(gone, "lines-gone")

    # The documents' own columns travel as one, so that none can clash with those added here.
    marked = kept.select(F.struct(*kept.columns).alias("document"), row.alias("row")).join(gone, "row", "left")
    whole = F.col("document")[text_col]
    left = F.filter(F.split(whole, "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(left, "\n"))
    n_lines = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    columns = [(text if c == text_col else F.col("document")[c]).alias(c) for c in kept.columns]
    return marked.select(*columns, F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed"))
