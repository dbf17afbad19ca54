"""Joins documents whose five-word shingles overlap, through a MinHash LSH forest.

A document's MinHash values fill the branches of several prefix trees. Two documents are
compared if they share a prefix in any tree. Long prefixes find only the nearest copies, so
prefixes are shortened until the expected recall at the wanted similarity is reached.

Documents with the same shingles count as one text. Texts that prefixes connect form a
candidate group, which is cut into blocks; each pair of blocks is one bounded task that
compares the true shingle sets. A task returns a row per text, with its number of links
and a text it is connected to, so a large group never turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.spans import mix, running_sums, slices, span_hashes, text_bytes, words
from eventlens.session import stored

SHINGLE_WORDS = 5
TREES = 16
DEEPEST = 12
BLOCK_TEXTS = 512
SHINGLE_STEP = 4096


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix at which a pair of just this similarity meets in some tree often enough."""
    length = DEEPEST
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles and where each text's begin, with the end last.

    A text with fewer words than a shingle has one, all its words; one without words has none.
    """
    data, bounds = text_bytes(texts)
    starts, ends = words(data, bounds)
    sums = running_sums(span_hashes(running_sums(data), starts, ends))
    first = np.searchsorted(starts, bounds)
    count = np.diff(first)
    many = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    begin = np.append(0, np.cumsum(many))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], many)
    return span_hashes(sums, at, np.minimum(at + size, np.repeat(first[1:], many))), begin


def signatures(hashes: np.ndarray, begin: np.ndarray, values: int) -> np.ndarray:
    """``values`` MinHash values of each text that has shingles."""
    rng = np.random.default_rng(17)
    starts = begin[:-1][np.diff(begin) > 0]
    out = np.empty((len(starts), values), np.uint32)
    low, high = hashes.astype(np.uint32), (hashes >> np.uint64(32)).astype(np.uint32)
    for i, (a, b) in enumerate(rng.integers(1, 2**32, (values, 2), dtype=np.uint64)):
        out[:, i] = np.minimum.reduceat(low * np.uint32(a | np.uint64(1)) ^ high * np.uint32(b | np.uint64(1)), starts)
    return out


def _keyed_rows(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text`` and a ``row`` key made of both."""
    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).withColumn("row", F.xxhash64("id", "text"))


def _wordless(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]")), F.lit(0)) == 0


def _grouped_texts(rows: DataFrame, similarity: float, recall: float) -> tuple[DataFrame, DataFrame]:
    """``id, row, key`` of every row with words, and ``key, first_id, copies, component, links`` of every text."""
    length = prefix_length(similarity, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, begin = shingles(part["text"])
                full = np.diff(begin) > 0
                kept = part.filter(pa.array(full))
                if not len(kept):
                    continue
                keys = mix(np.add.reduceat(mix(hashes), begin[:-1][full])).astype(np.int64)
                packed = signatures(hashes, begin, TREES * length)
                columns = [kept["id"], kept["row"], pa.array(keys), pa.array([row.tobytes() for row in packed], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "key", "signature"])

    signed = stored(rows.mapInArrow(sign, "id long, row long, key long, signature binary"), "shingle-signatures")
    texts = signed.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min("row").alias("row"))

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    prefixes = signed.dropDuplicates(["key"]).select("key", "signature", tree).select("key", F.xxhash64("tree", F.substring("signature", F.col("tree") * 4 * length + 1, F.lit(4 * length))).alias("prefix"))
    shared = prefixes.groupBy("prefix").agg(F.min("key").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(prefixes.join(shared, "prefix").select("key", "least"))
    candidates = stored(candidates.join(texts, candidates.node == texts.key).select("key", "component", "copies", "row"), "shingle-candidates")

    compared = _compare(rows, candidates, similarity)
    links = compared.groupBy("key").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.where("key <> nearest").select("key", "nearest"))
    grouped = texts.join(classes, texts.key == classes.node, "left").select("key", "first_id", "copies", F.coalesce("component", "key").alias("component"))
    grouped = grouped.join(links, "key", "left")
    return signed.select("id", "row", "key"), grouped


def similar_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row per document: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents whose shingles overlap its own by
    ``similarity`` or more (Jaccard), copies included. Links join documents into classes,
    named by their smallest id. Documents without a word have no links. Rows that repeat an
    id are documents of their own; a class with NULL ids only is named NULL.
    """
    rows = _keyed_rows(documents, id_col, text_col)
    signed, grouped = _grouped_texts(rows, similarity, recall)
    names = grouped.groupBy("component").agg(F.min("first_id").alias("class_id"))
    answer = grouped.join(names, "component").select("key", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = rows.where(_wordless("text")).select(F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.select("id", "key").join(answer, "key").select(F.col("id").alias(id_col), "class_id", "n_links").unionAll(alone)


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, recall: float = 0.99) -> DataFrame:
    """One row of ``documents`` for each class of near copies, the one with the smallest id, NULL last.

    Rows are told apart by id and text, so others with the same id are not affected. Rows
    without a word are no copies and all stay.
    """
    signed, grouped = _grouped_texts(_keyed_rows(documents, id_col, text_col), similarity, recall)
    order = F.struct(F.col("id").isNull().alias("last"), "id", "row")
    first = signed.join(grouped.select("key", "component"), "key").groupBy("component").agg(F.min(order).alias("first"))
    marked = documents.withColumn("_row", F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)))
    kept = marked.where(~_wordless(text_col)).join(first.select(F.col("first.row").alias("_row")), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).unionByName(marked.where(_wordless(text_col))).select(*documents.columns)


def _compare(rows: DataFrame, candidates: DataFrame, similarity: float) -> DataFrame:
    """Compares the texts of each candidate group block by block: ``key, nearest, links``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, begin = shingles(part["text"])
                sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([part["key"], part["component"], part["copies"], part["blocks"], pa.array(sets, pa.binary())], ["key", "component", "copies", "blocks", "shingles"])

    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("blocks"))
    members = candidates.join(sizes, "component").join(rows.select("row", "text"), "row")
    members = members.select("key", "component", "copies", "blocks", "text").mapInArrow(cut, "key long, component long, copies long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("key"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = members.withColumn("own", own).withColumn("other", other).withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))

    def verify(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("key", ignore_index=True)
        keys, n = cell["key"].to_numpy(), len(cell)
        sets = [np.frombuffer(s, np.uint64) for s in cell["shingles"]]
        sizes = np.array([len(s) for s in sets])
        _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, shared = np.repeat(np.arange(n), sizes), seen[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        owner, order = owner[shared], np.argsort(column, kind="stable")
        owner, column = owner[order], column[order]
        common = np.zeros((n, n), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLE_STEP):
            part = slice(*np.searchsorted(column, [start, start + SHINGLE_STEP]))
            held = np.zeros((n, SHINGLE_STEP), np.float32)
            held[owner[part], column[part] - start] = 1
            common += held @ held.T
        near = common >= similarity * (sizes[:, None] + sizes - common) - 1e-3
        np.fill_diagonal(near, False)
        if cell["low"].iloc[0] != cell["high"].iloc[0]:
            near &= cell["own"].to_numpy()[:, None] != cell["own"].to_numpy()
        label, before = keys.copy(), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(near, label, np.iinfo(np.int64).max).min(axis=1))
        return pd.DataFrame({"key": keys, "nearest": label, "links": near @ cell["copies"].to_numpy()})

    found = cells.groupBy("component", "low", "high").applyInPandas(verify, "key long, nearest long, links long")
    return stored(found, "shingle-links")
