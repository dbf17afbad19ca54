"""Compresses vectors to one byte per part by k-means codebooks.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks are learnt by rounds of assigning all parts
and moving each entry to the mean of its parts. From the second round on, most parts need no
search: each is stored with its closest entries, a lower bound for the distance of each, and
one outer bound for all others. When entries have moved, the bounds are lowered by how far;
only entries whose bound does not exceed the distance to the part's own entry are measured
again, in whole numbers, so that ties are broken exactly. How many entries are kept adapts
to how many the last round had to look at.

Vectors stay in stored tables. Only the codebooks and the sums that they are made from reach
Spark's driver, and their size does not depend on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, ByteType, IntegerType, LongType, StructField, StructType

from eventlens.session import stored

# Larger components, in units of 1 / scale, could leave the range of exact arithmetic.
LARGEST = 2**20
# One entry of so many is kept with every part at first; adapting leaves a few at least.
KEPT_SHARE = 8
LEAST_KEPT = 3
# Share of the parts that the kept entries should serve.
SERVED = 0.99
BATCH_ROWS = 4_096
FAR = np.iinfo(np.int32).max


def whole_vectors(table: DataFrame, id_cols: Sequence[str], vector_col: str, scale: int, positions: int) -> DataFrame:
    """``row``, the id columns, and ``whole``, the vector in whole units of ``1 / scale``.

    Rows whose vector is NULL or has a NULL or non-finite component are left out. Vectors
    are filled up with zeros to the longest one's length and to equal parts.
    """
    vectors = table.select(F.struct(*[F.col(c) for c in id_cols]).alias("row"), F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = vectors.where(F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    longest = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(-(-longest // positions), 1) * positions
    message = F.lit(f"a vector component is too large to be coded in units of 1/{scale}")

    def unit(x):
        return F.when(F.abs(x) * scale < LARGEST, F.floor(x * scale).cast("int")).otherwise(F.raise_error(message).cast("int"))

    filled = F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(length) - F.size("vector")))
    return vectors.select("row", F.transform(filled, unit).alias("whole"))


class Assigner:
    """Finds the nearest entry of one codebook for many parts, afresh or from bounds.

    ``nearest`` holds each part's closest entries, its own first, and ``bounds`` a lower
    bound in whole units for the distance to each, with the one for all others last.
    """

    def __init__(self, entries: np.ndarray, before: np.ndarray | None, kept: int) -> None:
        self.entries, self.kept = entries.astype(np.float64), kept
        if before is not None:
            self.moved = np.ceil(np.sqrt(((entries - before) ** 2).sum(axis=1))).astype(np.int32)

    def search(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``nearest`` and ``bounds`` from the distances to all entries."""
        k = len(self.entries)
        squares = (parts**2).sum(axis=1)[:, None] - 2 * parts @ self.entries.T + (self.entries**2).sum(axis=1)
        # Squares are whole numbers; the entry's number added to them breaks ties.
        keys = squares.astype(np.int64) * k + np.arange(k)
        count = min(self.kept + 1, k)
        keys = np.sort(np.partition(keys, count - 1, axis=1)[:, :count], axis=1)
        bounds = np.full((len(parts), self.kept + 1), FAR)
        bounds[:, :count] = np.sqrt(keys // k)
        return keys[:, : self.kept] % k, bounds

    def update(self, parts: np.ndarray, nearest: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """New ``nearest`` and ``bounds``, and how many entries each part had to look at."""
        k, stored_entries = len(self.entries), nearest.shape[1]
        lowered = np.append(bounds[:, :-1] - self.moved[nearest], bounds[:, -1:] - self.moved.max(), axis=1)
        own = ((parts - self.entries[nearest[:, 0]]) ** 2).sum(axis=1)
        doubtful = np.maximum(lowered, 0).astype(np.float64) ** 2 <= own[:, None]
        doubtful[:, 0] = True
        searched = doubtful[:, -1] & (stored_entries < k)
        last = stored_entries - 1 - doubtful[:, -2::-1].argmax(axis=1)
        looked = np.where(searched, k, last + 1)

        # Measure the entries in doubt; all others are farther away than the part's own.
        part, place = np.nonzero(doubtful[:, :-1] & ~searched[:, None])
        entry = nearest[part, place]
        squares = ((parts[part] - self.entries[entry]) ** 2).sum(axis=1).astype(np.int64)
        lowered[part, place] = np.sqrt(squares)
        keys = np.full(nearest.shape, np.iinfo(np.int64).max)
        keys[part, place] = squares * k + entry
        rank = lowered[:, :-1].copy()
        rank[np.arange(len(parts)), keys.argmin(axis=1)] = np.iinfo(rank.dtype).min
        order = np.argsort(rank, axis=1, kind="stable")
        nearest = np.take_along_axis(nearest, order, axis=1)[:, : self.kept]
        inner = np.take_along_axis(lowered[:, :-1], order, axis=1)
        # Entries that are no longer kept fall under the outer bound.
        outer = np.append(inner[:, self.kept :], lowered[:, -1:], axis=1).min(axis=1, keepdims=True)
        bounds = np.append(inner[:, : self.kept], outer, axis=1)
        if searched.any():
            nearest[searched], bounds[searched] = self.search(parts[searched])
        return nearest, bounds, looked


def _lists(values: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel()))


def _matrix(lists: pa.ListArray, *shape: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), *shape)


def assign(vectors: DataFrame, codebooks: np.ndarray, before: np.ndarray | None = None, kept_before: int = 0, kept: int = 1) -> DataFrame:
    """All vectors with the nearest entries of their parts, and a row of sums from every task.

    ``codebooks`` has the entries of every position. With ``before``, the codebooks that
    ``vectors`` were last assigned by, the bounds stored then are used. Rows of sums have no
    ``whole``: they hold per position and entry the added components of its parts and their
    number, then per position how many parts had to look at how many entries.
    """
    positions, k, width = codebooks.shape
    schema = StructType([StructField("row", vectors.schema["row"].dataType), StructField("whole", ArrayType(IntegerType())), StructField("nearest", ArrayType(ByteType()))])
    schema = schema.add("bounds", ArrayType(IntegerType())).add("code", BinaryType()).add("error", LongType()).add("sums", ArrayType(LongType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assigners = [Assigner(codebooks[p], None if before is None else before[p], kept) for p in range(positions)]
        sums = np.zeros((positions, k, width + 1), np.int64)
        looks = np.zeros((positions, k + 1), np.int64)
        last = None
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                last = rows = batch.slice(start, BATCH_ROWS)
                n = len(rows)
                whole = _matrix(rows["whole"], positions, width).astype(np.float64)
                nearest, bounds = np.empty((n, positions, kept), np.uint8), np.empty((n, positions, kept + 1), np.int32)
                error = np.zeros(n)
                if before is not None:
                    old_nearest = _matrix(rows["nearest"], positions, kept_before).view(np.uint8)
                    old_bounds = _matrix(rows["bounds"], positions, kept_before + 1).astype(np.int64)
                for p, assigner in enumerate(assigners):
                    if before is None:
                        nearest[:, p], bounds[:, p] = assigner.search(whole[:, p])
                    else:
                        nearest[:, p], bounds[:, p], looked = assigner.update(whole[:, p], old_nearest[:, p], old_bounds[:, p])
                        looks[p] += np.bincount(looked, minlength=k + 1)
                    own = nearest[:, p, 0]
                    error += ((whole[:, p] - assigner.entries[own]) ** 2).sum(axis=1)
                    for j in range(width):
                        sums[p, :, j] += np.bincount(own, whole[:, p, j], k).astype(np.int64)
                    sums[p, :, width] += np.bincount(own, minlength=k)
                code = pa.array([row.tobytes() for row in nearest[:, :, 0]], pa.binary())
                columns = [_lists(nearest.reshape(n, -1).view(np.int8)), _lists(bounds.reshape(n, -1)), code, pa.array(error.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([rows["row"], rows["whole"], *columns, pa.nulls(n, pa.list_(pa.int64()))], names=schema.names)
        if last is not None:
            total = np.concatenate([sums.ravel(), looks.ravel()])[None]
            empty = [pa.nulls(1, kind) for kind in (last["row"].type, pa.list_(pa.int32()), pa.list_(pa.int8()), pa.list_(pa.int32()), pa.binary(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*empty, _lists(total)], names=schema.names)

    return vectors.mapInArrow(run, schema)


def _moved(assigned: DataFrame, codebooks: np.ndarray, kept: int) -> tuple[np.ndarray, int]:
    """The codebooks moved to the means of their parts, and how many entries to keep next."""
    positions, k, width = codebooks.shape
    summed = assigned.where(F.col("sums").isNotNull()).select(F.posexplode("sums").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n"))
    total = np.zeros(positions * k * (width + 1) + positions * (k + 1), np.int64)
    for row in summed.collect():  # as many rows as the codebooks have numbers
        total[row["at"]] = row["n"]
    sums = total[: positions * k * (width + 1)].reshape(positions, k, width + 1)
    looks = total[positions * k * (width + 1) :].reshape(positions, k + 1).sum(axis=0)
    count = sums[:, :, width:]
    moved = np.where(count > 0, sums[:, :, :width] // np.maximum(count, 1), codebooks)
    if looks.any():
        kept = min(kept, max(int(np.searchsorted(np.cumsum(looks), SERVED * looks.sum())), LEAST_KEPT))
    return moved, kept


def compress_vectors(
    table: DataFrame,
    id_cols: Sequence[str] = ("vec_id",),
    vector_col: str = "embedding",
    scale: int = 256,
    positions: int = 16,
    entries: int = 64,
    rounds: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks as an array of position, entry and component.

    The codes have the columns ``id_cols``, then ``code``, one byte per part, and ``error``,
    the squared distance in units of ``1 / scale`` between the vector and what its code
    stands for. Codebooks (of at most 256 ``entries``) start as the parts of the vectors
    that come first by ``id_cols``; with fewer vectors they have fewer entries. Equally near
    entries go to the smaller number, and entries without parts stay where they are.

    Rows whose vector is NULL or has a NULL or non-finite component are left out; rows that
    repeat are coded each. Shorter vectors are filled up with zeros. Components of
    ``LARGEST / scale`` or more raise an error. Only the named columns are read.
    """
    whole = whole_vectors(table, id_cols, vector_col, scale, positions)
    first = whole.orderBy("row", "whole").limit(entries).select("whole").collect()
    if not first:
        return whole.select("row.*", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((positions, 0, 1), np.int64)
    codebooks = np.array([row["whole"] for row in first]).reshape(len(first), positions, -1).transpose(1, 0, 2)
    kept = min(max(len(first) // KEPT_SHARE, LEAST_KEPT), len(first))
    state, before, kept_before = whole, None, 0
    for _ in range(rounds):
        assigned = stored(assign(state, codebooks, before, kept_before, kept), "vector-codes")
        before, kept_before = codebooks, kept
        codebooks, kept = _moved(assigned, codebooks, kept)
        state = assigned.where(F.col("whole").isNotNull()).select("row", "whole", "nearest", "bounds")
    final = assign(state, codebooks, before, kept_before, 1)
    return stored(final.where(F.col("whole").isNotNull()).select("row.*", "code", "error"), "vector-codes"), codebooks
