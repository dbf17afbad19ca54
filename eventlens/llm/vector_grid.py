"""Meets a set of query vectors with all candidate vectors in bounded blocks.

Candidates are dealt over shards and queries over blocks, both of bounded size. Each
(shard, block) cell is one group: a search scores it on its own and returns the best few
candidates of each query, which a ranked window merges. No task ever holds more than one
cell, however large the table is.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 4_096


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector)`` with one row per id.

    Rows with a NULL id, a NULL vector, or a NULL or non-finite component are left out.
    Rows that repeat an id count as one vector, the smallest in array order.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (
        table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
        .where(finite)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def extent(vectors: DataFrame) -> tuple[int, int]:
    """Number of vectors and the longest vector's length."""
    rows, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    return rows, width or 0


def stack(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of one matrix, shorter ones filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def search_grid(
    candidates: DataFrame,
    n_candidates: int,
    queries: DataFrame,
    n_queries: int,
    k: int,
    score_cell: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    score_type: str,
) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id, rank, vec_id, score``.

    ``score_cell`` gets a shard of candidates and a block of queries, each sorted by
    ``vec_id``, and returns at least the ``k`` best pairs of each query in that shard.
    Equal scores rank the smaller ``vec_id`` first.
    """
    slots = candidates.sparkSession.sparkContext.defaultParallelism
    shards = max(-(-n_candidates // SHARD_ROWS), min(slots, -(-n_candidates // 1024)), 1)
    blocks = max(-(-n_queries // BLOCK_ROWS), 1)
    left = candidates.select(
        "*", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    right = queries.select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    )

    def cell(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or block.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return score_cell(shard.sort_values("vec_id", ignore_index=True), block.sort_values("vec_id", ignore_index=True))

    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInPandas(cell, f"query_id long, vec_id long, score {score_type}")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
