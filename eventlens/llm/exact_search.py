"""Exact top-k search by exhaustive term-at-a-time accumulation.

A vector's non-zero components are its terms. Each shard of candidates holds one posting
list per term: the rows that have it and their weights. A query walks its own terms and
adds weight times weight into one dense score array, a slot per candidate; partition
selection then takes the best few, and a ranked window merges the shards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vector_grid import extent, search_grid, stack, usable_vectors

# Scores and weights stay below this size, the range of a long.
LONG_RANGE = 2.0**63


def integer_weights(vectors: DataFrame, scale: int) -> DataFrame:
    """Components turned into ``floor(scale * x)``."""
    return vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))


def top_k_by_terms(table: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest integer inner product for each query row.

    Weights are ``floor(scale * x)``; a weight or score beyond the range of a long raises an
    OverflowError. Returns ``query_id, rank, vec_id, score``; a row is never its own result. Vectors that are NULL or hold a
    NULL or non-finite component take no part, zero vectors do. Repeated ids count once.
    Missing trailing components count as zero. Ties rank the smaller id first; empty tables
    give an empty result.
    """
    candidates = integer_weights(usable_vectors(table, id_col, vector_col), scale)
    asked = integer_weights(usable_vectors(queries, id_col, vector_col), scale)
    (n_candidates, width), (n_asked, asked_width) = extent(candidates), extent(asked)
    width = max(width, asked_width)

    def score_cell(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, exact, asked_exact = shard["vec_id"].to_numpy(), stack(shard["vector"], width), stack(block["vector"], width)
        sizes = [np.abs(x).max(initial=0) for x in (exact, asked_exact)]
        if max(sizes) >= LONG_RANGE:
            raise OverflowError("a vector component times the scale leaves the range of a long")
        large = sizes[0] * sizes[1] * width >= LONG_RANGE / 2
        weights = exact.astype(np.int64)
        postings = [(rows := np.flatnonzero(column), column[rows]) for column in np.ascontiguousarray(weights.T)]
        asked_ids, found = block["vec_id"].to_numpy(), []
        for query_id, query in zip(asked_ids, asked_exact.astype(np.int64), strict=True):
            scores = np.zeros(len(ids), np.int64)
            for term in np.flatnonzero(query):
                rows, weight = postings[term]
                scores[rows] += query[term] * weight
            others = ids != query_id
            if large:
                _check_range(exact[others], query.astype(float))
            best = _largest(scores[others], k)
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[others][best], "score": scores[others][best]}))
        return pd.concat(found)

    return search_grid(candidates, n_candidates, asked, n_asked, k, score_cell, "long")


def _check_range(weights: np.ndarray, query: np.ndarray) -> None:
    """Raises an error if an inner product may not fit a long, rounding included.

    Sums of longs wrap around, so a product that fits is exact whatever its partial sums were.
    """
    rounding = np.abs(weights) @ np.abs(query) * (len(query) + 2) * 2.0**-52
    if (np.abs(weights @ query) + rounding >= LONG_RANGE).any():
        raise OverflowError("an inner product leaves the range of a long; use a smaller scale")


def _largest(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores, equal ones in order of place."""
    if len(scores) <= k:
        return np.arange(len(scores))
    bar = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > bar)
    return np.concatenate([above, np.flatnonzero(scores == bar)[: k - len(above)]])
