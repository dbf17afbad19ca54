"""Approximate nearest neighbours over randomly rotated one-bit codes.

Every vector is scaled to unit length, filled up with zeros, rotated by one random
orthogonal matrix and kept as the signs of its coordinates, packed into bits, with two
scalars: its length and the cosine between the rotated vector and its code. From these the inner product with a query
is estimated without the vector, and the cosine also bounds the error of the estimate.
Only vectors whose upper bound reaches a query's current k-th best score are scored
exactly, so the result misses a neighbour only where an error exceeds its bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.vector_grid import extent, search_grid, stack, usable_vectors

# Bits per component; four halve the error of one, for half a byte.
CODE_BITS = 4
# Standard deviations that an error bound spans; 2.5 leaves about 1 neighbour in 200 outside.
BOUND_WIDTH = 2.5
# Times k candidates with the highest estimates are scored first, to find a query's bar.
FIRST_LOOK = 4
QUERY_STEP = 256


@lru_cache(maxsize=4)
def rotation(width: int, seed: int) -> np.ndarray:
    """The rows of a random orthogonal matrix that vectors filled up with zeros meet; the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width * CODE_BITS, width)))
    return (q * np.sign(np.diag(r))).T


def encode(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and code cosines of non-zero vectors."""
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]) @ rotation(vectors.shape[1], seed)
    return np.packbits(turned > 0, axis=1), length, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def build_codes(vectors: DataFrame, width: int, seed: int) -> DataFrame:
    """The index: each vector with its packed code and correction scalars."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                code, length, cosine = encode(stack(batch["vector"], width), seed)
                yield batch.assign(code=[row.tobytes() for row in code], length=length, cosine=cosine)

    return vectors.mapInPandas(run, "vec_id long, vector array<double>, code binary, length double, cosine double")


def nearest_by_codes(table: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7) -> DataFrame:
    """The ``k`` rows of ``table`` with the largest inner product for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``; a row is never its own neighbour. Vectors
    that are NULL, zero, or hold a NULL or non-finite component take no part. Repeated ids
    count once. Vectors of unequal length are compared as if filled up with zeros. Ties
    rank the smaller id first; empty tables give an empty result.
    """
    not_zero = F.exists("vector", lambda x: x != 0)
    candidates = usable_vectors(table, id_col, vector_col).where(not_zero)
    asked = usable_vectors(queries, id_col, vector_col).where(not_zero)
    (n_candidates, width), (n_asked, asked_width) = extent(candidates), extent(asked)
    width = max(width, asked_width, 1)
    bits = width * CODE_BITS

    def score_cell(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        ids, vectors = shard["vec_id"].to_numpy(), stack(shard["vector"], width)
        packed = np.frombuffer(b"".join(shard["code"]), np.uint8).reshape(len(shard), -1)
        signs = np.unpackbits(packed, axis=1, count=bits).astype(np.float32) * 2 - 1
        length, cosine = shard["length"].to_numpy(), np.minimum(shard["cosine"].to_numpy(), 1.0)
        scale = (length / (cosine * np.sqrt(bits))).astype(np.float32)
        slack = (length * np.sqrt(1 - cosine**2) / cosine * BOUND_WIDTH / np.sqrt(bits - 1) + 1e-5 * length).astype(np.float32)
        found = []
        for start in range(0, len(block), QUERY_STEP):
            part = block.iloc[start : start + QUERY_STEP]
            found.append(_search(part["vec_id"].to_numpy(), stack(part["vector"], width), ids, vectors, signs, scale, slack, k, seed))
        return pd.concat(found)

    return search_grid(build_codes(candidates, width, seed), n_candidates, asked, n_asked, k, score_cell, "double")


def _search(query_ids, queries, ids, vectors, signs, scale, slack, k, seed) -> pd.DataFrame:
    """The best ``k`` pairs of each query in one shard, scored exactly; ``ids`` are sorted."""
    estimate = ((queries @ rotation(queries.shape[1], seed)).astype(np.float32) @ signs.T) * scale
    own = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    itself = np.flatnonzero(ids[own] == query_ids)
    estimate[itself, own[itself]] = -np.inf
    look = min(FIRST_LOOK * k, len(ids))
    likely = np.argpartition(estimate, len(ids) - look, axis=1)[:, len(ids) - look :]
    found = []
    for i, query in enumerate(queries):
        near = likely[i][np.isfinite(estimate[i, likely[i]])]
        score = (vectors[near] * query).sum(axis=1)
        if len(near) >= k:
            bar = np.partition(score, len(score) - k)[len(score) - k]
            upper = estimate[i] + slack * np.float32(np.linalg.norm(query))
            upper[near] = -np.inf
            more = np.flatnonzero(upper >= bar)
            near, score = np.append(near, more), np.append(score, (vectors[more] * query).sum(axis=1))
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[near[best]], score[best]))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))
