"""K-means with greedy k-means++ starts for several k at once, as Spark passes.

Every (k, seed) start advances together, and each step is one pass over the points: a
``mapInPandas`` task computes, with NumPy, the distances of its points to the centres
of every start and emits only small per-start partial results (cluster counts and sums,
or the best candidate draw of the task); a ``groupBy`` then combines the partials. So
the shuffle carries a few rows per task whatever the number of points, and only centre
coordinates reach the driver.

- Seeding (greedy k-means++): the first centre of each start is a uniform pick; for
  each next centre, ``trials`` candidates are drawn with probability proportional to
  the squared distance to the nearest chosen centre (exponential race: the point with
  the largest ``log(u) / d2`` wins), and the candidate that lowers the total squared
  distance most is kept.
- Lloyd iterations: each point is assigned to its nearest centre (ties to the lowest
  index) and per-cluster means become the new centres; a start stops when the total
  squared movement of its centres is at most ``tol`` times the mean feature variance,
  or after ``max_iter`` iterations. An empty cluster keeps its centre.
- Per k, the winner is the start with the lowest inertia against the means of its
  final partition; starts whose final partition has an empty cluster are discarded.

Random numbers are a hash of the point's id and the draw, so a rerun repeats every
choice whatever the partitioning.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The per-task functions travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOL = 1e-4
MAX_ITER = 300
# Stands for a missing id in the random draws.
_NULL_ID = 0x5DEECE66D
# Candidates per centre: the same for every k, so that a fit does not depend on the others.
TRIALS = 4
# Points per NumPy block, so the (starts x points x centres) distance block stays small.
_SLICE = 2048


@dataclass
class Restart:
    k: int
    seed: int
    centres: list[list[float]] = field(default_factory=list)
    done: bool = False
    iterations: int = 0


@dataclass
class KMeansResult:
    """The winning start: ``centres`` define the partition, ``means`` are its cluster means."""

    k: int
    centres: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    inertia: float
    seed: int


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on unsigned 64-bit integers."""
    with np.errstate(over="ignore"):
        z = x + np.uint64(0x9E3779B97F4A7C15)
        z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return z ^ (z >> np.uint64(31))


def _uniform(ids: np.ndarray, seed: int, step: int, trial: int) -> np.ndarray:
    """Uniform numbers in (0, 1), one per point id, for one draw of one start."""
    salt = _mix(np.array([seed * 1_000_003 + step * 1_009 + trial], dtype=np.uint64))[0]
    h = _mix(ids ^ salt)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _ids(pdf: pd.DataFrame) -> np.ndarray:
    return pdf["_id"].to_numpy(np.int64).view(np.uint64)


def _padded(restarts: Sequence[Restart], width: int, d: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres as (starts, width, d) with an (starts, width) mask of real centres."""
    c = np.zeros((len(restarts), width, d))
    mask = np.zeros((len(restarts), width), dtype=bool)
    for i, r in enumerate(restarts):
        n = len(r.centres)
        if n:
            c[i, :n] = np.asarray(r.centres, dtype=float)
            mask[i, :n] = True
    return c, mask


def _sq_dists(x: np.ndarray, c: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Squared distances (starts, points, width); masked centres are infinitely far."""
    d = ((x[None, :, None, :] - c[:, None, :, :]) ** 2).sum(-1)
    return np.where(mask[:, None, :], d, np.inf)


def _slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), _SLICE):
            yield pdf.iloc[start : start + _SLICE]


def _points(points: DataFrame, cols: Sequence[str]) -> DataFrame:
    # Without a NULL, ids stay whole numbers in pandas.
    ids = F.coalesce(F.col("user_id").cast("long"), F.lit(_NULL_ID))
    return points.select(ids.alias("_id"), *[F.col(c).cast("double") for c in cols])


def _sums_pass(points: DataFrame, cols: Sequence[str], restarts: Sequence[Restart], squares: bool) -> dict:
    width = max(len(r.centres) for r in restarts)
    c, mask = _padded(restarts, width, len(cols))
    names = list(cols)

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((len(restarts), width))
        s = np.zeros((len(restarts), width, len(names)))
        q = np.zeros((len(restarts), width, len(names)))
        for pdf in _slices(batches):
            x = pdf[names].to_numpy(dtype=float)
            if not len(x):
                continue
            nearest = _sq_dists(x, c, mask).argmin(-1)
            for i in range(len(restarts)):
                a = nearest[i]
                n[i] += np.bincount(a, minlength=width)
                for t in range(len(names)):
                    s[i, :, t] += np.bincount(a, weights=x[:, t], minlength=width)
                    q[i, :, t] += np.bincount(a, weights=x[:, t] * x[:, t], minlength=width)
        r_idx, j_idx = np.nonzero(n)
        out = {"r": r_idx.astype("int32"), "j": j_idx.astype("int32"), "n": n[r_idx, j_idx].astype("int64")}
        for t in range(len(names)):
            out[f"s{t}"] = s[r_idx, j_idx, t]
            out[f"q{t}"] = q[r_idx, j_idx, t]
        yield pd.DataFrame(out)

    schema = "r int, j int, n long, " + ", ".join(f"s{t} double, q{t} double" for t in range(len(names)))
    rows = _points(points, cols).mapInPandas(partials, schema)
    aggs = [F.sum("n").alias("n")] + [F.sum(f"s{t}").alias(f"s{t}") for t in range(len(names))]
    if squares:
        aggs += [F.sum(f"q{t}").alias(f"q{t}") for t in range(len(names))]
    return {(row["r"], row["j"]): row for row in rows.groupBy("r", "j").agg(*aggs).collect()}


def _draw_pass(points: DataFrame, cols: Sequence[str], restarts: Sequence[Restart], step: int, trials: int) -> dict:
    """The winning point of every (start, draw) exponential race."""
    names, draws = list(cols), 1 if step == 0 else trials
    width = max(1, step)
    c, mask = _padded(restarts, width, len(names))

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best_key = np.full((len(restarts), draws), -np.inf)
        best_x = np.zeros((len(restarts), draws, len(names)))
        for pdf in _slices(batches):
            x = pdf[names].to_numpy(dtype=float)
            if not len(x):
                continue
            ids = _ids(pdf)
            d2 = _sq_dists(x, c, mask).min(-1) if step else np.ones((len(restarts), len(x)))
            for i, r in enumerate(restarts):
                for t in range(draws):
                    u = _uniform(ids, r.seed, step, t)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2[i] > 0, np.log(u) / d2[i], -np.inf) if step else u
                    b = int(np.argmax(key))
                    if key[b] > best_key[i, t]:
                        best_key[i, t], best_x[i, t] = key[b], x[b]
        r_idx, t_idx = np.nonzero(np.isfinite(best_key))
        out = {"r": r_idx.astype("int32"), "t": t_idx.astype("int32"), "key": best_key[r_idx, t_idx]}
        for k in range(len(names)):
            out[f"x{k}"] = best_x[r_idx, t_idx, k]
        yield pd.DataFrame(out)

    schema = "r int, t int, key double, " + ", ".join(f"x{k} double" for k in range(len(names)))
    rows = _points(points, cols).mapInPandas(partials, schema)
    point = F.array(*[F.col(f"x{k}") for k in range(len(names))])
    picks = rows.groupBy("r", "t").agg(F.max_by(point, "key").alias("p")).collect()
    return {(row["r"], row["t"]): [float(v) for v in row["p"]] for row in picks}


def _potential_pass(points: DataFrame, cols: Sequence[str], restarts: Sequence[Restart], candidates: dict) -> dict:
    """Total squared distance of every start if each candidate were added."""
    names = list(cols)
    c, mask = _padded(restarts, max(len(r.centres) for r in restarts), len(names))
    draws = max(t for _, t in candidates) + 1
    cand = np.zeros((len(restarts), draws, len(names)))
    cmask = np.zeros((len(restarts), draws), dtype=bool)
    for (i, t), p in candidates.items():
        cand[i, t], cmask[i, t] = p, True

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(restarts), draws))
        for pdf in _slices(batches):
            x = pdf[names].to_numpy(dtype=float)
            if not len(x):
                continue
            d2 = _sq_dists(x, c, mask).min(-1)
            dc = _sq_dists(x, cand, cmask)
            total += np.minimum(d2[:, :, None], dc).sum(1)
        r_idx, t_idx = np.nonzero(cmask)
        yield pd.DataFrame({"r": r_idx.astype("int32"), "t": t_idx.astype("int32"), "v": total[r_idx, t_idx]})

    rows = _points(points, cols).mapInPandas(partials, "r int, t int, v double")
    return {(row["r"], row["t"]): row["v"] for row in rows.groupBy("r", "t").agg(F.sum("v").alias("v")).collect()}


def _seed(points: DataFrame, cols: Sequence[str], restarts: list[Restart], trials: int) -> None:
    for step in range(max(r.k for r in restarts)):
        open_ = [r for r in restarts if len(r.centres) < r.k]
        picks = _draw_pass(points, cols, open_, step, trials)
        if step == 0:
            for i, r in enumerate(open_):
                r.centres.append(picks[(i, 0)])
            continue
        pots = _potential_pass(points, cols, open_, picks)
        for i, r in enumerate(open_):
            options = sorted((pots[(i, t)], t) for (j, t) in picks if j == i)
            r.centres.append(picks[(i, options[0][1])] if options else list(r.centres[-1]))


def fit_kmeans(points: DataFrame, cols: Sequence[str], k: int, seeds: Sequence[int], max_iter: int = MAX_ITER, tol: float = TOL) -> KMeansResult:
    """Best of one greedy k-means++ start per seed; ``points`` should be checkpointed."""
    return fit_kmeans_many(points, cols, [k], seeds, max_iter, tol)[k]


def fit_kmeans_many(
    points: DataFrame,
    cols: Sequence[str],
    ks: Sequence[int],
    seeds: Sequence[int],
    max_iter: int = MAX_ITER,
    tol: float = TOL,
) -> dict[int, KMeansResult]:
    """Best start per k for several k at once: every pass serves every (k, seed) start.

    ``points`` needs ``user_id`` (the draw's hash input) and the feature ``cols``.
    """
    restarts = [Restart(k=k, seed=s) for k in ks for s in seeds]
    _seed(points, cols, restarts, TRIALS)
    # Convergence threshold relative to the data's spread, as the mean feature variance.
    variances = points.agg(*[F.var_pop(c).alias(c) for c in cols]).first()
    tol = tol * (sum(variances[c] or 0.0 for c in cols) / len(cols) or 1.0)
    for _ in range(max_iter):
        active = [r for r in restarts if not r.done]
        if not active:
            break
        sums = _sums_pass(points, cols, active, squares=False)
        for i, r in enumerate(active):
            shift, new = 0.0, []
            for j, old in enumerate(r.centres):
                row = sums.get((i, j))
                c = [row[f"s{t}"] / row["n"] for t in range(len(cols))] if row else old
                # Total squared movement of all centres, compared with the threshold.
                shift += sum((a - b) ** 2 for a, b in zip(c, old))
                new.append(c)
            r.centres, r.iterations = new, r.iterations + 1
            r.done = shift <= tol
    sums = _sums_pass(points, cols, restarts, squares=True)
    return {k: _best(sums, cols, [(i, r) for i, r in enumerate(restarts) if r.k == k], k) for k in ks}


def _best(sums: dict, cols: Sequence[str], restarts: list[tuple[int, Restart]], k: int) -> KMeansResult:
    best: KMeansResult | None = None
    for i, r in restarts:
        rows = [sums.get((i, j)) for j in range(k)]
        if any(row is None for row in rows):
            continue
        means = [[row[f"s{t}"] / row["n"] for t in range(len(cols))] for row in rows]
        inertia = sum(
            max(0.0, row[f"q{t}"] - row["n"] * mean[t] * mean[t]) for row, mean in zip(rows, means) for t in range(len(cols))
        )
        # Ties within a relative 1e-9 go to the earlier seed.
        if best is None or inertia < best.inertia * (1 - 1e-9):
            best = KMeansResult(k, [list(c) for c in r.centres], means, [row["n"] for row in rows], inertia, r.seed)
    if best is None:
        raise ValueError(f"no start produced {k} non-empty clusters")
    return best


def _sq_dist_col(cols: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def assign(points: DataFrame, cols: Sequence[str], centres: Sequence[Sequence[float]], name: str = "cluster") -> DataFrame:
    """Adds the index of the nearest centre (ties to the lowest index), as a column expression."""
    dists = [_sq_dist_col(cols, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    idx = None
    for j, d in enumerate(dists):
        idx = F.when(d == best, F.lit(j)) if idx is None else idx.when(d == best, F.lit(j))
    return points.withColumn(name, idx.cast("int"))
