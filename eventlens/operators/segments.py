"""Customer segmentation: z-scores, k-means with restarts, elbow choice and named segments.

The per-buyer features stay distributed. Scaling uses two aggregates (mean and
population deviation, a zero deviation replaced by 1). K-means uses k-means++ starts and
Lloyd iterations expressed as aggregations (:mod:`eventlens.operators.kmeans`); the
start with the lowest within-cluster sum of squares wins. The scaled points are
repartitioned by user (one partition per core of the cluster by default) and
checkpointed once; the fits of every k share each pass over them. Random draws are
hashes of the user, so the partitioning does not change the fit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.columns import SEGMENT_NAMES
from eventlens.operators import kmeans
from eventlens.operators.aggregates import user_features
from eventlens.session import checkpoint_root

FEATURES = ("purchase_frequency", "total_spent")
SEED = 42
MAX_ITER = 300


@dataclass
class Scaling:
    means: dict[str, float]
    deviations: dict[str, float]


@dataclass
class Fit:
    k: int
    result: kmeans.KMeansResult
    scaling: Scaling
    points: DataFrame

    @property
    def inertia(self) -> float:
        return self.result.inertia


def scaling_of(features: DataFrame, cols: Sequence[str] = FEATURES) -> Scaling:
    """Mean and population deviation of each feature (a zero deviation becomes 1)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = features.agg(*aggs).first()
    means = {c: row[f"m_{c}"] or 0.0 for c in cols}
    devs = {c: (row[f"s_{c}"] or 1.0) if (row[f"s_{c}"] or 0.0) != 0.0 else 1.0 for c in cols}
    return Scaling(means, devs)


def standardize_features(features: DataFrame, cols: Sequence[str] = FEATURES, scaling: Scaling | None = None) -> DataFrame:
    """Adds ``<col>_z = (col - mean) / deviation`` for each feature."""
    s = scaling or scaling_of(features, cols)
    return features.withColumns(
        {f"{c}_z": (F.col(c).cast("double") - F.lit(s.means[c])) / F.lit(s.deviations[c]) for c in cols}
    )


def _z_cols(cols: Sequence[str]) -> list[str]:
    return [f"{c}_z" for c in cols]


def _points(features: DataFrame, cols: Sequence[str], scaling: Scaling, partitions: int) -> DataFrame:
    checkpoint_root(features.sparkSession)
    scaled = standardize_features(features, cols, scaling)
    fixed = scaled.repartition(partitions, "user_id").sortWithinPartitions("user_id")
    return fixed.checkpoint(eager=True)


def _require_distinct_points(points: DataFrame, cols: Sequence[str], k: int) -> None:
    distinct = points.select(*cols).distinct().limit(k).count()
    if distinct < k:
        raise ValueError(f"k-means needs at least {k} distinct feature points, found {distinct}")


def fit_many(
    features: DataFrame,
    ks: Sequence[int],
    n_init: int = 10,
    seed: int = SEED,
    max_iter: int = MAX_ITER,
    cols: Sequence[str] = FEATURES,
    partitions: int | None = None,
) -> dict[int, Fit]:
    """Best of ``n_init`` k-means++ starts for every k, sharing one checkpointed point set.

    Fits are remembered per session for the same input plan, input files and settings,
    so the jobs that describe one segmentation (assignments, profiles, names, centres)
    share a single fit.
    """
    partitions = partitions or features.sparkSession.sparkContext.defaultParallelism
    key = _input_key(features, (tuple(cols), n_init, seed, max_iter, partitions))
    cached = _FITS.get(key, {})
    missing = [k for k in ks if k not in cached]
    if missing:
        scaling = scaling_of(features, cols)
        points = _points(features, cols, scaling, partitions)
        z = _z_cols(cols)
        _require_distinct_points(points, z, max(missing))
        seeds = [seed + i for i in range(n_init)]
        results = kmeans.fit_kmeans_many(points, z, missing, seeds, max_iter=max_iter)
        cached = {**cached, **{k: Fit(k, results[k], scaling, points) for k in missing}}
        _FITS[key] = cached
        while len(_FITS) > _FITS_KEPT:
            del _FITS[next(iter(_FITS))]
    return {k: cached[k] for k in ks}


# Fits of this session by input; the oldest go first.
_FITS: dict[tuple, dict[int, Fit]] = {}
_FITS_KEPT = 8


def _input_key(features: DataFrame, settings: tuple) -> tuple:
    """Identity of a feature plan: session, plan hash, input files and their change times."""
    context = features.sparkSession.sparkContext
    stamps = []
    for uri in sorted(features.inputFiles()):
        path = context._jvm.org.apache.hadoop.fs.Path(context._jvm.java.net.URI(uri))
        status = path.getFileSystem(context._jsc.hadoopConfiguration()).getFileStatus(path)
        stamps.append((uri, status.getModificationTime(), status.getLen()))
    return (context.applicationId, features.semanticHash(), tuple(stamps), settings)


def kmeans_fit(features: DataFrame, k: int = 5, n_init: int = 10, seed: int = SEED, **kw) -> Fit:
    return fit_many(features, [k], n_init=n_init, seed=seed, **kw)[k]


def _canonical_order(fit: Fit) -> list[int]:
    """Cluster ids ordered by their mean, so numbering does not depend on the run."""
    means = fit.result.means
    return sorted(range(len(means)), key=lambda i: tuple(means[i]))


def assignments(fit: Fit, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Every feature user with its ``cluster``, numbered by ascending cluster mean."""
    order = _canonical_order(fit)
    centres = [fit.result.centres[i] for i in order]
    return kmeans.assign(fit.points, _z_cols(cols), centres).select("user_id", *cols, "cluster")


def inertia_curve(fits: dict[int, Fit]) -> DataFrame:
    """``(k, inertia)`` of the best fit per k."""
    any_fit = next(iter(fits.values()))
    rows = [(int(k), float(f.inertia)) for k, f in sorted(fits.items())]
    return any_fit.points.sparkSession.createDataFrame(rows, "k int, inertia double")


def choose_k(curve: DataFrame) -> DataFrame:
    """Elbow of the curve: the point farthest from the chord between the first and last k.

    Inertias are truncated to integers first; ties go to the smallest k.
    """
    y = F.col("inertia").cast("long")
    pts = curve.select(F.col("k").cast("int").alias("k"), y.alias("inertia"))
    whole = Window.partitionBy()
    first = F.min_by(F.struct("k", "inertia"), "k").over(whole)
    last = F.max_by(F.struct("k", "inertia"), "k").over(whole)
    pts = pts.withColumn("_a", first).withColumn("_b", last)
    dk = (F.col("_b.k") - F.col("_a.k")).cast("double")
    dy = (F.col("_b.inertia") - F.col("_a.inertia")).cast("double")
    cross = F.abs((F.col("k") - F.col("_a.k")) * dy - (F.col("inertia") - F.col("_a.inertia")) * dk)
    pts = pts.withColumn("distance", cross / F.sqrt(dk * dk + dy * dy))
    rank = F.row_number().over(Window.orderBy(F.col("distance").desc(), F.col("k").asc()))
    return pts.select("k", "inertia", "distance", (rank == 1).alias("is_elbow"))


def cluster_profiles(assigned: DataFrame) -> DataFrame:
    """Size and unscaled mean features per cluster."""
    return assigned.groupBy("cluster").agg(
        F.avg(F.col("purchase_frequency").cast("double")).alias("avg_freq"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.count(F.lit(1)).cast("long").alias("count"),
    )


def name_segments(assigned: DataFrame, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """Adds ``customer_category``: clusters ranked by mean frequency, then mean spend, then id."""
    profiles = cluster_profiles(assigned)
    rank = F.row_number().over(Window.orderBy("avg_freq", "avg_spent", "cluster"))
    naming = profiles.select("cluster", F.element_at(F.array(*[F.lit(n) for n in names]), rank).alias("customer_category"))
    # One row per cluster: bounded by k, so it is broadcast.
    return assigned.join(F.broadcast(naming), "cluster").select(
        "user_id", "purchase_frequency", "total_spent", "cluster", "customer_category"
    )


def segment_counts(segments: DataFrame) -> DataFrame:
    return segments.groupBy("customer_category").agg(F.count(F.lit(1)).cast("long").alias("count"))


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("customer_category").agg(
        F.count(F.lit(1)).cast("long").alias("count"),
        F.avg(F.col("purchase_frequency").cast("double")).alias("avg_freq"),
        F.avg(F.col("total_spent").cast("double")).alias("avg_spent"),
        F.sum("total_spent").cast("decimal(30,2)").alias("total_revenue"),
    )


def segment_centroids(fit: Fit, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Fitted centres (cluster means) in original units: z-centre * deviation + mean."""
    s = fit.scaling
    means = fit.result.means
    rows = [
        (i, *[float(means[old][j]) * s.deviations[col] + s.means[col] for j, col in enumerate(cols)])
        for i, old in enumerate(_canonical_order(fit))
    ]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in cols)
    return fit.points.sparkSession.createDataFrame(rows, schema)


MODEL_SCHEMA = "customer_category string, center array<double>, mean array<double>, deviation array<double>"


def segment_model(fit: Fit, names: Sequence[str] = SEGMENT_NAMES, cols: Sequence[str] = FEATURES) -> DataFrame:
    """What it takes to name buyers later: per segment its centre, and the scaling of the features.

    Segments are named by ascending mean of the features, as :func:`name_segments` does.
    """
    mean, deviation = ([float(values[c]) for c in cols] for values in (fit.scaling.means, fit.scaling.deviations))
    centres = [[float(z) * d + m for z, d, m in zip(fit.result.means[i], deviation, mean, strict=True)] for i in _canonical_order(fit)]
    rows = [(name, centre, mean, deviation) for name, centre in zip(names, centres, strict=True)]
    return fit.points.sparkSession.createDataFrame(rows, MODEL_SCHEMA)


def score_segments(features: DataFrame, model: DataFrame, cols: Sequence[str] = FEATURES) -> DataFrame:
    """Every buyer with the name and centre of the nearest segment of a saved model.

    Nothing is fitted, and each buyer is judged alone, so any part of the buyers gets the
    same names. The model has one row per segment, so it is read into the plan.
    """
    choices = []
    for row in sorted(model.collect()):
        parts = [F.pow((F.col(c).cast("double") - row.center[i]) / row.deviation[i], F.lit(2)) for i, c in enumerate(cols)]
        centre = [F.lit(value) for value in row.center]
        choices.append(F.struct(sum(parts[1:], parts[0]).alias("distance"), F.lit(row.customer_category).alias("name"), F.array(*centre).alias("center")))
    nearest = features.withColumn("_nearest", F.array_min(F.array(*choices)))
    centres = [F.col("_nearest.center")[i].alias(name) for i, name in enumerate(("center_frequency", "center_spent"))]
    return nearest.select("user_id", *cols, F.col("_nearest.name").alias("customer_category"), *centres)


def kmeans_assign(features: DataFrame, k: int = 5, seed: int = SEED, n_init: int = 10) -> DataFrame:
    """Every feature user with its cluster from the best of ``n_init`` starts."""
    return assignments(kmeans_fit(features, k=k, n_init=n_init, seed=seed))


def inertia_curve_of(features: DataFrame, ks: Sequence[int] = range(2, 11), n_init: int = 10) -> DataFrame:
    """``(k, inertia)`` for each k, all k fitted together."""
    return inertia_curve(fit_many(features, list(ks), n_init=n_init))


def choose_k_of(features: DataFrame, ks: Sequence[int] = range(2, 11), n_init: int = 10) -> DataFrame:
    """The elbow rule applied to the inertia curve of ``features``."""
    return choose_k(inertia_curve_of(features, ks, n_init))


def segment_customers(events: DataFrame, k: int = 5, n_init: int = 10, names: Sequence[str] = SEGMENT_NAMES) -> DataFrame:
    """From raw events to a named segment for every buyer."""
    named = name_segments(kmeans_assign(user_features(events), k=k, n_init=n_init), names)
    return named.select("user_id", "purchase_frequency", "total_spent", "customer_category")
