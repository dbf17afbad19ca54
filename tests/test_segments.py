"""Segmentation: blob recovery, fit quality against NumPy k-means++, elbow rule, naming laws."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from eventlens.columns import SEGMENT_NAMES
from eventlens.operators import kmeans
from eventlens.operators import segments as seg
from eventlens.operators.aggregates import user_features
from eventlens.plans import segments as jobs
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table
from tests.compare import assert_same_rows, duck_rows

CENTRES = [(2, 10), (20, 200), (40, 500), (70, 900), (120, 2000)]


@pytest.fixture(scope="module")
def blobs(spark):
    rows, uid = [], 0
    for fx, sx in CENTRES:
        for df in (-1, 1):
            for ds in (-1, 1):
                rows.append((uid, fx + df, Decimal(sx + ds)))
                uid += 1
    return spark.createDataFrame(rows, "user_id long, purchase_frequency long, total_spent decimal(20,2)")


def test_blobs_are_recovered_and_named(blobs):
    fit = seg.kmeans_fit(blobs, k=5, n_init=3)
    assert abs(fit.inertia - 0.011656932) < 1e-6
    centres = sorted(tuple(r[1:]) for r in seg.segment_centroids(fit).collect())
    for got, want in zip(centres, CENTRES):
        assert np.allclose(got, want, rtol=1e-3)
    named = seg.name_segments(seg.assignments(fit))
    by_name = {r["customer_category"]: r["count"] for r in seg.segment_counts(named).collect()}
    assert by_name == {n: 4 for n in SEGMENT_NAMES}
    summary = {r["customer_category"]: r for r in seg.segment_summary(named).collect()}
    freqs = [summary[n]["avg_freq"] for n in SEGMENT_NAMES]
    assert freqs == sorted(freqs) and np.allclose(freqs, [c[0] for c in CENTRES])


def test_too_few_distinct_points_fail_clearly(spark):
    df = spark.createDataFrame([(i, 1, Decimal(1)) for i in range(10)], "user_id long, purchase_frequency long, total_spent decimal(20,2)")
    with pytest.raises(ValueError, match="distinct"):
        seg.kmeans_fit(df, k=5, n_init=1)


def test_elbow_rule_on_fixed_curve(spark):
    curve = spark.createDataFrame(
        list(zip(range(2, 11), [1000.0, 600.0, 350.0, 200.0, 170.0, 150.0, 135.0, 125.0, 120.0])), "k int, inertia double"
    )
    rows = seg.choose_k(curve).collect()
    assert [r["k"] for r in rows if r["is_elbow"]] == [5]


def _kmeans_pp(x, k, rng, iters=300):
    centres = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = np.min(((x[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
        centres.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(centres)
    for _ in range(iters):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if np.any(lab == j) else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
    return ((x - c[lab]) ** 2).sum()


def _z_points(folder):
    cols, rows = duck_rows(folder, jobs.STANDARDIZE_FEATURES_SQL)
    return {r[0]: (r[3], r[4]) for r in rows}


def test_assignment_quality_and_laws(spark, sf001):
    points = _z_points(sf001)
    x = np.array(list(points.values()))
    rng = np.random.default_rng(0)
    best = min(_kmeans_pp(x, 5, rng) for _ in range(10))
    assigned = {r["user_id"]: r["cluster"] for r in jobs.kmeans_assign(spark, sf001).collect()}
    assert set(assigned) == set(points)
    labels = np.array([assigned[u] for u in points])
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    inertia = sum(((x[labels == j] - x[labels == j].mean(0)) ** 2).sum() for j in range(5))
    assert inertia <= 1.02 * best
    seg._FITS.clear()
    again = {r["user_id"]: r["cluster"] for r in jobs.kmeans_assign(spark, sf001).collect()}
    assert again == assigned


def test_profiles_describe_the_partition(spark, sf001):
    profiles = jobs.cluster_profiles(spark, sf001).collect()
    _, rows = duck_rows(sf001, jobs.STANDARDIZE_FEATURES_SQL)
    n = len(rows)
    assert len(profiles) == 5 and sum(p["count"] for p in profiles) == n
    mean_freq = sum(r[1] for r in rows) / n
    assert abs(sum(p["avg_freq"] * p["count"] for p in profiles) / n - mean_freq) < 1e-9
    centroids = {r["cluster"]: r for r in jobs.segment_centroids(spark, sf001).collect()}
    for p in profiles:
        c = centroids[p["cluster"]]
        assert abs(c["purchase_frequency"] - p["avg_freq"]) <= 1e-3 * max(1.0, abs(p["avg_freq"]))


def test_inertia_curve_and_choice(spark, sf001):
    curve = {r["k"]: r["inertia"] for r in jobs.inertia_curve(spark, sf001).collect()}
    assert sorted(curve) == list(range(2, 11))
    x = np.array(list(_z_points(sf001).values()))
    rng = np.random.default_rng(1)
    for k in (2, 5, 10):
        best = min(_kmeans_pp(x, k, rng) for _ in range(10))
        assert curve[k] <= 1.02 * best
    choice = jobs.choose_k(spark, sf001).collect()
    assert sum(r["is_elbow"] for r in choice) == 1


def test_standardize_matches_sql(spark, sf001):
    assert_same_rows(jobs.standardize_features(spark, sf001), sf001, jobs.STANDARDIZE_FEATURES_SQL)


def test_event_level_segmentation(spark, sf001):
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    named = seg.segment_customers(events).collect()
    assert {r["customer_category"] for r in named} == set(SEGMENT_NAMES)
    assert named and set(r["user_id"] for r in named) == set(r["user_id"] for r in jobs.kmeans_assign(spark, sf001).collect())


def test_fit_does_not_depend_on_partitioning(spark, sf001):
    from eventlens.operators import aggregates

    features = aggregates.user_features(spark.read.parquet(f"{sf001}/shop_events.parquet"))
    a = seg.assignments(seg.fit_many(features, [5], n_init=3, partitions=3)[5])
    b = seg.assignments(seg.fit_many(features, [5], n_init=3, partitions=11)[5])
    assert {r["user_id"]: r["cluster"] for r in a.collect()} == {r["user_id"]: r["cluster"] for r in b.collect()}


def test_saved_model_scores_any_part_the_same_without_a_fit(spark, sf001, monkeypatch):
    whole = jobs.score_saved_segments(spark, sf001).collect()
    events = read_table(spark, sf001, "shop_events")
    features = user_features(events)
    assert {(r.user_id, r.purchase_frequency, r.total_spent) for r in whole} == {tuple(r) for r in features.collect()}
    centres = {(r.customer_category, r.center_frequency, r.center_spent) for r in whole}
    assert len({name for name, _, _ in centres}) == len(centres) <= 5

    # The nearest centre, in the scaling of the earlier events.
    early = user_features(events.where("event_time < TIMESTAMP_NTZ'2023-02-01 00:00:00'")).toPandas()
    scale = np.array([early.purchase_frequency.std(ddof=0), early.total_spent.astype(float).std(ddof=0)])
    path = scratch_path(spark, "test-model")
    jobs.save_segments(events.where("event_time < TIMESTAMP_NTZ'2023-02-01 00:00:00'"), path)
    monkeypatch.setattr(kmeans, "fit_kmeans_many", None)
    model = spark.read.parquet(path)
    saved = {r.customer_category: np.array(r.center) for r in model.collect()}
    assert set(saved) == set(SEGMENT_NAMES)
    for r in whole:
        away = {name: (((np.array([r.purchase_frequency, float(r.total_spent)]) - c) / scale) ** 2).sum() for name, c in saved.items()}
        assert away[r.customer_category] <= min(away.values()) * (1 + 1e-9) + 1e-12
    part = seg.score_segments(features.where("user_id % 7 = 1"), model).collect()
    assert part and set(part) <= set(whole)


def test_too_few_points_are_refused(spark, tmp_path):
    with pytest.raises(ValueError, match="at least 5 distinct"):
        jobs.save_segments(spark.createDataFrame([], "event_type string, user_id long, price decimal(10,2)"), f"{tmp_path}/model")


def test_fit_does_not_depend_on_other_calls_or_on_missing_ids(spark):
    # Ids beyond 2**53 differ only in digits that a float would lose.
    rows = [(2**60 + i, float(i % 37), float(i * i % 101)) for i in range(400)]
    points = spark.createDataFrame(rows, "user_id long, a double, b double")
    alone = kmeans.fit_kmeans(points, ["a", "b"], 5, [1, 2])
    assert kmeans.fit_kmeans_many(points, ["a", "b"], [3, 5, 9], [1, 2])[5] == alone
    draws = [kmeans._ids(pdf) for pdf in (kmeans._points(points, ["a"]).toPandas(), kmeans._points(points.unionByName(spark.createDataFrame([(None, 1.0, 1.0)], points.schema)), ["a"]).toPandas())]
    assert len(set(draws[0])) == 400 and len(set(draws[1])) == 401
