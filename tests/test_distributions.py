"""Distribution jobs: DuckDB comparisons, rank checks of the sketches and small fixtures."""

from __future__ import annotations

import numpy as np
import pytest

from eventlens.operators import distributions as dist
from eventlens.operators.quantiles import exact_quantiles, order_statistics, value_counts
from eventlens.plans import distributions as jobs
from tests.compare import assert_same_rows, duck_rows

CASES = {
    "price_describe": (jobs.price_describe, jobs.PRICE_DESCRIBE_SQL),
    "price_box_stats": (jobs.price_box_stats, jobs.PRICE_BOX_STATS_SQL),
    "banded_price_box_stats": (jobs.banded_price_box_stats, jobs.BANDED_PRICE_BOX_STATS_SQL),
    "basket_box_stats": (jobs.basket_box_stats, jobs.BASKET_BOX_STATS_SQL),
    "price_outliers": (jobs.price_outliers, jobs.PRICE_OUTLIERS_SQL),
    "numeric_histograms": (jobs.numeric_histograms, jobs.NUMERIC_HISTOGRAMS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distribution_matches_sql(spark, data_root, name, folder_name):
    job, sql = CASES[name]
    folder = f"{data_root}/{folder_name}"
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "job,values_sql",
    [
        (jobs.approx_price_quartiles, "SELECT CAST(price AS DOUBLE) FROM shop_events WHERE event_type = 'purchase' AND price IS NOT NULL"),
        (
            jobs.approx_basket_quartiles,
            "SELECT CAST(sum(price) AS DOUBLE) / count(price) FROM shop_events WHERE event_type = 'purchase' "
            "GROUP BY user_id HAVING count(price) > 0",
        ),
    ],
)
def test_sketch_quartiles_within_one_percent_of_rank(spark, sf001, job, values_sql):
    row = job(spark, sf001).first()
    _, rows = duck_rows(sf001, values_sql)
    values = np.sort(np.array([r[0] for r in rows], dtype=float))
    n = len(values)
    assert row["count"] == n
    for p, q in zip((0.25, 0.5, 0.75), (row["q1"], row["median"], row["q3"])):
        ranks = np.nonzero(np.isclose(values, float(q), rtol=0, atol=1e-9))[0] + 1
        assert len(ranks) > 0
        assert np.min(np.abs(ranks - p * n)) <= 0.01 * n
    assert row["q1"] <= row["median"] <= row["q3"]


def test_quartiles_of_small_fixture(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    n, q = exact_quantiles(value_counts(df, "v"), (0.25, 0.5, 0.75))
    assert n == 4 and q == {0.25: 1.75, 0.5: 2.5, 0.75: 4.75}
    box = dist.box_stats(df, "v").first()
    assert (box["whisker_lo"], box["whisker_hi"], box["n_outliers"]) == (1.0, 4.75, 1)
    assert [tuple(r) for r in dist.outliers(df, "v").collect()] == [(10.0, 1)]
    d = dist.describe(df, "v").first()
    assert d["mean"] == 4.0 and abs(d["std"] - 4.082483) < 1e-6


def test_order_statistics_match_numpy_with_heavy_ties(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(0, 1, 3000), np.full(2000, 0.25), rng.exponential(50, 500)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    ranks = [0, 1, 2499, 2500, 5499]
    got = order_statistics(value_counts(df, "v"), ranks)
    expected = np.sort(values)
    assert all(got[k] == expected[k] for k in ranks)


def test_box_stats_of_empty_values(spark):
    df = spark.createDataFrame([(None,)], "v double")
    row = dist.box_stats(df, "v").first()
    assert row["n_outliers"] == 0 and row["q1"] is None


def test_histogram_edges_match_numpy(spark):
    values = [i / 100 for i in range(101)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["count"] for r in dist.numeric_histograms(df).orderBy("bin").collect()]
    expected, _ = np.histogram(values, bins=20)
    assert got == list(expected)
    const = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = dist.numeric_histograms(const).orderBy("bin").collect()
    assert rows[0]["bin_lo"] == 2.5 and rows[-1]["bin_hi"] == 3.5 and rows[10]["count"] == 2


def test_event_level_entry_points_match_jobs(spark, sf001):
    from eventlens.operators import aggregates

    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    pairs = [
        (dist.price_describe(events), jobs.price_describe(spark, sf001)),
        (dist.price_box_stats(events), jobs.price_box_stats(spark, sf001)),
        (dist.banded_price_box_stats(events), jobs.banded_price_box_stats(spark, sf001)),
        (dist.basket_box_stats(events), jobs.basket_box_stats(spark, sf001)),
        (dist.price_outliers(events), jobs.price_outliers(spark, sf001)),
    ]
    for a, b in pairs:
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert sum(r["customers"] for r in aggregates.frequency_buckets(events).collect()) > 0
    assert len(aggregates.spending_buckets(events).collect()) == 6


@pytest.mark.parametrize("job", [jobs.price_describe, jobs.price_box_stats, jobs.price_outliers, jobs.banded_price_box_stats])
def test_events_are_read_once(spark, sf0001, job, monkeypatch):
    reads = []
    monkeypatch.setattr(dist, "value_counts", lambda values, col: reads.append(values.inputFiles()) or value_counts(values, col))
    result = job(spark, sf0001)
    assert len(reads) == 1 and len(reads[0]) == 1
    assert "shop_events" not in " ".join(result.inputFiles())
