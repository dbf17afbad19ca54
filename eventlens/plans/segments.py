"""Customer segmentation jobs over the raw event table.

The feature users are buyers with a total spend of 0 or more. Segmentation always uses
k = 5; the elbow job only reports the k the inertia curve suggests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import aggregates as agg
from eventlens.operators import segments as seg
from eventlens.session import scratch_path
from eventlens.sources.tables import read_table

K = 5
CURVE_KS = range(2, 11)
# Restarts per k: the best of these seeded fits is kept.
RESTARTS = 10
CURVE_RESTARTS = 10
# Saved segments are learnt from the events before this time.
LEARN_UNTIL = "2023-02-01 00:00:00"


def _features(spark: SparkSession, folder: str) -> DataFrame:
    return agg.user_features(read_table(spark, folder, "shop_events"))


def _fit(spark: SparkSession, folder: str) -> seg.Fit:
    return seg.kmeans_fit(_features(spark, folder), k=K, n_init=RESTARTS)


STANDARDIZE_FEATURES_SQL = """
WITH f AS (SELECT user_id, count(*) AS purchase_frequency, CAST(sum(price) AS DECIMAL(20,2)) AS total_spent
           FROM shop_events WHERE event_type = 'purchase' GROUP BY 1 HAVING sum(price) >= 0),
s AS (SELECT avg(purchase_frequency) AS mf, coalesce(nullif(stddev_pop(purchase_frequency), 0), 1) AS sf,
             avg(CAST(total_spent AS DOUBLE)) AS ms, coalesce(nullif(stddev_pop(CAST(total_spent AS DOUBLE)), 0), 1) AS ss
      FROM f)
SELECT user_id, purchase_frequency, total_spent, (purchase_frequency - mf) / sf AS purchase_frequency_z,
       (CAST(total_spent AS DOUBLE) - ms) / ss AS total_spent_z
FROM f, s
"""


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    return seg.standardize_features(_features(spark, folder))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    return seg.assignments(_fit(spark, folder)).select("user_id", "cluster")


def inertia_curve(spark: SparkSession, folder: str) -> DataFrame:
    return seg.inertia_curve(seg.fit_many(_features(spark, folder), list(CURVE_KS), n_init=CURVE_RESTARTS))


def choose_k(spark: SparkSession, folder: str) -> DataFrame:
    return seg.choose_k(inertia_curve(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return seg.cluster_profiles(seg.assignments(_fit(spark, folder)))


def name_segments(spark: SparkSession, folder: str) -> DataFrame:
    return seg.name_segments(seg.assignments(_fit(spark, folder)))


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_counts(name_segments(spark, folder))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_summary(name_segments(spark, folder))


def segment_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return seg.segment_centroids(_fit(spark, folder))


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """From raw events to a named segment for every buyer."""
    return name_segments(spark, folder).select("user_id", "purchase_frequency", "total_spent", "customer_category")


def save_segments(events: DataFrame, path: str) -> None:
    """Fit the segmentation to the buyers of ``events`` and save it as a small table at ``path``."""
    fit = seg.kmeans_fit(agg.user_features(events), k=K, n_init=RESTARTS)
    seg.segment_model(fit).coalesce(1).write.mode("errorifexists").parquet(path)


def score_saved_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Name every buyer by a segmentation that was fitted to earlier events and saved."""
    path = scratch_path(spark, "segment-model")
    save_segments(read_table(spark, folder, "shop_events").where(F.col("event_time") < F.lit(LEARN_UNTIL).cast("timestamp_ntz")), path)
    return seg.score_segments(_features(spark, folder), spark.read.schema(seg.MODEL_SCHEMA).parquet(path))
