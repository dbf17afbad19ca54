"""Session settings and the shared scratch location.

Jobs that cut lineage or keep state write under the folder the cluster names in
``spark.checkpoint.dir``. Only a session on a single machine may go without that setting.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes and
# splits skewed shuffle partitions; ANSI mode turns bad casts into errors.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


# Target size of one shuffle partition and of one file split at scale.
PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Shuffle and split sizes for a run over ``input_bytes`` on ``cores`` task slots.

    The initial shuffle partition count gives every partition about ``PARTITION_BYTES``
    of input (at least three waves of tasks), and adaptive execution coalesces the small
    ones and splits skewed ones at run time. File splits of the same size keep scan tasks
    few but memory-safe.
    """
    partitions = max(3 * cores, -(-input_bytes // PARTITION_BYTES))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "eventlens", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    State and lineage cuts must survive the loss of an executor, so a cluster session
    without the setting is refused. A session on one machine has nothing to share with;
    if it names no folder, it gets a private one, which it keeps until it ends.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not context.getCheckpointDir():
        if not root and not (context.master == "local" or context.master.startswith("local[")):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="eventlens-checkpoint-"))
    return (root or context.getCheckpointDir()).rstrip("/")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Gives a session setting another value for a while."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fine_partitions(spark: SparkSession) -> int:
    """Partitions for a step that sorts or counts all rows: several times the usual number.

    A task's memory grows with its partition, and these are never put together again.
    """
    return 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/eventlens/{purpose}/{uuid.uuid4().hex}"


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written under the checkpoint root and read back, which cuts its lineage.

    The files survive the loss of an executor. They stay until the checkpoint folder is
    cleared.
    """
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def scratch_database(spark: SparkSession, name: str = "eventlens_scratch") -> str:
    """A database whose tables live under the checkpoint root.

    A new database gets a fresh folder, so tables left by an earlier session never
    collide with the new ones.
    """
    if not spark.catalog.databaseExists(name):
        location = f"{checkpoint_root(spark)}/eventlens/warehouse/{name}-{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
