"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Links neighbours of each node to the smallest node around it.

    With ``larger_only`` a node links its larger neighbours, seen from both ends of every
    edge; otherwise it links itself and its smaller ones.
    """
    if larger_only:
        seen = edges.select("u", "v").unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        seen = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = seen.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = seen.join(smallest, "u")
    if larger_only:
        linked = linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        linked = linked.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smallest.select("u", F.col("m").alias("v")))
    return linked.where("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (two long columns); a component is named by its smallest node.

    Rounds repeat until the edges stand still, when every node points at its component.
    Each round is written down, so a lost executor costs at most one round.
    """
    first, second = edges.columns
    links = stored(edges.select(F.col(first).alias("u"), F.col(second).alias("v")).where("u <> v").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        links = stored(_stars(_stars(links, True), False), "components")
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
