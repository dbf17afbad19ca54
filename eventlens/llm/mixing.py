"""Mixes sources to target weights by minimum-cost flow, also where sources overlap.

Documents are summed by membership pattern, the set of sources they belong to. Each
pattern can give its words to any of its sources, and every further repetition of them
costs more than the one before. The cheapest flow that fills the sources' quotas says how
many words each source takes from each pattern. Documents are then chosen in a seeded
order: laid end to end, once per repetition, those under the routed length are taken.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares of the seeded order that are summed first, so that no window holds a whole pattern.
SLOTS = 4096


def fill_quotas(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Shares ``total`` by weight; a source stops at ``most`` times its size and the rest share what is over."""
    targets, open_sources, left = dict.fromkeys(sizes, 0.0), set(sizes), float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= most * sizes[s]}
        for source in full or open_sources:
            targets[source] = float(most * sizes[source]) if full else weights[source] * unit
        if not full:
            break
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route(patterns: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple[tuple, object], int]:
    """Words that each source takes from each pattern in the cheapest flow.

    The n-th repetition of a pattern's words costs n a word. Flow is sent along cheapest
    augmenting paths until the quotas are full or no words are left.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # from, to, room, cost; each is followed by its reverse
    leaving: dict[tuple, list[int]] = defaultdict(list)

    def arc(a: tuple, b: tuple, room: int, cost: int) -> None:
        for x, y, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving[x].append(len(arcs))
            arcs.append([x, y, r, c])

    for pattern, size in patterns.items():
        for n in range(1, repeats + 1):
            arc(start, ("pattern", pattern), size, n)
        for source in pattern:
            arc(("pattern", pattern), ("source", source), repeats * size, 0)
    for source, quota in quotas.items():
        arc(("source", source), end, quota, 0)
    while True:
        cost, by, queue = {start: 0}, {}, deque([start])
        while queue:
            node = queue.popleft()
            for i in leaving[node]:
                _, to, room, price = arcs[i]
                if room > 0 and cost[node] + price < cost.get(to, math.inf):
                    cost[to], by[to] = cost[node] + price, i
                    queue.append(to)
        if end not in by:
            break
        path, node = [], end
        while node != start:
            path.append(by[node])
            node = arcs[by[node]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    return {(a[1], b[1]): arcs[i + 1][2] for i, (a, b, _, _) in enumerate(arcs) if i % 2 == 0 and a[0] == "pattern" and b[0] == "source" and arcs[i + 1][2]}


def select_documents(documents: DataFrame, id_cols: list[str], flows: dict[tuple[tuple, object], int], repeats: int, seed: int) -> DataFrame:
    """``documents`` (with ``sources`` and ``size``) and ``taken``, the words taken of each.

    Within its pattern a document stands at a place given by its hash. A repetition is
    taken if the document's middle lies under the pattern's routed words, so the words
    taken differ from them by at most half a document.
    """
    routed: dict[tuple, int] = defaultdict(int)
    for (pattern, _), words in flows.items():
        routed[pattern] += words
    placed = documents.withColumn("_place", F.xxhash64(F.lit(seed), *id_cols)).withColumn("_slot", F.pmod(F.shiftright("_place", 20), F.lit(SLOTS)))
    sums = placed.groupBy("sources", "_slot").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("sources").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    of_pattern = Window.partitionBy("sources")
    sums = sums.select("sources", "_slot", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"), F.sum("_words").over(of_pattern).alias("_pattern"))
    within = Window.partitionBy("sources", "_slot").orderBy("_place", *id_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lined = placed.withColumn("_end", F.sum("size").over(within)).withColumnRenamed("sources", "_sources")
    lined = lined.join(sums.withColumnRenamed("_slot", "_at"), F.col("_sources").eqNullSafe(F.col("sources")) & (F.col("_slot") == F.col("_at"))).drop("_sources", "_at")
    spark = documents.sparkSession
    rows = [(list(pattern), words) for pattern, words in routed.items()]
    limits = spark.createDataFrame(rows, "_of array<string>, _routed long")
    lined = lined.join(F.broadcast(limits), F.col("sources").eqNullSafe(F.col("_of")), "left")
    middle = F.col("_before") + F.col("_end") - F.col("size") / 2
    copies = sum(((middle + n * F.col("_pattern")) < F.coalesce("_routed", F.lit(0))).cast("long") for n in range(repeats))
    return lined.withColumn("taken", F.col("size") * copies).drop(*[c for c in lined.columns if c.startswith("_")])


def mix(documents: DataFrame, size: Column, sources: Column, cycle: tuple[float, ...] = (3, 1, 2), share: float = 1.5, repeats: int = 2, id_cols: tuple[str, ...] = ("doc_id",), seed: int = 11) -> DataFrame:
    """Chooses how often each document goes into the mix.

    ``sources`` is an array column, the sources a document belongs to; a NULL source is one
    of its own. Sources in code-point order, NULL last, weigh ``cycle``, repeated, and
    together get ``share`` of all words; none gets more than ``repeats`` times its own.
    Returns the id columns, ``sources``, ``size``, ``source_size``, ``target`` and
    ``taken``; the two middle ones are those of the document's first source. Rows that
    repeat an id are documents of their own. The driver holds one row per pattern.
    """
    sized = documents.select(*id_cols, size.cast("long").alias("size"), F.array_sort(F.array_distinct(sources)).alias("sources"))
    patterns = {tuple(row.sources): row.size for row in sized.groupBy("sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = defaultdict(int)
    for pattern, words in patterns.items():
        for source in pattern:
            sizes[source] += words
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {source: cycle[i % len(cycle)] for i, source in enumerate(order)}
    targets = fill_quotas(dict(sizes), weights, share * sum(patterns.values()), repeats)
    flows = route(patterns, {source: round(target) for source, target in targets.items()}, repeats)
    chosen = select_documents(sized, list(id_cols), flows, repeats, seed)
    table = documents.sparkSession.createDataFrame([(s, sizes[s], targets[s]) for s in order], "_source string, source_size long, target double")
    return chosen.join(F.broadcast(table), F.col("sources")[0].eqNullSafe(F.col("_source")), "left").select(*id_cols, "sources", "size", "source_size", "target", "taken")
