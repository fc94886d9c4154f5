"""Mixing overlapping sources to target weights by a min-cost flow.

A document may belong to several sources.  Documents are summed by their set
of sources (the membership pattern), which leaves a small network: patterns
offer their words once for free, a second time at a cost and a third time at
a higher one; sources take words up to their quotas.  The cheapest flow says
how many words of each pattern the mix takes.  Whole rounds of a pattern take
all its documents; the rest is filled by documents in a seeded random order.

The number of patterns is bounded (``MAX_PATTERNS``); words and documents
never pass through the driver.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_PATTERNS = 10_000


def share_out(sizes: dict, weights: dict, repeats: int = 3) -> dict:
    """Targets that share the total size by weight, none above ``repeats`` times its source's size.

    What a capped source cannot take is shared among the others by weight
    until none is above its cap.
    """
    targets, open_sources, rest = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        total = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if rest * weights[s] / total > repeats * sizes[s]}
        if not full:
            targets |= {s: rest * weights[s] / total for s in open_sources}
            break
        targets |= {s: float(repeats * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def cheapest_flow(patterns: list[tuple[tuple, int]], quotas: dict, repeats: int = 3) -> list[dict]:
    """Words each pattern (its sources, its size) sends to each source, at the least repetition cost.

    The k-th repetition of a word costs k * k.  Successive cheapest paths with
    node potentials keep every intermediate flow optimal for its amount.
    """
    sink = 1 + len(patterns) + len(quotas)
    source_node = {s: 1 + len(patterns) + k for k, s in enumerate(quotas)}
    edges: list[list[int]] = []  # [to, capacity left, cost]; the reverse edge is at index ^ 1
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, capacity: int, cost: int) -> int:
        for node, edge in ((a, [b, capacity, cost]), (b, [a, 0, -cost])):
            out[node].append(len(edges))
            edges.append(edge)
        return len(edges) - 2

    unbounded = sum(quotas.values()) + 1
    sent = []
    for k, (members, size) in enumerate(patterns, 1):
        for turn in range(repeats):
            connect(0, k, size, turn * turn)
        sent.append({s: connect(k, source_node[s], unbounded, 0) for s in members})
    for s, quota in quotas.items():
        connect(source_node[s], sink, quota, 0)
    potential = [0] * (sink + 1)
    while True:
        cost, came = {0: 0}, {}
        queue = [(0, 0)]
        while queue:
            c, node = heapq.heappop(queue)
            if c > cost[node]:
                continue
            for e in out[node]:
                to, capacity, price = edges[e]
                reached = c + price + potential[node] - potential[to]
                if capacity > 0 and reached < cost.get(to, float("inf")):
                    cost[to], came[to] = reached, e
                    heapq.heappush(queue, (reached, to))
        if sink not in cost:
            break
        most = cost[sink]
        potential = [p + min(cost.get(v, most), most) for v, p in enumerate(potential)]
        path, node = [], sink
        while node:
            path.append(came[node])
            node = edges[came[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return [{s: edges[e ^ 1][1] for s, e in by_source.items()} for by_source in sent]


def _fill(group: pd.DataFrame) -> pd.DataFrame:
    """Documents of one bounded block, in random order, that still fit into what is left."""
    left, taken = int(group["__mix_left"].iloc[0]), []
    for key, size in group.sort_values("__mix_random")[["__mix_random", "__mix_size"]].itertuples(index=False):
        if 0 < size <= left:
            taken.append(key)
            left -= int(size)
    return pd.DataFrame({"__mix_pattern": group["__mix_pattern"].iloc[0], "__mix_random": taken, "__mix_filled": 1})


def source_totals(docs: DataFrame, size_col: str, sources_col: str) -> dict[tuple, int]:
    """Total size per membership pattern: a sorted tuple of source names, null last."""
    name = F.array_sort(F.array_distinct(sources_col))
    rows = docs.groupBy(name.alias("members")).agg(F.sum(size_col).alias("size")).limit(MAX_PATTERNS + 1).collect()
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} combinations of sources")
    return {tuple(r["members"] or ()): int(r["size"] or 0) for r in rows}


def mix_sources(docs: DataFrame, totals: dict[tuple, int], targets: dict, size_col: str, sources_col: str,
                id_col: str = "doc_id", repeats: int = 3, seed: int = 0, block_rows: int = 5_000,
                copies_col: str = "copies") -> DataFrame:
    """``docs`` with ``copies_col``: how often the mix takes each document (0 to ``repeats``).

    ``totals`` come from ``source_totals``; ``targets`` give words per source.
    Null sizes count as 0.  Documents without a source are not taken.  Rows
    that share an id and their sources are taken together.  A column named like ``copies_col`` is replaced.
    An empty table gives no rows.
    """
    spark = docs.sparkSession
    patterns = sorted(totals.items(), key=str)
    flow = cheapest_flow(patterns, {s: round(t) for s, t in targets.items()}, repeats)
    plan = [(list(members), size, sum(sent.values())) for (members, size), sent in zip(patterns, flow)]
    blocks = max(1, -(-docs.count() // block_rows))
    key = F.to_json(F.array_sort(F.array_distinct(sources_col)))
    random = F.xxhash64(F.lit(seed), F.col(id_col))
    keyed = docs.withColumns({"__mix_pattern": F.coalesce(key, F.lit("[]")), "__mix_random": random,
                              "__mix_block": F.pmod(random, F.lit(blocks)),
                              "__mix_size": F.coalesce(F.col(size_col), F.lit(0)).cast("long")})
    # One row per pattern (at most MAX_PATTERNS): whole rounds, and the words still missing after them.
    rounds = spark.createDataFrame(
        [(members, taken // size if size else 0, taken % size if size else 0) for members, size, taken in plan],
        T.StructType([T.StructField("members", T.ArrayType(T.StringType())), T.StructField("__mix_rounds", T.LongType()),
                      T.StructField("__mix_missing", T.LongType())])
    ).select(F.to_json("members").alias("__mix_pattern"), "__mix_rounds", "__mix_missing")

    # The block in which the running total passes the missing words; all blocks before it are taken whole.
    sums = keyed.groupBy("__mix_pattern", "__mix_block").agg(F.sum("__mix_size").alias("__mix_sum"))
    running = Window.partitionBy("__mix_pattern").orderBy("__mix_block")
    cut = (sums.withColumn("__mix_end", F.sum("__mix_sum").over(running)).join(F.broadcast(rounds), "__mix_pattern")
           .filter((F.col("__mix_end") > F.col("__mix_missing")) & (F.col("__mix_end") - F.col("__mix_sum") <= F.col("__mix_missing")))
           .select("__mix_pattern", F.col("__mix_block").alias("__mix_cut"), "__mix_rounds",
                   (F.col("__mix_missing") - F.col("__mix_end") + F.col("__mix_sum")).alias("__mix_left")))
    placed = keyed.join(F.broadcast(cut), "__mix_pattern", "left")
    filled = (placed.filter(F.col("__mix_block") == F.col("__mix_cut"))
              .groupBy("__mix_pattern", "__mix_random", "__mix_left").agg(F.sum("__mix_size").alias("__mix_size"))
              .groupBy("__mix_pattern").applyInPandas(
                  _fill, "__mix_pattern string, __mix_random long, __mix_filled int"))
    extra = F.when(F.col("__mix_block") < F.col("__mix_cut"), 1).otherwise(F.coalesce("__mix_filled", F.lit(0)))
    return (placed.join(filled, ["__mix_pattern", "__mix_random"], "left")
            .select(*[c for c in docs.columns if c != copies_col],
                    F.least(F.coalesce("__mix_rounds", F.lit(0)) + extra, F.lit(repeats)).cast("int").alias(copies_col)))
