"""Uniform shuffle of a corpus into shards of exact size.

The rows are spread over source partitions.  How many rows each source sends
to each shard is drawn from the multivariate hypergeometric distribution, so
the counts are those of a uniform permutation of all rows, yet every shard
receives exactly its size.  Each source permutes its rows and deals them out
by these counts; each shard then permutes what it received.  Only the counts
(sources times shards) are known to the driver.

Shard sizes differ by one row at most.  The same rows, ids and seed give the
same shards, however the input is partitioned.  Rows that share an id are
dealt out one by one, like any others; a null id counts as an id; an empty
table gives an empty result.  Columns of the input named like the two new
columns are replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def draw_hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are good, for populations of any size."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    total = good + bad
    mean = draws * good / total
    spread = (mean * (bad / total) * max(total - draws, 1) / max(total - 1, 1)) ** 0.5
    # Outside this window lies less than 1e-30 of the distribution.
    first = max(low, int(mean - 14 * spread) - 14)
    last = min(high, int(mean + 14 * spread) + 14)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    chances = np.cumsum(np.exp(logs - logs.max()))
    return first + int(np.searchsorted(chances, rng.random() * chances[-1], side="right"))


def communication_matrix(sources: list[int], shards: list[int], seed: int = 0) -> list[list[int]]:
    """Rows sent from each source to each shard; row sums are ``sources``, column sums ``shards``."""
    if sum(sources) != sum(shards):
        raise ValueError("sources and shards must hold the same number of rows")
    rng = np.random.default_rng(seed)
    left, matrix = list(shards), []
    for size in sources:
        row, rest, draws = [], sum(left), size
        for open_places in left:
            rest -= open_places
            row.append(draw_hypergeometric(rng, open_places, rest, draws))
            draws -= row[-1]
        left = [a - b for a, b in zip(left, row)]
        matrix.append(row)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", seed: int = 0,
                        rows_per_source: int = 200_000, least_sources: int = 64) -> DataFrame:
    """``docs`` with ``shard`` (int, from 0) and ``slot`` (long, gapless from 0 within each shard)."""
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = docs.count()
    n_sources = max(least_sources, -(-rows // rows_per_source))

    def keyed(df: DataFrame) -> DataFrame:
        # Three independent hashes of the id: its source, its place there, its place in the shard.
        return df.withColumns({
            "__shard_source": F.pmod(F.xxhash64(F.lit(f"source {seed}"), id_col), F.lit(n_sources)).cast("int"),
            "__shard_local": F.xxhash64(F.lit(f"local {seed}"), id_col),
            "__shard_final": F.xxhash64(F.lit(f"final {seed}"), id_col)})

    sizes = {r["__shard_source"]: r["count"] for r in keyed(docs.select(id_col)).groupBy("__shard_source").count().collect()}
    quotas = [rows // shards + (k < rows % shards) for k in range(shards)]
    matrix = communication_matrix([sizes.get(k, 0) for k in range(n_sources)], quotas, seed)
    ends = spark.createDataFrame(
        [(k, np.cumsum(row).tolist()) for k, row in enumerate(matrix)],
        T.StructType([T.StructField("__shard_source", T.IntegerType()),
                      T.StructField("__shard_ends", T.ArrayType(T.LongType()))]))

    def dealt(df: DataFrame) -> DataFrame:
        """Rows with their shard: each source deals its permuted rows out by its row of the matrix."""
        place = F.row_number().over(Window.partitionBy("__shard_source").orderBy("__shard_local"))
        return (keyed(df).withColumn("__shard_place", place).join(ends, "__shard_source")
                .withColumn("shard", F.size(F.filter("__shard_ends", lambda end: end < F.col("__shard_place"))))
                .withColumn("__shard_block", F.pmod("__shard_final", F.lit(n_sources)).cast("int")))

    # A shard is permuted in blocks of its rows' random keys, so that no task sorts a whole shard.
    blocks = dealt(docs.select(id_col)).groupBy("shard", "__shard_block").agg(F.count(F.lit(1)).alias("__shard_rows"))
    before = Window.partitionBy("shard").orderBy("__shard_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("shard", "__shard_block", F.coalesce(F.sum("__shard_rows").over(before), F.lit(0)).alias("__shard_offset"))
    within = F.row_number().over(Window.partitionBy("shard", "__shard_block").orderBy("__shard_final"))
    return (dealt(docs.select(*kept)).withColumn("__shard_within", within)
            .join(offsets, ["shard", "__shard_block"])
            .select(*kept, F.col("shard").cast("int").alias("shard"),
                    (F.col("__shard_offset") + F.col("__shard_within") - 1).cast("long").alias("slot")))
