"""Documents whose word shingles overlap: an exact-checked Jaccard join with a count-vector R-tree.

A document's set holds its distinct shingles of five words.  Two documents are
linked when their sets have a Jaccard similarity of at least ``least`` (0.75);
the result gives each document its connected component.

1. Equal sets are merged, and only one document of each goes on.
2. Documents meet in buckets: each set has ``BANDS`` keys, each made of two of
   its minimum hashes.  A linked pair misses all of them with a probability
   below ``(1 - 0.75 ** 2) ** 24``, about 2e-9.
3. Sets are points: shingles are hashed into groups, and the counts per group
   are the coordinates.  The sum of the smaller coordinates bounds the overlap
   of two sets, so most pairs that are not linked are seen without their texts.
4. In every bucket all members are compared with one of them.  This settles
   groups of near copies, however large, without forming all their pairs.
5. Where a bucket still holds several components, its members' points are
   indexed in an R-tree.  A node's largest coordinates bound the overlap for all
   points below it, so the tree finds all pairs that may still be linked.
   Large buckets are searched in blocks of bounded size.
6. Every surviving pair is verified on its texts.

Texts with fewer than five words are one shingle; null and blank texts have
none and link with nothing.  Rows that share an id form one component.  Very
long texts are read whole, further columns are ignored, and an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fundlens.sources.storage import store
from fundlens.operators.components import component_labels

SHINGLE, BANDS, FANOUT, BLOCK_ROWS, HASHED_AT_ONCE = 5, 24, 16, 512, 65536
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))
_ODD = np.random.default_rng(5).integers(0, 2**63, 2 * BANDS + SHINGLE + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# One factor per minimum hash, as a column.
_FACTORS = _ODD[SHINGLE:SHINGLE + 2 * BANDS, None].astype(np.uint32)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    size = min(SHINGLE, len(words))
    runs = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for k in range(size):
        runs += hashes[k:len(words) - size + 1 + k] * _ODD[k]
    runs = np.sort(_mixed(runs))
    return runs[np.append(True, runs[1:] != runs[:-1])]


def bucket_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band, from the two shingles with the least products."""
    def products(x: np.ndarray) -> np.ndarray:
        return x.astype(np.uint32) * _FACTORS

    blocks = [shingles[k:k + HASHED_AT_ONCE] for k in range(0, len(shingles), HASHED_AT_ONCE)]
    least = np.stack([block[products(block).argmin(1)] for block in blocks], axis=1)
    least = least[np.arange(len(least)), products(least).argmin(1)]
    return _mixed(least[::2] * _ODD[-1] + least[1::2] * _ODD[-2] + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles per hash group; the number of groups is the power of two from the set's size upwards."""
    groups = max(32, 1 << (len(shingles) - 1).bit_length())
    counts = np.bincount((shingles & np.uint64(groups - 1)).astype(np.int64), minlength=groups)
    return np.minimum(counts, 255).astype(np.uint8)


def folded(counts: np.ndarray, groups: int) -> np.ndarray:
    """The same counts over fewer groups."""
    return counts.reshape(-1, groups).sum(0, dtype=np.uint16)


class CountTree:
    """R-tree over count vectors; each node keeps its points' largest coordinates and smallest set."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(sizes, kind="stable")
        self.levels = [(points[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            tops, least = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(tops, starts), np.minimum.reduceat(least, starts)))

    def search(self, point: np.ndarray, size: int, least: float) -> np.ndarray:
        """Indexes of all points whose overlap with ``point`` may reach a similarity of ``least``."""
        nodes = np.arange(len(self.levels[-1][1]))
        for depth, (tops, sizes) in enumerate(reversed(self.levels)):
            if depth:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(sizes)]
            overlap = np.minimum(tops[nodes], point).sum(1, dtype=np.int64)
            nodes = nodes[overlap * (1 + least) >= least * (size + sizes[nodes]) - 1e-6]
        return self.order[nodes]


def block_pairs(block: pd.DataFrame, least: float) -> list[tuple]:
    """Pairs of one block that may be linked and are not in one component yet: both ids, then both components.

    A pair that shares several buckets comes from the one of its first common band only.
    """
    ids, labels, sizes = (block[c].to_numpy() for c in ("id", "label", "n"))
    vectors = [np.frombuffer(v, dtype=np.uint8) for v in block["counts"]]
    groups, asks = np.array([len(v) for v in vectors]), block["asks"].to_numpy(dtype=bool)
    keys = np.stack(block["keys"].to_list())
    # Rows that share an id come with the keys of all its texts, so not every row need hold this bucket's key.
    band = (keys == block["key"].iloc[0]).any(0).argmax()
    found = []
    for g in np.unique(groups[~asks]):
        held = np.flatnonzero(~asks & (groups == g))
        # Linked sets differ by a third in size at most, so by a factor of two in groups.
        for coarse in {int(g), int(g) // 2}:
            askers = np.flatnonzero(asks & ((groups == g) | (groups == 2 * g) if coarse == g else groups == coarse))
            if not len(askers):
                continue
            tree = CountTree(np.stack([folded(vectors[k], coarse) for k in held]), sizes[held])
            for a in askers:
                near = held[tree.search(folded(vectors[a], coarse), sizes[a], least)]
                first = (keys[near] == keys[a]).argmax(1) == band
                for b in near[first & (labels[near] != labels[a])]:
                    low, high = sorted((a, b), key=ids.__getitem__)
                    found.append((ids[low], ids[high], labels[low], labels[high]))
    return found


def within_bound(pairs: DataFrame, points: DataFrame, least: float) -> DataFrame:
    """``(a, b)`` of those pairs whose count vectors leave room for a link.

    ``points`` has ``id``, ``n`` and ``counts``; of an id with several rows, one is enough.
    """
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            near = []
            for n_a, n_b, x, y in batch[["n_a", "n_b", "counts_a", "counts_b"]].itertuples(index=False):
                x, y = np.frombuffer(x, dtype=np.uint8), np.frombuffer(y, dtype=np.uint8)
                groups = min(len(x), len(y))
                overlap = int(np.minimum(folded(x, groups), folded(y, groups)).sum(dtype=np.int64))
                near.append(overlap * (1 + least) >= least * (n_a + n_b) - 1e-6)
            yield batch.loc[near, ["a", "b"]]

    kind = dict(points.dtypes)["id"]
    for side in ("a", "b"):
        pairs = pairs.join(points.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"),
                                         F.col("counts").alias(f"counts_{side}")), side)
    return pairs.mapInPandas(check, f"a {kind}, b {kind}").distinct()


def _verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``(src, dst)`` of those pairs ``(a, b, src, dst)`` whose texts ``a`` and ``b`` are linked."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets: dict = {}
            linked = []
            for a, b, text_a, text_b in batch[["a", "b", "text_a", "text_b"]].itertuples(index=False):
                for key, text in ((a, text_a), (b, text_b)):
                    if key not in sets:
                        sets[key] = shingle_set(text)
                x, y = sets[a], sets[b]
                both = np.concatenate([x, y])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                linked.append(common >= least * (len(x) + len(y) - common) - 1e-9)
            yield batch.loc[linked, ["src", "dst"]]

    kind = dict(texts.dtypes)["id"]
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInPandas(check, f"src {kind}, dst {kind}"))


def _components(links: DataFrame) -> DataFrame:
    """``(node, label)`` of the graph with the links ``(src, dst)``."""
    ends = F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    return component_labels(links.select(ends.alias("link")).select("link.*").distinct())


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      least: float = 0.75) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every document; the component's id is its smallest document id."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = dict(texts.dtypes)["id"]

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                s = shingle_set(text)
                rows.append((key, len(s), int(s.sum().view(np.int64)), int(_mixed(s * _ODD[-1]).sum().view(np.int64)),
                             bucket_keys(s) if len(s) else [], group_counts(s).tobytes() if len(s) else b""))
            yield pd.DataFrame(rows, columns=["id", "n", "f1", "f2", "keys", "counts"])

    sets = store(texts.mapInPandas(
        describe, f"id {kind}, n long, f1 long, f2 long, keys array<long>, counts binary"), "shingle_sets")

    # Equal sets: the smallest id stands for all.
    first = sets.filter("n > 0").groupBy("n", "f1", "f2").agg(F.min("id").alias("first"))
    members = store(sets.select("id", "n", "f1", "f2").join(first, ["n", "f1", "f2"], "left")
                    .select("id", "n", F.coalesce("first", "id").alias("first")), "shingle_members")
    distinct = sets.filter("n > 0").join(members.filter("id = first").select("id").distinct(), "id", "left_semi")

    # Buckets with more than one member, and one member of each as its hub.
    keyed = distinct.select("id", F.explode("keys").alias("key"))
    hubs = (keyed.groupBy("key").agg(F.count(F.lit(1)).alias("rows"),
                                     F.min_by("id", F.xxhash64("key", "id")).alias("hub")).filter("rows > 1"))
    shared = store(keyed.join(hubs, "key").select("key", "id", "hub"), "shingle_buckets")
    held = store(texts.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "shingle_texts")
    stars = (shared.filter("id != hub")
             .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct())
    stars = within_bound(stars, distinct, least)
    near_hubs = _components(_verified(stars.select("a", "b", F.col("a").alias("src"), F.col("b").alias("dst")), held, least))

    # What the hubs left open: buckets that hold several components.
    labelled = store(shared.join(near_hubs.withColumnRenamed("node", "id"), "id", "left")
                     .select("key", "id", "hub", F.coalesce("label", "id").alias("label")), "shingle_labels")
    main = F.max(F.when(F.col("id") == F.col("hub"), F.col("label")))
    open_buckets = (labelled.groupBy("key").agg(main.alias("main"), F.min("label").alias("low"),
                                                F.max("label").alias("high"), F.count(F.lit(1)).alias("rows"))
                    .filter("low != high").select("key", "main", F.ceil(F.col("rows") / BLOCK_ROWS).alias("parts")))
    rows = store(labelled.join(open_buckets, "key").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))),
                 "open_buckets")
    spread = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    # Members outside the hub's component ask in every part; each member is held in one part of each asking block.
    asking = rows.filter("label != main")
    blocks = asking.select("key", "part").distinct().withColumnRenamed("part", "ask_part")
    cells = (asking.select("key", F.col("part").alias("ask_part"), spread.alias("held_part"), "id", "label",
                           F.lit(True).alias("asks"))
             .unionByName(rows.join(blocks, "key").select("key", "ask_part", F.col("part").alias("held_part"), "id",
                                                          "label", F.lit(False).alias("asks"))))
    cell = ["key", "ask_part", "held_part"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            new = (batch[cell] != batch[cell].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            found = [p for a, b in zip(starts[:-1], starts[1:]) for p in block_pairs(batch.iloc[a:b], least)]
            rest = batch.iloc[starts[-1]:] if len(starts) else None
            yield pd.DataFrame(found, columns=["a", "b", "src", "dst"])
        if rest is not None:
            yield pd.DataFrame(block_pairs(rest, least), columns=["a", "b", "src", "dst"])

    near = (cells.join(distinct.select("id", "n", "counts", "keys"), "id").repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(search, ", ".join(f"{c} {kind}" for c in ("a", "b", "src", "dst"))).distinct())
    # These link whole components, so only their labels are joined up.
    merged = _components(_verified(near, held, least)).select(F.col("node").alias("label"), F.col("label").alias("lowest"))
    return (members.join(near_hubs.withColumnRenamed("node", "first"), "first", "left")
            .select("id", "n", F.coalesce("label", "first").alias("label")).join(merged, "label", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.coalesce("lowest", "label").alias("component_id")))
