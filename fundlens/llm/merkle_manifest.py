"""Merkle manifest of a dataset, and proofs that rows belong to it.

Every row is a leaf: the SHA-256 digest of its fields.  The leaves of one language, in order of ``doc_id``, form a
tree in which every eight neighbours hash to their parent; the roots of all languages form one more tree of the same
kind, whose root stands for the dataset.  A row's proof is the digests of its siblings on each level up to that root.

Proofs are made for many rows at once, as an octopus multiproof.  Leaves are handled in runs of 4096 neighbours.  A
run first works out which nodes its proofs need and cannot derive from its own leaves; each of them is fetched once
for the whole run, the shared interior nodes are hashed again on the spot, and then each row's proof is read off.

Defined cases: null fields count as ``-``, so they differ from empty ones; rows without a language have a tree of
their own; repeated rows are leaves of their own, side by side; an empty table gives no rows.  Texts are hashed whole.
Columns other than the hashed ones are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.sources.storage import store

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
FANOUT = 8
RUN_LEVELS = 4                  # levels that a task hashes at a time
RUN = FANOUT ** RUN_LEVELS      # leaves of a run
TOP = -1                        # the tree over the roots of all languages


def leaf_digest(fields: dict[str, Column]) -> Column:
    """Digest of a row's fields, each written as its size in bytes, a colon and its text."""
    def written(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[written(fields[name]) for name in FIELDS]).cast("binary"), 256)


def _digest(parts: list[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _height(leaves: int) -> int:
    """Levels above the leaves of a tree; none for a single leaf, which is its own root."""
    height = 0
    while FANOUT ** height < leaves:
        height += 1
    return height


def _numbered(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` stored with its place ``pos`` within its group, and the group's number ``tree`` and size ``leaves``.

    Rows are sorted across the cluster and numbered from the counts of the sorted pieces, so a group may be of any size.
    """
    row = F.monotonically_increasing_id()
    ranged = (df.withColumn("_row", row).repartitionByRange(group, *order, "_row")
              .sortWithinPartitions(group, *order, "_row"))
    sorted_rows = store(ranged.withColumns({"_piece": F.spark_partition_id(), "_row": row}), name)
    counts = sorted_rows.groupBy(group, "_piece").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(F.col(group).alias("_group"), F.col("_piece").alias("_in"),
                           (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                           F.sum("_rows").over(Window.partitionBy(group)).alias("leaves"),
                           F.xxhash64(group, F.col(group).isNull()).alias("tree"))
    return (sorted_rows.join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_piece") == F.col("_in")))
            .withColumn("pos", F.col("_row") + F.col("_shift")).drop("_row", "_piece", "_shift", "_group", "_in"))


def _hasher(levels: int):
    """A function for ``applyInPandas``: one run of neighbouring nodes to the nodes on up to ``levels`` levels above."""
    def hash_run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        tree, leaves, base = (int(rows[name].iloc[0]) for name in ("tree", "leaves", "level"))
        first, level = int(rows["pos"].iloc[0]), list(rows["digest"])
        found = []
        for up in range(base + 1, min(base + levels, _height(leaves)) + 1):
            level = [_digest(level[at:at + FANOUT]) for at in range(0, len(level), FANOUT)]
            first //= FANOUT
            found += [(tree, leaves, up, first + at, digest) for at, digest in enumerate(level)]
        return pd.DataFrame(found, columns=["tree", "leaves", "level", "pos", "digest"])
    return hash_run


NODE = "tree long, leaves long, level int, pos long, digest string"


def _nodes(leaves: DataFrame, name: str) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree, leaves, pos, digest``), leaves included as level 0."""
    level = leaves.select("tree", "leaves", F.lit(0).alias("level"), "pos", "digest")
    largest = leaves.agg(F.max("leaves")).first()[0] or 0
    nodes = level
    for base in range(0, _height(largest), RUN_LEVELS):
        runs = level.filter(F.col("leaves") > FANOUT ** base).groupBy("tree", F.floor(F.col("pos") / RUN).alias("run"))
        above = store(runs.applyInPandas(_hasher(RUN_LEVELS), NODE), name)
        nodes = nodes.unionByName(above)
        level = above.filter(F.col("level") == base + RUN_LEVELS)
    return nodes


def _roots(nodes: DataFrame) -> DataFrame:
    """``(tree, digest)`` of the one node on each tree's highest level."""
    return nodes.groupBy("tree").agg(F.max_by("digest", "level").alias("digest"))


def build_manifest(docs: DataFrame, claimed: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Leaves and nodes of the manifest of ``docs``.

    Leaves: ``doc_id, lang, digest, tree, leaves, pos``, and their language's ``subroot``, ``top_pos`` and
    ``top_leaves`` in the tree over all languages.  Nodes: ``tree, leaves, level, pos, digest``.  ``claimed`` is the
    text that each row is said to have, by default its own; the leaves' column of that name is the digest with it.
    """
    fields = {name: F.col(name) for name in FIELDS}
    claim = fields["text"] if claimed is None else claimed
    digests = {"digest": leaf_digest(fields), "claimed": leaf_digest(fields | {"text": claim})}
    hashed = store(docs.select("doc_id", "lang", *[c.alias(name) for name, c in digests.items()]), "leaf_digests")
    leaves = store(_numbered(hashed, "lang", ["doc_id", "digest"], "sorted_leaves"), "leaves")
    nodes = _nodes(leaves, "nodes")
    langs = leaves.select("tree", "lang").distinct().join(_roots(nodes), "tree")
    langs = store(_numbered(langs.withColumnsRenamed({"tree": "lang_tree"}).withColumn("all", F.lit(0)),
                            "all", ["lang"], "sorted_roots"), "roots")
    top = _nodes(langs.withColumn("tree", F.lit(TOP).cast("long")), "top_nodes")
    placed = langs.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"),
                          F.col("pos").alias("top_pos"), F.col("leaves").alias("top_leaves"))
    return leaves.join(placed, "tree"), nodes.unionByName(top)


def _siblings(pos: int, level: int, leaves: int) -> list[int]:
    """Places of a node's siblings on its level."""
    width = -(-leaves // FANOUT ** level)
    start = pos - pos % FANOUT
    return [at for at in range(start, min(start + FANOUT, width)) if at != pos]


def _paths(positions, leaves: int):
    """For each level of a tree, the places of the nodes that lead from the leaves at ``positions`` to the root."""
    level, places = 0, sorted(set(positions))
    for level in range(_height(leaves)):
        yield level, places
        places = sorted({at // FANOUT for at in places})


def _missing_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """Coordinates of the nodes that the proofs of one run need and its own leaves do not give."""
    tree, leaves, top_pos, top_leaves, run = (int(rows[name].iloc[0])
                                              for name in ("tree", "leaves", "top_pos", "top_leaves", "run"))
    missing = []
    for of, size, positions in ((tree, leaves, rows["pos"]), (TOP, top_leaves, [top_pos])):
        for level, places in _paths(positions, size):
            known = set(places)
            missing += [(tree, run, of, level, at)
                        for at in sorted({s for p in places for s in _siblings(p, level, size)} - known)]
    return pd.DataFrame(missing, columns=["tree", "run", "of", "level", "pos"])


def _prove_run(rows: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """Proof, recomputed root and claimed root of every row of a run."""
    if rows.empty:
        return pd.DataFrame(columns=["doc_id", "leaf", "subroot", "root", "proof", "folded_root"])
    tree, leaves, top_pos, top_leaves = (int(rows[name].iloc[0]) for name in ("tree", "leaves", "top_pos", "top_leaves"))
    known: dict[tuple, str] = {(of, level, at): digest for of, level, at, digest in
                               zip(fetched["of"], fetched["level"], fetched["pos"], fetched["digest"])}
    known |= {(tree, 0, at): digest for at, digest in zip(rows["pos"], rows["digest"])}
    known[TOP, 0, top_pos] = rows["subroot"].iloc[0]
    runs: dict[tuple, list[str]] = {}
    for of, size, positions in ((tree, leaves, rows["pos"]), (TOP, top_leaves, [top_pos])):
        for level, places in _paths(positions, size):
            for parent in sorted({at // FANOUT for at in places}):
                first = parent * FANOUT
                family = [known[of, level, at] for at in sorted(_siblings(first, level, size) + [first])]
                runs[of, level, parent] = family
                known[of, level + 1, parent] = _digest(family)
    root = known[TOP, _height(top_leaves), 0]

    def climb(pos: int, digest: str) -> tuple[str, str]:
        """Digest of all siblings on the way up, and the root that ``digest`` leads to."""
        proof = []
        for of, size, at in ((tree, leaves, pos), (TOP, top_leaves, top_pos)):
            for level in range(_height(size)):
                family, place = runs[of, level, at // FANOUT], at % FANOUT
                before, after = family[:place], family[place + 1:]
                proof += before + after
                digest = _digest([*before, digest, *after])
                at //= FANOUT
        return _digest(proof), digest

    climbed = [climb(int(pos), digest) for pos, digest in zip(rows["pos"], rows["claimed"])]
    return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": rows["subroot"], "root": root,
                         "proof": [c[0] for c in climbed], "folded_root": [c[1] for c in climbed]})


def prove(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """Proofs for ``leaves``, all or some of a manifest's, against its ``nodes``.

    Returns ``doc_id, leaf, subroot, root``, the digest ``proof`` of all siblings from the leaf to the root, and
    ``folded_root``, the root that the leaf's ``claimed`` digest and these siblings lead to.
    """
    # As text, an id passes through pandas unchanged even beside a null.
    id_type = leaves.schema["doc_id"].dataType
    runs = leaves.withColumns({"run": F.floor(F.col("pos") / RUN), "doc_id": F.col("doc_id").cast("string")})
    coordinates = runs.select("tree", "run", "leaves", "pos", "top_pos", "top_leaves").groupBy("tree", "run").applyInPandas(
        _missing_nodes, "tree long, run long, of long, level int, pos long")
    fetched = coordinates.join(nodes.select(F.col("tree").alias("of"), "level", "pos", "digest"), ["of", "level", "pos"])
    proofs = runs.groupBy("tree", "run").cogroup(fetched.groupBy("tree", "run")).applyInPandas(
        _prove_run, "doc_id string, leaf string, subroot string, root string, proof string, folded_root string")
    return proofs.withColumn("doc_id", F.col("doc_id").cast(id_type))
