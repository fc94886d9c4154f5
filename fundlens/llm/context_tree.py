"""Scores texts with a context-tree weighting model of bytes.

The model predicts a text byte by byte.  A text is its words, each closed by a
space, and a line feed as its end; every byte is predicted from the ``DEPTH``
bytes before it, across words (before a text stand line feeds).  A byte is eight
binary decisions, and each decision has a context tree.  A tree node estimates
its next bit from the training counts (Krichevsky-Trofimov) and is weighted
against its children by how well each would have coded the training data, so
the prediction mixes the estimates of all depths.  Contexts that training never
showed use the mixture of the longest known one.

A step is a byte with its context; each distinct step is counted and scored
once.  Steps are dealt to tasks by the two bytes before the predicted one, so
that a task holds whole subtrees.  Their roots are merged on the driver: there are
at most 2**24 of them, however many texts there are, and in practice far fewer.
Texts then look up their steps: the ``common_steps`` most frequent ones in a
broadcast table of that size, all others by a join.  The word-frequency model
beside it looks its words up in the same way.

Defined cases: a null text is an empty one and consists of its end alone; a very
long text is scored whole; repeated rows are scored each, and train the model as
often; an empty table gives no rows.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import store

DEPTH = 5
ROOT_DEPTH = 2  # subtrees start below contexts of so many bytes
END = b"\n"
COUNTED_AT_ONCE = 8_000_000  # steps that a task gathers before it counts them
SCORED_AT_ONCE = 300_000     # distinct steps, in whole subtrees, that a task builds trees of at a time
SPELLED_AT_ONCE = 4_000_000  # bytes of text that a task looks up at a time
_LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def word_list(text: str | None) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def is_held_out(key, folds: int = 5, fold: int = 1) -> bool:
    """Whether a document is kept out of training, by a checksum of its id."""
    return zlib.crc32(str(key).encode()) % folds == fold


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, trained, seen)``: occurrences in the training texts and in all texts; the end counts as a word."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            trained, held = Counter(), Counter()
            for key, text in zip(batch["id"], batch["text"]):
                counts = held if is_held_out(key) else trained
                counts.update(word_list(text))
                counts[END] += 1
            words = list(trained.keys() | held.keys())
            yield pd.DataFrame({"word": words, "trained": [trained[w] for w in words],
                                "seen": [trained[w] + held[w] for w in words]})

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(count, "word binary, trained long, seen long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


def spell(words: list[bytes]) -> bytes:
    """A text as the model reads it, led by the line feeds that stand before it."""
    return END * DEPTH + b" ".join([*words, END])


def text_steps(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the spelled texts with the DEPTH bytes before it as one number, and the place of its text."""
    line = np.frombuffer(b"".join(spelled), np.uint8)
    size = max(0, len(line) - DEPTH)
    steps = np.zeros(size, np.int64)
    for k in range(DEPTH + 1):
        steps <<= 8
        steps |= line[k:k + size]
    sizes = np.array([len(text) for text in spelled], np.int64)
    owners = np.repeat(np.arange(len(spelled)), sizes)[DEPTH:]
    # The bytes that lead a text are not predicted.
    within = np.arange(DEPTH, len(line)) - np.repeat(np.cumsum(sizes) - sizes, sizes)[DEPTH:]
    real = within >= DEPTH
    return steps[real], owners[real]


def count_steps(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(step, trained, seen)``: occurrences in the training texts and in all texts."""
    def counted(waiting: dict[bool, list[bytes]]) -> pd.DataFrame:
        parts = []
        for held, spelled in waiting.items():
            step, n = np.unique(text_steps(spelled)[0], return_counts=True)
            parts.append(pd.DataFrame({"step": step, "trained": n * (not held), "seen": n}))
        return pd.concat(parts)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = {True: [], False: []}, 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                spelled = spell(word_list(text))
                waiting[is_held_out(key)].append(spelled)
                size += len(spelled)
                if size >= COUNTED_AT_ONCE:
                    yield counted(waiting)
                    waiting, size = {True: [], False: []}, 0
        yield counted(waiting)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(count, "step long, trained long, seen long")
            .groupBy("step").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by six so that it holds from 0.5 on."""
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y**3)
            - np.log(x * (x + 1) * (x + 2)) - np.log((x + 3) * (x + 4) * (x + 5)))


class Level:
    """Nodes of one depth: a context and a decision each, with counts, own and best log probability of the training bits."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
        # A node's best code mixes its own estimate and its children's codes.
        self.best = self.own if below is None else np.logaddexp(self.own, below) - math.log(2)

    def parents(self, depth: int) -> tuple[Level, np.ndarray]:
        """The nodes of ``depth`` above these, and each node's place among them."""
        # The byte farthest from the predicted one leaves the context.
        keys, places = np.unique(self.keys & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        total = lambda values: np.bincount(places, values, len(keys))
        return Level(keys, total(self.zeros), total(self.ones), total(self.best)), places

    def mix(self, mixed: np.ndarray, left: np.ndarray, one: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the contexts down to these nodes predict, from the same of their parents.

        ``mixed`` is what shorter contexts add to the chance of a one, ``left`` the weight not yet given, and ``one``
        the chance if the context ends here.
        """
        known = self.zeros + self.ones > 0
        estimate, weight = (self.ones + 0.5) / (self.zeros + self.ones + 1), np.exp(self.own - self.best - math.log(2))
        return (np.where(known, mixed + left * weight * estimate, mixed), np.where(known, left * (1 - weight), left),
                np.where(known, mixed + left * estimate, one))


def _grow(steps: np.ndarray, trained: np.ndarray) -> tuple[list[Level], list[np.ndarray]]:
    """Levels from the deepest up to ROOT_DEPTH; the places of the steps' bits, then of each level's nodes one above."""
    byte = steps & 255
    # The bits before a decision, led by a 1, name it.
    decisions = np.stack([byte >> 8 - k | 1 << k for k in range(8)])
    bits = np.stack([byte >> 7 - k & 1 for k in range(8)])
    keys, places = np.unique((steps >> 8 << 8) | decisions, return_inverse=True)
    places = places.reshape(decisions.shape)
    total = lambda weights: np.bincount(places.ravel(), weights.ravel(), len(keys))
    levels, links = [Level(keys, total((1 - bits) * trained), total(bits * trained))], [places]
    for depth in range(DEPTH - 1, ROOT_DEPTH - 1, -1):
        level, up = levels[-1].parents(depth)
        levels.append(level)
        links.append(up)
    return levels, links


def _whole_subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by subtree, regrouped so that no subtree is cut."""
    waiting, size, enough = [], 0, SCORED_AT_ONCE
    for frame in frames:
        waiting.append(frame)
        size += len(frame)
        if size >= enough:
            rows = pd.concat(waiting)
            cut = int(np.searchsorted(rows["subtree"].to_numpy(), rows["subtree"].iloc[-1]))
            if cut:
                yield rows[:cut]
            waiting, size = [rows[cut:]], len(rows) - cut
            enough = max(SCORED_AT_ONCE, 2 * size)
    if size:
        yield pd.concat(waiting)


def step_scores(steps: DataFrame) -> DataFrame:
    """``(step, seen, score)``: log10 probability of each step's last byte after its context.

    ``steps`` holds distinct steps with their training counts (``trained``, 0 for those never trained on).
    """
    dealt = (steps.withColumn("subtree", F.shiftright("step", 8).bitwiseAND((1 << 8 * ROOT_DEPTH) - 1))
             .repartition("subtree").sortWithinPartitions("subtree"))

    def roots(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_subtrees(frames):
            top = _grow(rows["step"].to_numpy(), rows["trained"].to_numpy())[0][-1]
            yield pd.DataFrame({"key": top.keys, "zeros": top.zeros, "ones": top.ones, "best": top.best})

    top = dealt.filter("trained > 0").mapInPandas(roots, "key long, zeros double, ones double, best double").toPandas()
    level = Level(*(top[name].to_numpy() for name in ("key", "zeros", "ones")))
    level.best = top["best"].to_numpy()
    above, links = [], []
    for depth in range(ROOT_DEPTH - 1, -1, -1):
        level, up = level.parents(depth)
        above.append(level)
        links.append(up)
    size = len(level.keys)
    values = level.mix(np.zeros(size), np.ones(size), np.full(size, 0.5))
    for level, up in zip(above[-2::-1], links[:0:-1]):
        values = level.mix(*(v[up] for v in values))
    # By context and decision; what training never showed falls back on shorter contexts.
    table = pd.DataFrame(dict(zip(("mixed", "left", "one"), values)), index=above[0].keys)
    shorter = pd.DataFrame({"mixed": 0.0, "left": 1.0, "one": 0.5}, index=range(1, 256))
    root = above[-1].keys
    shorter.loc[root] = np.column_stack(above[-1].mix(np.zeros(len(root)), np.ones(len(root)), np.full(len(root), 0.5)))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_subtrees(frames):
            step = rows["step"].to_numpy()
            levels, links = _grow(step, rows["trained"].to_numpy())
            keys = levels[-1].keys & ((1 << 8 * ROOT_DEPTH) - 1)
            up = table.reindex(keys)
            lost = up["one"].isna().to_numpy()
            up[lost] = shorter.loc[keys[lost] & 255].to_numpy()
            values = levels[-1].mix(*(up[name].to_numpy() for name in ("mixed", "left", "one")))
            for level, link in zip(levels[-2::-1], links[:0:-1]):
                values = level.mix(*(v[link] for v in values))
            ones = values[2][links[0]]
            bits = np.stack([step >> 7 - k & 1 for k in range(8)])
            yield pd.DataFrame({"step": step, "seen": rows["seen"].to_numpy(),
                                "score": np.log10(np.where(bits == 1, ones, 1 - ones)).sum(axis=0)})

    return dealt.mapInPandas(score, "step long, seen long, score double")


def _most_frequent(scores: DataFrame, limit: int) -> DataFrame:
    """About the ``limit`` most frequent rows, and never more: those seen more often than a count that all others keep to.

    Counts are tallied first, so that tasks send the driver no rows that it does not need.
    """
    tally = scores.groupBy(F.floor(F.log2("seen") * 16).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    least, rows = None, 0
    for size, n in sorted(tally.collect(), reverse=True):
        rows += n
        if rows > limit:
            break
        least = size
    return scores.filter(F.lit(False) if least is None else F.floor(F.log2("seen") * 16) >= least).drop("seen")


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                common_words: int = 100_000, common_steps: int = 2_000_000) -> DataFrame:
    """Per document: id, held_out, n_tokens, n_known, train_tokens, base_score, score and code length per byte."""
    spark, texts = docs.sparkSession, docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = store(count_words(texts, "id", "text"), "word_counts")
    total, distinct = counted.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    base = F.log10((F.col("trained") + 0.5) / (total + 0.5 * (distinct + 1)))
    known_words = counted.select("word", "seen", (F.col("trained") > 0).cast("long").alias("known"), base.alias("base"))
    top = _most_frequent(known_words, common_words).collect()
    common = spark.sparkContext.broadcast({bytes(r["word"]): (r["known"], r["base"]) for r in top})

    scores = store(step_scores(store(count_steps(texts, "id", "text"), "context_steps")), "context_scores")
    top = _most_frequent(scores, common_steps).toArrow()
    frequent = spark.sparkContext.broadcast((top["step"].to_numpy(), top["score"].to_numpy()))
    kind = dict(texts.dtypes)["id"]

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per document with its common words' and steps' sums, and a row for each of its others."""
        table, row = common.value, TaskContext.get().partitionId() << 40
        step_table, step_values = pd.Index(frequent.value[0]), frequent.value[1]

        def summed(found: list[tuple], spelled: list[bytes], rare_words: list[tuple], first: int) -> pd.DataFrame:
            steps, owners = text_steps(spelled)
            at = step_table.get_indexer(steps)
            hit = at >= 0
            whole = pd.DataFrame(found, columns=["id", "bytes", "n", "known", "base"])
            whole["row"] = np.arange(first, first + len(found))
            whole["score"] = np.bincount(owners[hit], step_values[at[hit]], len(found))
            words = pd.DataFrame(rare_words, columns=["row", "word", "n"])
            others = pd.DataFrame({"row": owners[~hit] + first, "step": steps[~hit], "n": 1})
            rows = pd.concat([whole, words, others])[["row", "id", "bytes", "word", "step", "n", "known", "base", "score"]]
            return rows.astype({"row": "int64", "bytes": "Int64", "step": "Int64", "n": "int64", "known": "Int64"}
                               | ({"id": "Int64"} if kind in ("bigint", "int") else {}))

        found, spelled, rare_words, size = [], [], [], 0
        for batch in batches:
            for key, text in zip(batch["id"], batch["text"]):
                words = word_list(text)
                counts = Counter(words)
                counts[END] += 1
                known, base_sum = 0, 0.0
                for word, n in counts.items():
                    if in_table := table.get(word):
                        known += n * in_table[0]
                        base_sum += n * in_table[1]
                    else:
                        rare_words.append((row + len(found), word, n))
                found.append((key, len((text or "").encode("utf-8", "replace")), len(words) + 1, known, base_sum))
                spelled.append(spell(words))
                size += len(spelled[-1])
                if size >= SPELLED_AT_ONCE:
                    yield summed(found, spelled, rare_words, row)
                    row += len(found)
                    found, spelled, rare_words, size = [], [], [], 0
        if found:
            yield summed(found, spelled, rare_words, row)

    rows = store(texts.mapInPandas(look_up, f"row long, id {kind}, bytes long, word binary, step long, n long, "
                                            "known long, base double, score double"), "text_words")
    rare_words = rows.filter("word is not null").select("row", "word", "n").join(known_words, "word").select(
        "row", (F.col("n") * F.col("known")).alias("known2"), (F.col("n") * F.col("base")).alias("base2"),
        F.lit(0.0).alias("score2"))
    rare_steps = rows.filter("step is not null").select("row", "step", "n").join(scores, "step").select(
        "row", F.lit(0).cast("long").alias("known2"), F.lit(0.0).alias("base2"), (F.col("n") * F.col("score")).alias("score2"))
    rare = rare_words.unionByName(rare_steps).groupBy("row").agg(
        *[F.sum(c).alias(c) for c in ("known2", "base2", "score2")])
    whole = rows.filter("bytes is not null").join(rare, "row", "left").na.fill(0, ["known2", "base2", "score2"])
    score = F.col("score") + F.col("score2")
    return whole.select(
        F.col("id").alias(id_col), (F.crc32(F.col("id").cast("string")) % 5 == 1).alias("held_out"),
        F.col("n").alias("n_tokens"), (F.col("known") + F.col("known2")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("base2")).alias("base_score"),
        score.alias("score"), (-score / math.log10(2) / (F.col("bytes") + 1)).alias("bits_per_byte"))
