"""Benchmark items in training documents: BM25 retrieval with block-max WAND, then exact overlap.

The test items form an inverted index.  Every document is cut into overlapping
passages, and every passage is a query that retrieves all items scoring above
the threshold.  Scores are divided by the score an item gives itself, so one
threshold serves items of any length.  Block-max WAND skips items whose upper
bound stays below the threshold.  Words that many items share cannot lift any
item to the threshold by themselves, so passages in which the other words
cannot make up the rest for any item are passed over before.

A retrieved item counts as leaked if the text around the passage holds enough
of its question and of its answer, measured in runs of ``RUN`` words.  The
answer is the last sentence of an item, the question all before it; an item of
one sentence is all question.

The index is built in blocks of ``block_items`` items, each scanned over all
documents, so its size in a task is bounded whatever the size of the test set.
Word frequencies and the mean length come from all items, so that scores do not
depend on the blocks.

Defined cases: null and empty texts hold no items and are no items; very long
texts are read whole; a repeated document or item gives its rows again; further
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources.storage import store

PASSAGE, STRIDE, ENTRY, RUN, BLOCK = 128, 64, 64, 4, 32
HITS = "item {kind}, score double, question_overlap double, answer_overlap double, first_word long, last_word long"

# Bytes of words as in license scanning: digits, letters in lower case, everything beyond ASCII.
_FOLD = bytes(b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 32
              for b in range(256))


def word_list(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _runs(words: list[bytes]) -> set[tuple]:
    n = min(RUN, len(words))
    return set(zip(*(words[k:] for k in range(n)))) if n else set()


def _entries(words: list[bytes]) -> list[Counter]:
    """Word counts of the entries that stand for an item; long items are indexed in pieces that fit into a passage."""
    return [Counter(words[at:at + ENTRY]) for at in range(0, len(words), ENTRY)
            if at == 0 or len(words) - at >= ENTRY // 2]


class Frequencies(NamedTuple):
    """What BM25 knows of all entries: their number, their words in all, and the entries that hold each word."""

    entries: int
    words: int
    holding: Mapping[bytes, int]


def frequencies(texts: Iterable[str | None]) -> Frequencies:
    """Frequencies over the entries of ``texts``."""
    entries = [entry for text in texts for entry in _entries(word_list(text))]
    return Frequencies(len(entries), sum(map(Counter.total, entries)), Counter(w for entry in entries for w in entry))


class LeakIndex:
    """Inverted index of test items with normalised BM25 scores and block maxima.

    ``known`` are the frequencies over all items, of which ``items`` may be a part.
    """

    def __init__(self, items: list[tuple], threshold: float, known: Frequencies, k1: float = 1.2, b: float = 0.75):
        self.threshold = threshold
        self.items, self.entries, entry_words = [], [], []
        for key, text in items:
            sentences = [w for w in map(word_list, re.split(r"(?<=[.!?])\s+", (text or "").strip())) if w]
            if not sentences:
                continue
            words = [w for s in sentences for w in s]
            answer = sentences[-1] if len(sentences) > 1 else []
            question = words[:len(words) - len(answer)]
            self.items.append((key, _runs(question), _runs(answer), len(words)))
            for entry in _entries(words):
                self.entries.append(len(self.items) - 1)
                entry_words.append(entry)
        postings: dict[bytes, list] = {}
        for entry, words in enumerate(entry_words):
            scale = k1 * (1 - b + b * words.total() * known.entries / known.words)
            parts = {w: math.log1p((known.entries - known.holding[w] + 0.5) / (known.holding[w] + 0.5)) * n * (k1 + 1) / (n + scale)
                     for w, n in words.items()}
            own = sum(parts.values())
            for w, part in parts.items():
                postings.setdefault(w, []).append((entry, part / own))
        # Per word: entries, their scores, each block's last entry and largest score, the largest of all.
        self.lists = {}
        for w, rows in postings.items():
            ids, scores = [e for e, _ in rows], [s for _, s in rows]
            starts = range(0, len(ids), BLOCK)
            self.lists[w] = (ids, scores, [ids[min(k + BLOCK, len(ids)) - 1] for k in starts],
                             [max(scores[k:k + BLOCK]) for k in starts], max(scores))
        # The most shared words, as long as they give no entry more than 0.6 of the threshold.
        common, given = set(), [0.0] * len(entry_words)
        for w in sorted(self.lists, key=lambda w: (-len(self.lists[w][0]), w)):
            ids, scores = self.lists[w][:2]
            if any(given[e] + s > 0.6 * threshold for e, s in zip(ids, scores)):
                break
            for e, s in zip(ids, scores):
                given[e] += s
            common.add(w)
        # Score an entry still needs from the other words, and these words' postings in a row.
        self.needed = threshold - np.array(given) - 1e-9
        others = [w for w in self.lists if w not in common]
        self.row = {w: k for k, w in enumerate(others)}
        self.ends = np.cumsum([0] + [len(self.lists[w][0]) for w in others])
        self.posted = np.array([e for w in others for e in self.lists[w][0]], dtype=np.int64)
        self.scores = np.array([s for w in others for s in self.lists[w][1]])

    def promising(self, words: list[bytes]) -> list[int]:
        """Starts of the passages in which the less shared words give some entry what it needs."""
        rows = np.fromiter(map(self.row.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        places = np.flatnonzero(rows >= 0)
        rows = rows[places]
        sizes = self.ends[rows + 1] - self.ends[rows]
        if not sizes.sum():
            return []
        within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = np.repeat(self.ends[rows], sizes) + within
        # A word lies in the passage that starts in its stride and in the ones before.
        last, entries = np.repeat(places // STRIDE, sizes), self.posted[at]
        final = max(0, -(-(len(words) - PASSAGE) // STRIDE))
        keys, scores = [], []
        for back in range(PASSAGE // STRIDE):
            inside = (last - back >= 0) & (last - back <= final)
            keys.append((last[inside] - back) * len(self.needed) + entries[inside])
            scores.append(self.scores[at][inside])
        found, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(inverse, np.concatenate(scores), len(found))
        return (np.unique(found[sums >= self.needed[found % len(self.needed)]] // len(self.needed)) * STRIDE).tolist()

    def retrieve(self, words: set[bytes]) -> list[tuple[int, float]]:
        """All entries that score at least the threshold for the query, by block-max WAND."""
        threshold = self.threshold
        cursors = [[self.lists[w], 0] for w in words if w in self.lists]
        found = []
        while cursors:
            cursors.sort(key=lambda c: c[0][0][c[1]])
            total, pivot = 0.0, None
            for k, (rows, _) in enumerate(cursors):
                total += rows[4]
                if total >= threshold:
                    pivot = k
                    break
            if pivot is None:
                break
            entry = cursors[pivot][0][0][cursors[pivot][1]]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0][0][cursors[pivot + 1][1]] == entry:
                pivot += 1
            # Upper bound from the blocks in which the entry would stand, and where the nearest of them ends.
            total, ends = 0.0, []
            for rows, _ in cursors[:pivot + 1]:
                block = bisect_left(rows[2], entry)
                if block < len(rows[2]):
                    total += rows[3][block]
                    ends.append(rows[2][block])
            if total >= threshold:
                score = 0.0
                for cursor in cursors[:pivot + 1]:
                    ids, scores = cursor[0][:2]
                    at = bisect_left(ids, entry, cursor[1])
                    if at < len(ids) and ids[at] == entry:
                        score += scores[at]
                        at += 1
                    cursor[1] = at
                if score >= threshold:
                    found.append((entry, score))
            else:
                # No entry up to there can pass, unless a list beyond the pivot joins in.
                after = [c[0][0][c[1]] for c in cursors[pivot + 1:pivot + 2]]
                goal = max(entry + 1, min([e + 1 for e in ends] + after))
                for cursor in cursors[:pivot + 1]:
                    cursor[1] = bisect_left(cursor[0][0], goal, cursor[1])
            cursors = [c for c in cursors if c[1] < len(c[0][0])]
        return found

    def leaks(self, text: str | None, least_question: float, least_answer: float) -> list[tuple]:
        """Per item found in ``text``: key, best score, overlaps, first and last word of the passage."""
        words = word_list(text)
        if not words or not self.entries:
            return []
        best: dict[int, tuple] = {}
        for start in self.promising(words):
            for entry, score in self.retrieve(set(words[start:start + PASSAGE])):
                item = self.entries[entry]
                if item in best and best[item][1] >= score:
                    continue
                key, question, answer, length = self.items[item]
                around = words[max(0, start - length):start + PASSAGE + length]
                runs = [set(zip(*(around[k:] for k in range(n)))) if n else set()
                        for n in (len(next(iter(part), ())) for part in (question, answer))]
                overlaps = [len(part & held) / len(part) if part else 1.0 for part, held in zip((question, answer), runs)]
                if overlaps[0] >= least_question and overlaps[1] >= least_answer:
                    best[item] = (key, score, *overlaps, start, min(start + PASSAGE, len(words)) - 1)
        return list(best.values())


def _frequency_table(tests: DataFrame) -> DataFrame:
    """``(word, entries, words, blocks)`` over all items: how many entries hold a word, and the blocks it is needed in.

    The row of the empty word counts all entries and their words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(w, n, block) for block, text in zip(batch["block"], batch["text"])
                                for entry in _entries(word_list(text)) for w, n in [(b"", entry.total()), *entry.items()]],
                               columns=["word", "n", "block"])

    return (tests.select("block", "text").mapInPandas(count, "word binary, n long, block long").groupBy("word")
            .agg(F.count(F.lit(1)).alias("entries"), F.sum("n").alias("words"), F.collect_set("block").alias("blocks")))


def find_leaks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", threshold: float = 0.5,
               least_question: float = 0.5, least_answer: float = 0.5, block_items: int = 20_000) -> DataFrame:
    """One row per document and benchmark item it holds: the id, ``item_id``, scores and the passage's words."""
    spark = docs.sparkSession
    kinds = {f.name: f.dataType.simpleString() for f in [*items.schema, *docs.schema]}
    schema = f"`{id_col}` {kinds[id_col]}, " + HITS.format(kind=dict(items.dtypes)[item_col])
    tests = items.select(F.col(item_col).alias("key"), F.col(item_text_col).alias("text"))
    blocks, found = max(1, -(-tests.count() // block_items)), None
    tests = tests.withColumn("block", F.pmod(F.xxhash64("key", "text"), F.lit(blocks)))
    table = store(_frequency_table(tests), "benchmark_words")
    for block in range(blocks):
        part = tests.filter(F.col("block") == block).collect()
        rows = {bytes(r["word"]): r for r in table.filter(F.array_contains("blocks", F.lit(block).cast("long"))).collect()}
        total = rows.get(b"")
        known = Frequencies(total["entries"] if total else 0, total["words"] if total else 0,
                            {w: r["entries"] for w, r in rows.items()})
        index = spark.sparkContext.broadcast(LeakIndex([(r["key"], r["text"]) for r in part], threshold, known))

        def scan(batches: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = [(key, *leak) for key, text in zip(batch["key"], batch["text"])
                        for leak in index.value.leaks(text, least_question, least_answer)]
                yield pd.DataFrame(rows, columns=[id_col, "item", "score", "question_overlap", "answer_overlap",
                                                  "first_word", "last_word"])

        hits = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).mapInPandas(scan, schema)
        found = hits if found is None else found.unionByName(hits)
    return found.withColumnRenamed("item", "item_id")
