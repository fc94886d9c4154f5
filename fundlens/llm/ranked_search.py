"""Ranked lexical search: the best documents for each of many queries, from a length-stratified index.

A term is a run of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case.  With N documents
that hold a term, L terms in all of them, and df documents that hold the term in question, a document of n terms that
holds a term tf times gains

    floor(1000 ln((2N + 2) / (2 df + 1))) * (10^9 tf div (1000 tf + 20 m)),  m = 50 + (50 n N div L)

for each distinct term of the query.  All but the logarithm is done in 64-bit integers, so results never depend on
how the documents are split up.

Every task indexes the documents that it reads.  Those of equal m form a stratum, and a term's postings lie in order
of stratum and tf: all postings of one stratum and tf gain the same, which is computed once.  A stratum's bound for a
query is the sum of its terms' highest gains there.  Strata are visited from the highest bound down until no bound
reaches the k-th best score found so far.

Defined cases: a null or blank text has no terms, is never found and counts for nothing; a query without terms finds
nothing; queries that share an id count as one; repeated documents are ranked each; equal scores go by ascending
``doc_id``, null last; an empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.text import CAPITALS, text_slices
from fundlens.sources.storage import store

# What separates terms: every ASCII character but letters and digits.
TERM_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
INDEX_POSTINGS = 4_000_000   # postings that a task indexes at a time
QUERY_CHARACTERS = 32 << 20  # query text handed to every task; longer query sets are searched in blocks
LAST_ID = np.iinfo(np.int64).max  # stands for a null doc_id, which goes last among equal scores


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id_col, term)``, each distinct term of a query once."""
    lowered = F.translate(text_col, CAPITALS, CAPITALS.lower())
    return (queries.select(id_col, F.explode(F.split(lowered, TERM_BREAK)).alias("term"))
            .filter("term != ''").distinct())


def _counter(vocabulary: list[str]):
    """A function for ``mapInArrow``: documents to their number of terms and their counts of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, width = pa.array(vocabulary, pa.string()), max(1, len(vocabulary))
        for batch in batches:
            for part in text_slices(batch, "text"):
                split = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part["text"], "")), TERM_BREAK)
                found, owners = split.flatten(), pc.list_parent_indices(split)
                filled = pc.not_equal(found, "")
                lengths = np.bincount(owners.filter(filled).to_numpy(), minlength=len(part))
                places = pc.index_in(found, value_set=asked)
                known = places.is_valid()
                keys = owners.filter(known).to_numpy().astype(np.int64) * width + places.filter(known).to_numpy()
                keys, times = np.unique(keys, return_counts=True)
                ends = np.searchsorted(keys, np.arange(len(part) + 1) * width).astype(np.int32)
                listed = lambda values: pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(lengths.astype(np.int64)), listed(keys % width), listed(times)],
                    names=["doc_id", "n", "terms", "times"])
    return count


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


class StratifiedIndex:
    """Postings of a set of documents by term, stratum of equal ``m`` and tf.

    ``owners`` holds each posting's document as a position in ``doc_ids`` and ``m``.
    """

    def __init__(self, doc_ids: np.ndarray, m: np.ndarray, owners: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 n_terms: int):
        self.doc_ids = doc_ids
        levels, stratum = np.unique(m, return_inverse=True)
        self.n_strata = len(levels)
        order = np.lexsort((times, stratum[owners], terms))
        self.owners, terms, times = owners[order], terms[order].astype(np.int64), times[order].astype(np.int64)
        strata = stratum[self.owners]
        # A cell holds a term's postings in one stratum, a step those of equal tf within it.
        new_cell = np.diff(terms * self.n_strata + strata, prepend=-1) != 0
        new_step = new_cell | (np.diff(times, prepend=-1) != 0)
        at = np.flatnonzero(new_step)
        gains = 10**9 * times[at] // (1000 * times[at] + 20 * levels[strata[at]])
        self.gains = gains[np.cumsum(new_step) - 1]
        self.starts = np.flatnonzero(new_cell)
        self.ends = np.append(self.starts[1:], len(terms))
        self.cell_strata = strata[self.starts]
        self.top_gains = self.gains[self.ends - 1]
        self.term_cells = np.searchsorted(terms[self.starts], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]):
        """``best`` (ids and scores, best first) after adding this index's documents, cut to ``k``."""
        first, last = self.term_cells[terms], self.term_cells[terms + 1]
        cells, cell_weights = _ranges(first, last), np.repeat(weights, last - first)
        bounds = np.zeros(self.n_strata, np.int64)
        np.add.at(bounds, self.cell_strata[cells], cell_weights * self.top_gains[cells])
        order, done, step = np.argsort(-bounds, kind="stable"), 0, 1
        while done < len(order):
            floor = best[1][-1] if len(best[1]) == k else 1
            visit = order[done:done + step]
            visit = visit[bounds[visit] >= floor]
            if not len(visit):
                break
            chosen = np.isin(self.cell_strata[cells], visit)
            best = self._add(cells[chosen], cell_weights[chosen], floor, k, best)
            done, step = done + step, 2 * step
        return best

    def _add(self, cells, weights, floor, k, best):
        starts, ends = self.starts[cells], self.ends[cells]
        places = _ranges(starts, ends)
        owners, places_of = np.unique(self.owners[places], return_inverse=True)
        scores = np.zeros(len(owners), np.int64)
        np.add.at(scores, places_of, np.repeat(weights, ends - starts) * self.gains[places])
        good = scores >= floor
        ids = np.concatenate([best[0], self.doc_ids[owners[good]]])
        scores = np.concatenate([best[1], scores[good]])
        order = np.lexsort((ids, -scores))[:k]
        return ids[order], scores[order]


def _searcher(queries: list[tuple[np.ndarray, np.ndarray]], n_terms: int, n_docs: int, n_all: int, k: int):
    """A function for ``mapInArrow``: counted documents to the task's ``k`` best for each query."""
    def index(parts: list[pa.RecordBatch]) -> StratifiedIndex:
        table = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: table[name].combine_chunks() if table.num_rows else table[name]
        ids = column("doc_id").fill_null(LAST_ID).to_numpy(zero_copy_only=False).astype(np.int64)
        m = 50 + 50 * column("n").to_numpy() * n_docs // n_all
        owners = pc.list_parent_indices(column("terms")).to_numpy().astype(np.int64)
        return StratifiedIndex(ids, m, owners, column("terms").flatten().to_numpy(),
                               column("times").flatten().to_numpy(), n_terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        parts, postings = [], 0

        def add_parts():
            found = index(parts)
            for at, (terms, weights) in enumerate(queries):
                best[at] = found.search(terms, weights, k, best[at])

        for batch in batches:
            parts.append(batch)
            postings += len(batch["terms"].flatten())
            if postings >= INDEX_POSTINGS:
                add_parts()
                parts, postings = [], 0
        if postings:
            add_parts()
        for at, (ids, scores) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), at, np.int32)), pa.array(ids, mask=ids == LAST_ID), pa.array(scores)],
                    names=["query", "doc_id", "score"])
    return search


def _best(found: DataFrame, keys: list[Column | str], k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _search_block(docs: DataFrame, asked: DataFrame, id_col: str, k: int) -> DataFrame:
    """The ``k`` best documents for the queries of ``asked``, whose terms fit on every machine."""
    queries = asked.groupBy(id_col).agg(F.collect_list("term").alias("terms")).collect()
    vocabulary = sorted({term for query in queries for term in query.terms})
    counted = store(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _counter(vocabulary), "doc_id long, n long, terms array<int>, times array<int>").filter("n > 0"), "term_counts")
    n_docs, n_all = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], np.int64)
    place = {term: at for at, term in enumerate(vocabulary)}
    numbered = [np.array([place[t] for t in query.terms], np.int64) for query in queries]
    found = counted.mapInArrow(_searcher([(terms, weights[terms]) for terms in numbered], len(vocabulary), n_docs,
                                         n_all or 1, k), "query int, doc_id long, score long")
    # Every task sends its best; they meet in groups first, so that no task gets those of all others at once.
    found = _best(_best(found, ["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], k).drop("rank"), ["query"], k)
    id_type = asked.schema[id_col].dataType
    names = docs.sparkSession.createDataFrame([(at, query[0]) for at, query in enumerate(queries)],
                                              f"query int, `{id_col}` {id_type.simpleString()}")
    return found.join(F.broadcast(names), "query").select(id_col, "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "item_id",
                   text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``docs`` (``doc_id``, ``text``) for each query: id, ``rank``, ``doc_id``, ``score``."""
    asked = store(query_terms(queries, id_col, text_col), "query_terms")
    size = asked.agg(F.sum(F.length("term") + 1)).first()[0] or 0
    blocks = math.ceil(size / QUERY_CHARACTERS) or 1
    found = None
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64(id_col), F.lit(blocks)) == block)
        ranked = _search_block(docs, part, id_col, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found
