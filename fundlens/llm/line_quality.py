"""Quality rules for documents, with line frequencies counted across documents.

Navigation texts, notices and other boilerplate come back line by line in
many documents of one host.  Lines are normalised (trimmed, lower-case) and
hashed; for every host the documents that hold a line are counted, and lines
above the limit are removed.  The limit is a number of documents, or on large
hosts a share of them, since ordinary short lines come back there as well.  A
document that has lost most of its text is rejected.

Copies of one text are no evidence of boilerplate, so equal texts count once.
Texts that differ at all count as different documents: a page of shared lines
with little text of its own looks just like an edited copy, and it is such
pages that must go.

Everything is a DataFrame expression.  Texts are read once; what follows works
on a stored table of hashes.  A null text has no words and no lines; a null
host is a host of its own; rows that share an id lose the lines that either
would lose.  Columns named like the new ones are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.llm.text import BREAK_CHARACTERS, words
from fundlens.sources.storage import store

SYMBOLS = "#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(BREAK_CHARACTERS))


def _line_hash(host: Column, line: Column) -> Column:
    return F.xxhash64(F.coalesce(host, F.lit("\x00")), F.lower(_trimmed(line)))


def _with_words(text: Column) -> Column:
    """Lines of ``text`` that hold a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: _trimmed(line) != "")


def _joined_hashes(df: DataFrame, kept: list[str], column: str, distance: int) -> DataFrame:
    """Replaces the hashes of runs of ``distance`` words by those of runs twice as long."""
    later = F.slice(column, 1 + distance, F.greatest(F.size(column) - distance, F.lit(0)))
    earlier = F.slice(column, F.lit(1), F.greatest(F.size(column) - distance, F.lit(0)))
    return df.select(*kept, F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b)).alias(column))


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    ``n_repeat_words`` counts the words that lie in a window of eight words
    found at least twice in the same text.
    """
    text, kept = F.coalesce(F.col(text_col), F.lit("")), [c for c in docs.columns if c not in MEASURES]
    df = docs.select(*kept, words(F.col(text_col)).alias("_words"), _with_words(F.col(text_col)).alias("_lines"))
    simple = [
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines")]
    kept_on = kept + MEASURES[:4]
    df = df.select(*kept, *simple, F.transform("_words", lambda w: F.xxhash64(w)).alias("_windows"))
    for distance in (1, 2, 4):
        df = _joined_hashes(df, kept_on, "_windows", distance)
    # Most texts repeat no window; only the others sort theirs by hash to find equal neighbours.
    df = df.select(*kept_on, F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .alias("_sorted"))

    def repeats(x: Column, k: Column) -> Column:
        return (F.coalesce(F.get("_sorted", k - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get("_sorted", k + 1)["h"] == x["h"], F.lit(False)))

    df = df.select(*kept_on, F.array_sort(F.transform(F.filter("_sorted", repeats), lambda x: x["i"]))
                   .alias("_starts"))
    # Each repeated window adds the words up to the next one, eight at most.
    gaps = F.transform("_starts", lambda p, k: F.least(
        F.lit(8), F.coalesce(F.get("_starts", k + 1) - p, F.lit(8))))
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)
    return df.select(*kept_on, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def line_table(docs: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` with ``text_hash``, ``host_hash`` and ``lines``: hash and length of each line that holds a word."""
    return docs.withColumns({
        "host_hash": F.xxhash64(F.coalesce(F.col(host_col), F.lit("\x00"))),
        "text_hash": F.xxhash64(text_col),
        "lines": F.transform(_with_words(F.col(text_col)), lambda line: F.struct(
            _line_hash(F.col(host_col), line).alias("line"), F.length(line).alias("chars")))})


def frequent_lines(lined: DataFrame, max_documents: int = 10, max_share: float = 0.0001) -> DataFrame:
    """``(line, documents)``: lines that too many different documents of a host hold.

    Too many are more than ``max_documents`` and more than ``max_share`` of the
    host's documents.  ``lined`` comes from ``line_table``.
    """
    hosts = lined.select("host_hash", "text_hash").distinct().groupBy("host_hash").agg(F.count(F.lit(1)).alias("all"))
    lines = lined.select("host_hash", "text_hash",
                         F.explode(F.array_distinct(F.transform("lines", lambda x: x["line"]))).alias("line"))
    # A line's hash includes its host, so it has one host only.
    return (lines.distinct().groupBy("line").agg(F.count(F.lit(1)).alias("documents"), F.min("host_hash").alias("host_hash"))
            .filter(F.col("documents") > max_documents).join(hosts, "host_hash")
            .filter(F.col("documents") > max_share * F.col("all")).select("line", "documents"))


def apply_quality_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
                        max_documents: int = 10, max_share: float = 0.0001, least_left: float = 0.3, least_words: int = 20,
                        most_repeated_percent: int = 30) -> DataFrame:
    """One row per document: id, measures, ``removed_lines`` (hashes), ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of them in repeated windows.  ``kept``: not
    failed, and at least ``least_left`` of the text stands in lines within the
    limit.  ``without_lines`` takes the removed lines out of the texts.
    Rows that repeat an id are judged each; an empty table gives no rows.
    """
    narrow = docs.select(F.col(id_col), F.col(text_col), F.col(host_col))
    lined = store(text_measures(line_table(narrow, text_col, host_col), text_col).drop(text_col, host_col)
                  .withColumn("_key", F.monotonically_increasing_id()), "line_quality")
    removed = (lined.select("_key", F.explode("lines").alias("x")).select("_key", "x.line", "x.chars")
               .join(frequent_lines(lined, max_documents, max_share), "line")
               .groupBy("_key").agg(F.collect_set("line").alias("removed_lines"), F.sum("chars").alias("_removed")))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    chars = F.aggregate("lines", F.lit(0).cast("long"), lambda total, x: total + x["chars"])
    return (lined.withColumn("_chars", chars).join(removed, "_key", "left")
            .select(id_col, *MEASURES, "removed_lines", failed.alias("base_failed"),
                    (~failed & (F.col("_chars") - F.coalesce("_removed", F.lit(0)) >= least_left * F.col("_chars")))
                    .alias("kept")))


def without_lines(text: Column, host: Column, removed_lines: Column) -> Column:
    """``text`` without the lines whose hashes are in ``removed_lines`` (null: none)."""
    left = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed_lines, _line_hash(host, line)))
    return F.when(removed_lines.isNull(), text).otherwise(F.array_join(left, "\n"))
