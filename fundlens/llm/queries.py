"""Corpus queries: each applies one operator to a whole table of a data folder.

``folder`` holds one Parquet table per name (``documents``, ``pages``,
``benchmark``).  The operators return texts, spans and files; these functions
derive one compact row per document or page from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import (benchmark_leaks, context_tree, licenses, line_quality, merkle_manifest, mixing, quality_model,
                          ranked_search, sharding, shingle_join, site_style, warc)
from fundlens.llm.text import CAPITALS, words
from fundlens.session import apply_required_conf, new_run_dir
from fundlens.sources.storage import store

SHARDS = 8
BEST_DOCUMENTS = 50
GOOD_ENOUGH = 0.3  # chance of being good from which a document counts as good


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    apply_required_conf(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot after a uniform shuffle into shards of equal row counts."""
    placed = sharding.shuffle_into_shards(_table(spark, folder, "documents"), SHARDS)
    return placed.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rotating_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, for sources ordered by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1 + k % 3 for k, s in enumerate(ordered)}


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with what the mix looks at: the number of words and the sources of each."""
    return docs.withColumns({"__mixed_words": F.size(words(F.col("text"))).cast("long"), "__mixed_sources": F.array("source")})


def mixed_documents(sized: DataFrame, copies_col: str = "copies") -> tuple[DataFrame, dict, dict]:
    """Documents of ``with_sizes`` with the copies that the mix takes, and each source's size and target in words."""
    totals = mixing.source_totals(sized, "__mixed_words", "__mixed_sources")
    sizes = {members[0]: size for members, size in totals.items()}
    targets = mixing.share_out(sizes, rotating_weights(list(sizes)))
    return (mixing.mix_sources(sized, totals, targets, "__mixed_words", "__mixed_sources", copies_col=copies_col),
            sizes, targets)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with weights 1, 2, 3 over the sources takes."""
    docs = _table(spark, folder, "documents")
    # Stored without the texts, so that they are split into words once.
    mixed, sizes, targets = mixed_documents(store(with_sizes(docs.select("doc_id", "source", "text")).drop("text"), "sizes"))
    shares = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes],
                                   "__mixed_source string, source_size long, target double")
    return (mixed.join(shares, mixed["source"].eqNullSafe(shares["__mixed_source"]))
            .select("doc_id", F.col("__mixed_words").alias("size"), "source_size", "target",
                    (F.col("__mixed_words") * F.col("copies")).alias("taken")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text measures and whether the quality rules keep it."""
    return line_quality.apply_quality_rules(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed_lines"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page into compressed archives, equal payloads once, and lists the records read back."""
    path = f"{new_run_dir(spark, 'warc')}/archives"
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return site_style.extract_main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and matched license templates of every document.

    ``score`` is 1 if a template matches, 0.5 if a license is only named, else 0.
    """
    found = licenses.scan_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    starts, named = F.transform("phrases", lambda x: x["start"]), F.transform("phrases", lambda x: x["label"])
    all_labels = F.concat(named, F.transform("matches", lambda x: x["label"]))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(named).alias("base_labels"), listed(all_labels).alias("labels"),
        F.when(F.size("matches") > 0, 1.0).when(F.size("phrases") > 0, 0.5).otherwise(0.0).alias("score"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, one row per document and item."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and its component of similar documents."""
    return shingle_join.similar_documents(_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a context-tree model, beside that of a word-frequency model."""
    return context_tree.score_texts(_table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item, by the words they share."""
    return ranked_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"),
                                        BEST_DOCUMENTS)


def document_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof against the manifest; a third are checked with their capitals made small, as if tampered with."""
    tampered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    text = F.when(tampered, F.translate("text", CAPITALS, CAPITALS.lower())).otherwise(F.col("text"))
    leaves, nodes = merkle_manifest.build_manifest(_table(spark, folder, "documents"), text)
    return merkle_manifest.prove(leaves, nodes).select(
        "doc_id", "leaf", "subroot", "root", F.col("proof").alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of being good, learned from the labelled ones."""
    scored = quality_model.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_ENOUGH).cast("int"))
