"""From raw documents to shuffled training shards, in five stored stages.

Each stage takes what the one before it kept.  All but the last return the
columns of ``documents``; the last adds each row's shard and slot.

Defined cases: null and empty texts fail the quality rules; rows that share an
id are judged by their own text, and stay or go together in the later stages;
very long texts are read whole; further columns pass through unchanged,
whatever their names (but ``shard`` and ``slot`` are replaced at the end); an
empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.llm import benchmark_leaks, line_quality, queries, sharding, shingle_join
from fundlens.session import apply_required_conf
from fundlens.sources.storage import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules and takes boilerplate lines out of the others."""
    # Rows with the same id, text and source share their verdict; their columns are named apart from those of ``docs``.
    key = F.xxhash64("doc_id", "text", "source")
    ruled = store(line_quality.apply_quality_rules(docs.select(key.alias("__row"), "text", "source"), "__row").select(
        "__row", "kept", F.col("removed_lines").alias("__removed")).filter("not kept or __removed is not null")
        .dropDuplicates(["__row"]), "verdicts")
    rejected = ruled.filter("not kept").select("__row")
    lost = ruled.filter("kept and __removed is not null").select("__row", "__removed")
    text = line_quality.without_lines(F.col("text"), F.col("source"), F.col("__removed"))
    return (docs.withColumn("__row", key).join(rejected, "__row", "left_anti").join(lost, "__row", "left")
            .withColumns({"text": text}).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of similar ones."""
    others = shingle_join.similar_documents(docs).filter("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold items of the benchmark."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    leaked = benchmark_leaks.find_leaks(docs, items).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and leaves out documents so that sources come near their target weights."""
    mixed, _, _ = queries.mixed_documents(store(queries.with_sizes(docs), "sized_documents"), "__copies")
    return (mixed.filter("__copies > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))


def shuffle_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every row its shard and slot of a uniform shuffle."""
    return sharding.shuffle_into_shards(docs, queries.SHARDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("similar documents", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", shuffle_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir``; each stage's result is stored and read back."""
    apply_required_conf(spark)
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
