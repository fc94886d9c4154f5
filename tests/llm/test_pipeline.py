"""The pipeline's stages on made-up documents with repeated ids and columns named like their own."""

from __future__ import annotations

import random

import corpus_pipeline
from pyspark.sql import functions as F

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(spark):
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(60))
    rows = [(k, f"{text()}\n{text()}\nShared by all pages of the site", "en", "s", 0) for k in range(30)]
    rows += [rows[0], (0, text(), "en", "s", 0), (1, text(), None, "t", 0)]                # repeated ids
    rows += [(90, None, "en", "s", 0), (91, "", "en", None, 0), (92, "short", "en", "s", 0)]  # fail the rules
    docs = spark.createDataFrame(rows, DOCUMENTS)
    return docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id").cast("string"))
                             for name in ("removed_lines", "_copy", "copies", "kept", "_words")})


def test_quality_stage_keeps_rows_with_repeated_ids_and_further_columns(spark):
    docs = _documents(spark)
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    rows = kept.collect()
    assert kept.columns == docs.columns and len(rows) == 33
    assert not any("Shared" in r.text for r in rows) and all(r.n_chars == len(r.text) for r in rows)
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in ("removed_lines", "_copy", "copies", "kept", "_words"))


def test_mix_stage_repeats_whole_rows(spark):
    docs = _documents(spark).filter("text is not null")
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    rows = mixed.collect()
    assert mixed.columns == docs.columns and rows
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}


def test_all_stages_on_the_small_tables(spark, small_dir):
    shuffled = corpus_pipeline.run(spark, small_dir)
    rows = shuffled.select("doc_id", "shard", "slot").collect()
    assert len(rows) > 50 and len({(r.shard, r.slot) for r in rows}) == len(rows)
