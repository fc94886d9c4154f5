"""Ranked search, the Merkle manifest and the quality classifier against plain versions on made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import merkle_manifest, quality_model, ranked_search
from fundlens.llm.text import CAPITALS

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string"
SMALL = str.maketrans(CAPITALS, CAPITALS.lower())
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _texts(n: int, seed: int = 3) -> list[str | None]:
    """Made-up texts: odd ones first, then random words of which a few are frequent."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(120)] + ["Über", "ÉTÉ", "日本", "x9"]
    texts = [None, "", " \n!?", "w1", "W1 w1-w1", "w1", "w2 " * 5000]
    while len(texts) < n:
        size = rng.choice([3, 10, 10, 10, 40, 200])
        texts.append(rng.choice([" ", ", ", "\n"]).join(vocabulary[int(rng.random() ** 3 * len(vocabulary))]
                                                        for _ in range(size)))
    return texts


def _ranking(docs, queries, k):
    counts = [(i, Counter(TERM.findall((text or "").translate(SMALL)))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_all = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(term for _, c in counts for term in c)
    ranking = set()
    for item, text in queries:
        terms = set(TERM.findall((text or "").translate(SMALL))) & set(holders)
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) for t in terms}
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // n_all
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        ranking |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return ranking


@pytest.mark.parametrize("postings", [4_000_000, 300])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, postings):
    monkeypatch.setattr(ranked_search, "INDEX_POSTINGS", postings)
    docs = list(enumerate(_texts(400)))
    queries = [(1, "w1 W2 w3 w3"), (2, "über ÉTÉ 日本"), (3, "unheard"), (4, None), (5, ""), (6, " ".join(f"w{k}" for k in range(90)))]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
                                       .withColumns({"n": F.lit("extra"), "rank": F.lit(0)}),
                                       spark.createDataFrame(queries, "item_id int, text string"), 20)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == _ranking(docs, queries, 20)


def test_query_sets_too_large_for_one_machine_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_CHARACTERS", 12)
    docs = list(enumerate(_texts(60)))
    queries = [(k, f"w{k} w{k + 1} x9") for k in range(8)]
    got = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(queries, "item_id int, text string"), 5)
    assert {tuple(r) for r in got.collect()} == _ranking(docs, queries, 5)


def test_search_of_nothing_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "word"), (None, "word")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert ranked_search.rank_documents(docs.limit(0), items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in ranked_search.rank_documents(docs, items).orderBy("rank").collect()] == [1, None]


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    values = [row[0], row[1], row[2], row[3], text]
    return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][at:at + 8]) for at in range(0, len(levels[-1]), 8)])
    return levels


def _climb(levels, at, digest, proof):
    for level in levels[:-1]:
        start = at - at % 8
        before, after = level[start:at], level[at + 1:start + 8]
        proof += before + after
        digest, at = _digest(*before, digest, *after), at // 8
    return digest


def _rows() -> list[tuple]:
    """Trees of one leaf, of one full family, of several levels, and without a language."""
    sizes = {None: 3, "": 1, "de": 8, "en": 700, "fr": 65, "é": 9}
    rows, texts = [], _texts(sum(sizes.values()))
    for lang, size in sizes.items():
        for _ in range(size):
            at = len(rows)
            rows.append((at * 7 % 1009, None if at % 5 == 0 else f"s{at % 3}", lang, None if at % 11 == 0 else at, texts[at]))
    return rows


@pytest.mark.parametrize("levels_a_run", [4, 1])
def test_proofs_lead_to_the_root_and_tampered_texts_do_not(spark, monkeypatch, levels_a_run):
    monkeypatch.setattr(merkle_manifest, "RUN_LEVELS", levels_a_run)
    monkeypatch.setattr(merkle_manifest, "RUN", 8 ** levels_a_run)
    rows = _rows()
    small = F.translate("text", CAPITALS, CAPITALS.lower())
    leaves, nodes = merkle_manifest.build_manifest(spark.createDataFrame(rows, DOCUMENTS).repartition(6), small)
    got = {r.doc_id: tuple(r)[1:] for r in merkle_manifest.prove(leaves, nodes).collect()}
    langs = sorted({r[2] for r in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    trees = {lang: _levels([_leaf(r, r[4]) for r in members[lang]]) for lang in langs}
    top = _levels([trees[lang][-1][0] for lang in langs])
    for place, lang in enumerate(langs):
        for at, row in enumerate(members[lang]):
            proof: list[str] = []
            claimed = _leaf(row, row[4] and row[4].translate(SMALL))
            folded = _climb(top, place, _climb(trees[lang], at, claimed, proof), proof)
            assert got[row[0]] == (trees[lang][0][at], trees[lang][-1][0], top[-1][0], _digest(*proof), folded)
            assert (folded == top[-1][0]) == (claimed == trees[lang][0][at])


def test_some_rows_are_proved_without_the_others(spark):
    leaves, nodes = merkle_manifest.build_manifest(spark.createDataFrame(_rows(), DOCUMENTS))
    proved = merkle_manifest.prove(leaves.filter("doc_id % 10 = 0"), nodes)
    everything = merkle_manifest.prove(leaves, nodes)
    assert proved.count() > 50 and proved.exceptAll(everything).count() == 0
    assert proved.filter("folded_root != root").count() == 0


def test_manifest_of_repeated_and_missing_rows(spark):
    row = (2**60 + 1, "s", "en", 1, "same")
    docs = spark.createDataFrame([row, row, (None, None, "en", None, None)], DOCUMENTS)
    proofs = merkle_manifest.prove(*merkle_manifest.build_manifest(docs)).collect()
    assert sorted(str(p.doc_id) for p in proofs) == [str(2**60 + 1)] * 2 + ["None"]
    assert all(p.folded_root == p.root for p in proofs)
    assert merkle_manifest.prove(*merkle_manifest.build_manifest(docs.limit(0))).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up documents: good ones are sentences, bad ones shout, list or repeat."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeioustrnl") for _ in range(rng.randint(2, 9)))
    rows = []
    for i in range(1500):
        words = [word() for _ in range(rng.randint(15, 120))]
        good = i % 4 != 0
        text = " ".join(words).capitalize() + "."
        if not good:
            text = rng.choice([text.upper() + "!!", " | ".join(words), (words[0] + " ") * len(words)])
        rows.append((i, text, int(good)))
    rows += [(1500, None, None), (1501, "", None), (1502, "word " * 100_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    return frame.select("doc_id", "text", F.lit("x").alias("score")), frame.select("doc_id", "quality")


def test_classifier_tells_documents_apart_that_it_has_not_seen(judged):
    docs, labels = judged
    scored = quality_model.score_quality(docs, labels)
    assert scored.count() == 1503 and scored.filter("score is null or score < 0 or score > 1").count() == 0
    unseen = scored.filter("held_out").join(labels.filter("quality is not null"), "doc_id").collect()
    assert len(unseen) > 200
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in unseen]) > 0.95


def test_scores_do_not_depend_on_held_out_labels(judged):
    docs, labels = judged
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    turned = labels.withColumn("quality", F.when(held_out, 1 - F.col("quality")).otherwise(F.col("quality")))
    one, other = (dict(quality_model.score_quality(docs, x).select("doc_id", "score").collect()) for x in (labels, turned))
    assert max(abs(one[i] - other[i]) for i in one) < 1e-6


def test_documents_without_any_label_score_one_half(judged):
    docs, labels = judged
    assert {r.score for r in quality_model.score_quality(docs.limit(5), labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_quality(docs.limit(0), labels).count() == 0


def test_isotonic_curve_pools_neighbours_that_fall():
    at, share = quality_model.isotonic_curve(np.arange(5.0), np.array([0, 3, 1, 4, 4]), np.array([4, 4, 4, 4, 4]))
    assert at.tolist() == [0, 1.5, 3.5] and share.tolist() == [0, 0.5, 1]
