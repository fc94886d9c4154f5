"""Corpus operators on small made-up texts, against brute force, round trips and hand-worked results."""

from __future__ import annotations

import functools
import json
import math
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlens.llm import (benchmark_leaks, context_tree, licenses, line_quality, mixing, queries, sharding, shingle_join,
                          site_style, tool_calls, warc)
from fundlens.session import new_run_dir
from fundlens.sources.storage import store

DOCS = "doc_id long, text string, source string, _size string"


def _words(rng, n):
    return [rng.choice("ab") + "".join(rng.choice("cdefg") for _ in range(rng.randint(1, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages and odd rows; one column's name clashes with an inner one."""
    rng, rows = random.Random(3), []
    shared = _words(rng, 30)
    for k in range(60):
        words = _words(rng, rng.randint(25, 90)) + (shared if k % 3 == 0 else [])
        rows.append((len(rows), " ".join(words), "s%d" % (k % 4), "x"))
        for _ in range(k % 5):
            near = list(words)
            for _ in range(rng.randint(0, 4)):
                near[rng.randrange(len(near))] = "edited"
            rows.append((len(rows), " ".join(near), "s%d" % (k % 4), None))
    rows += [(900, None, None, None), (901, "", "s1", None), (902, "One TWO", None, "x"), (903, "one two", "s1", "x"),
             (904, "word " * 30_000, "s2", "x")]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _set(text):
    words = (text or "").lower().split()
    n = min(5, len(words))
    return set(zip(*(words[k:] for k in range(n)))) if n else set()


def test_similar_documents_match_brute_force(docs):
    sets = {r.doc_id: _set(r.text) for r in docs.collect()}
    root = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root[a], root[b]))
                root = {k: x if v == y else v for k, v in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert got == {k: (len(sets[k]), root[k]) for k in sets}


def test_count_tree_finds_every_point_within_the_bound():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 4, (300, 32)).astype(np.uint16)
    sizes = points.sum(1).astype(np.int64)
    tree = shingle_join.CountTree(points, sizes)
    for k in range(20):
        overlap = np.minimum(points, points[k]).sum(1)
        want = np.flatnonzero(overlap * 1.6 >= 0.6 * (sizes + sizes[k]) - 1e-6)
        assert sorted(tree.search(points[k], sizes[k], 0.6)) == want.tolist()


def test_the_bound_keeps_every_linked_pair(spark):
    rng = random.Random(3)
    texts = []
    for k in range(40):
        words = _words(rng, rng.choice([3, 30, 120, 130]))
        changed = list(words)
        for _ in range(k % 5):
            changed[rng.randrange(len(words))] = "other"
        texts += [" ".join(words), " ".join(changed + ["more"] * (k % 3))]
    sets = [shingle_join.shingle_set(t) for t in texts]
    points = spark.createDataFrame([(k, len(s), bytearray(shingle_join.group_counts(s).tobytes())) for k, s in enumerate(sets)],
                                   "id long, n long, counts binary")
    pairs = [(a, b) for a in range(80) for b in range(a)]
    linked = {(a, b) for a, b in pairs if 100 * len(both := np.intersect1d(sets[a], sets[b]))
              >= 75 * (len(sets[a]) + len(sets[b]) - len(both))}
    near = {tuple(r) for r in shingle_join.within_bound(spark.createDataFrame(pairs, "a long, b long"), points, 0.75).collect()}
    assert linked and linked <= near and len(near) < len(pairs) / 4


def test_shards_hold_every_row_once_and_equal_counts(docs):
    twice = docs.unionByName(docs)
    rows = sharding.shuffle_into_shards(twice, 3).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert Counter(r.doc_id for r in rows) == Counter(r.doc_id for r in twice.collect())
    assert all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.limit(0), 3).count() == 0


def test_communication_matrix_keeps_its_margins():
    matrix = sharding.communication_matrix([5, 0, 3_000_000_000, 17], [1_000_000_000, 2_000_000_022], seed=4)
    assert [sum(r) for r in matrix] == [5, 0, 3_000_000_000, 17]
    assert [sum(c) for c in zip(*matrix)] == [1_000_000_000, 2_000_000_022]


def test_flow_uses_overlaps_before_repeating():
    # Source b can only be filled once its overlap with a goes to it.
    sent = mixing.cheapest_flow([(("a",), 100), (("a", "b"), 50), (("b",), 10)], {"a": 100, "b": 60})
    assert [sum(s.values()) for s in sent] == [100, 50, 10]
    assert mixing.share_out({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_mix_comes_near_its_targets_and_repeats_at_most_three_times(docs):
    # Without the one text that is larger than all others together, which no mix could split.
    sized = docs.filter("doc_id != 904").select("doc_id", F.length("text").alias("n"), F.array("source").alias("s"),
                                                "_size")
    totals = mixing.source_totals(sized, "n", "s")
    sizes = {k[0]: v for k, v in totals.items()}
    targets = mixing.share_out(sizes, {s: 1 + k for k, s in enumerate(sorted(sizes, key=str))})
    rows = mixing.mix_sources(sized, totals, targets, "n", "s").collect()
    taken = Counter()
    for r in rows:
        taken[r.s[0]] += (r.n or 0) * r.copies
    assert len(rows) == docs.count() - 1 and {r.copies for r in rows} <= {0, 1, 2, 3}
    assert all(abs(taken[s] - t) <= 600 for s, t in targets.items())
    again = mixing.mix_sources(sized, totals, targets, "n", "s").collect()
    assert {(r.doc_id, r.copies) for r in rows} == {(r.doc_id, r.copies) for r in again}


def test_mix_keeps_one_row_per_row_when_sources_share_ids(spark):
    rows = [(k % 20, "word " * (1 + k % 7), "ab"[k // 20], "kept") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string")
    mixed = queries.mixed_documents(queries.with_sizes(docs), "taken")[0]
    assert mixed.count() == 40 and {r.copies for r in mixed.collect()} == {"kept"}


def test_boilerplate_lines_go_and_copies_stay(spark):
    rng = random.Random(8)
    own = [" ".join(_words(rng, 25)) for _ in range(40)]
    rows = [(k, f"{own[k]}\nAll rights reserved here", "h", None) for k in range(20)]
    rows += [(100 + k, own[30] + "\n" + own[31], "h", None) for k in range(50)]       # copies of one text
    rows += [(200, "All rights reserved here\n" * 8 + "and a few words", "h", None), (201, None, None, None)]
    got = {r.doc_id: r for r in line_quality.apply_quality_rules(spark.createDataFrame(rows, DOCS)).collect()}
    assert all(got[k].kept and len(got[k].removed_lines) == 1 for k in range(20))
    assert all(got[100 + k].kept and not got[100 + k].removed_lines for k in range(50))
    assert not got[200].kept and got[200].n_dup_lines == 7 and got[201].n_words == 0


@pytest.mark.parametrize("n_shared, n_own", [(8, 2), (3, 3), (1, 1), (8, 0)])
def test_shared_lines_are_found_however_much_of_a_document_they_fill(spark, n_shared, n_own):
    rng = random.Random(n_shared)
    shared = [" ".join(_words(rng, 12)) for _ in range(n_shared)]
    # Without lines of their own, documents differ in the order of the shared ones.
    rows = [(k, "\n".join([" ".join(_words(rng, 12)) for _ in range(n_own)] + rng.sample(shared, n_shared)), "h", None)
            for k in range(40)]
    got = line_quality.apply_quality_rules(spark.createDataFrame(rows, DOCS), least_words=1).collect()
    assert {len(r.removed_lines or []) for r in got} == {n_shared}
    assert {r.kept for r in got} == {n_own >= n_shared}


def test_the_line_limit_grows_with_the_host(spark):
    rng = random.Random(12)
    rows = [(k, " ".join(_words(rng, 30)) + ("\nThank you all" if k % 300 < 20 else ""), "large" if k < 300 else None)
            for k in range(340)]
    got = {r.doc_id: r.removed_lines for r in line_quality.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, source string"), max_share=0.1).collect()}
    assert {k for k, removed in got.items() if removed} == set(range(300, 320))


def test_archives_return_every_payload_once(spark):
    pages = spark.createDataFrame([(3, "http://a/", "same"), (1, "http://b/ä", "same"), (2, None, None),
                                   (4, "u", "x" * 300_000), (5, "u", warc.EMPTY_FRAME.decode() * 3)],
                                  "page_id long, url string, html string")
    path = new_run_dir(spark, "archives") + "/files"
    warc.write_archives(pages, path)
    got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert got[3].refers_to == "1" and got[3].payload_bytes == 4 and bytes(got[1].payload) == b"same"
    assert bytes(got[2].payload) == b"" and len(got[4].payload) == 300_000 and len(got[5].payload) == 24


def test_the_sample_of_an_archive_is_bounded_however_many_tasks_there_are(spark):
    pages = spark.range(400).repartition(100).select(F.col("id").alias("page_id"), F.lit("http://x").alias("url"),
                                                     F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 100)).alias("html"))
    sample = warc.sample_payloads(pages, "page_id", "url", "html", 50)
    assert 20 < len(sample) <= 50 and sample == warc.sample_payloads(pages, "page_id", "url", "html", 50)
    assert len(warc.sample_payloads(pages.limit(30), "page_id", "url", "html", 50)) == 30
    assert warc.sample_payloads(pages.limit(0), "page_id", "url", "html", 50) == []


def test_page_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><div class="ad">Buy<article><h1>Head &amp; line</h1><p>One
        <b>two<br>three<p>Four</article><div id="comments"><p>Nice</div><form>Name</form><p>After</body>"""
    texts = [t for _, _, side, t in site_style.page_parts(page)[0] if not side]
    assert texts == ["Head & line", "One two three", "Four"]
    assert site_style.page_parts(None) == ([], [])


def test_text_after_a_script_with_a_comparison_stays():
    page = "<p>One</p><script>for(i=0;i<n;i++)f(i);</script><p>Two</p><SCRIPT>a<b</SCRIPT ><p>Three</p><script>x<y"
    assert [t for *_, t in site_style.page_parts(page)[0]] == ["One", "Two", "Three"]


def test_branches_that_all_pages_share_are_removed(spark):
    rows = [(k, f"http://h/{k}", f"<body><div class='top'>Welcome back</div><p>Story {k}</p></body>") for k in range(12)]
    pages = spark.createDataFrame(rows + [(99, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_main_text(pages).collect()}
    assert got == {k: f"Story {k}" for k in range(12)} | {99: ""}


def test_branches_laid_out_alike_on_all_pages_are_removed(spark):
    rng = random.Random(4)
    text = lambda: " ".join(_words(rng, 6))
    page = lambda k, around: (f"<div class=x1><ul><li>{text()}<li>{text()}</ul></div>{around[0]}<h2>own {k}</h2>"
                              + "".join(f"<p>body {text()}</p>" for _ in range(1 + k % 7))
                              + f"{around[1]}<div class=x2>{'<p>note</p>' * (1 + k)}</div>")
    # No class or text tells the list from the article: only its layout never varies.
    pages = [(k, "http://a.example/", page(k, ("<article>", "</article>"))) for k in range(30)]
    # Without an article element, layouts don't say where the main text stands.
    pages += [(100 + k, "http://b.example/", page(k, ("<div>", "</div>"))) for k in range(30)]
    got = {r.page_id: r.text.split("\n") for r in site_style.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(got[k][0] == f"own {k}" and len(got[k]) == 2 + k % 7 for k in range(30))
    assert all(got[100 + k][2] == f"own {k}" and len(got[100 + k]) == 4 + k % 7 for k in range(30))


def test_headings_that_articles_share_stay(spark):
    page = "<body><div>Welcome back</div><{0}><h2>Summary</h2><p>Story {1}</p><nav>Next</nav></{0}></body>"
    pages = spark.createDataFrame([(k, f"http://h/{k}", page.format("main" if k % 2 else "article", k)) for k in range(24)],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.text for r in site_style.extract_main_text(pages).collect()}
    assert got == {k: f"Summary\nStory {k}" for k in range(24)}


def test_pieces_of_an_article_stay_whatever_they_are_called():
    page = ('<article><h2 id="related-work">Work</h2><table><tr><td class="header">Cell</td></tr></table>'
            '<p id="social-history">Past</p><div class="share">Share</div></article><p class="comment">Me too</p>')
    assert [t for _, _, side, t in site_style.page_parts(page)[0] if not side] == ["Work", "Cell", "Past"]


@pytest.mark.parametrize("unit", ["<a ", "<div>x", "<!", '<a "', "</script ", "<td><p>x</div>"])
def test_broken_pages_take_time_in_proportion(unit):
    started = time.process_time()
    site_style.page_parts(unit * (1_000_000 // len(unit)))
    assert time.process_time() - started < 5


def test_license_templates_accept_optional_and_replaceable_words():
    automaton = licenses.compile_template("granted by {{2}} to [[all]] users")
    accepts = lambda text: licenses.accepted_length(automaton, licenses.word_line(text).split(), 0)
    assert accepts("Granted by the owner to users") == 6 and accepts("granted by to all users now") == 5
    assert accepts("granted by one two three to users") is None and accepts("granted by x to most users") is None
    named, matches, n = licenses.scan_text("Released under the MIT License.", {b" mit license ": "mit"},
                                           {"m": licenses.compile_template(licenses.TEMPLATES["mit-notice"])})
    assert (named, matches, n) == ([("mit", 3)], [("m", 0, 5)], 5)


def test_leaks_are_found_and_other_documents_left_alone(spark, docs):
    rng = random.Random(9)
    items = [(k, " ".join(_words(rng, 30)) + ". " + " ".join(_words(rng, 8)) + ".") for k in range(50)] + [(77, None)]
    tests = spark.createDataFrame(items, "item_id long, text string")
    leaked = spark.createDataFrame([(5000 + k, " ".join(_words(rng, 200)) + " " + items[k][1] + " end", "s", None)
                                    for k in range(10)], DOCS)
    got = benchmark_leaks.find_leaks(docs.unionByName(leaked), tests, block_items=20).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(5000 + k, k) for k in range(10)}


def test_leak_scores_do_not_depend_on_the_blocks(spark):
    rng = random.Random(6)
    items = [(k, " ".join(_words(rng, 20 + k))) for k in range(60)] + [(5, None), (6, "")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    # Half of an item, so that its score depends on how rare its words are.
    texts = spark.createDataFrame([(k, " ".join(text.split()[:len(text.split()) * 3 // 4])) for k, text in items[:60]],
                                  "doc_id long, text string")
    found = [{(r.doc_id, r.item_id): r.score for r in benchmark_leaks.find_leaks(texts, tests, block_items=n).collect()}
             for n in (1000, 13)]
    assert len(found[0]) >= 50 and found[0] == pytest.approx(found[1], rel=1e-12)
    assert benchmark_leaks.find_leaks(texts, tests.limit(0)).isEmpty()


def test_search_returns_all_entries_above_the_threshold():
    rng = random.Random(2)
    items = [(k, " ".join(_words(rng, 20))) for k in range(300)]
    index = benchmark_leaks.LeakIndex(items, 0.1, benchmark_leaks.frequencies(text for _, text in items))
    for _ in range(20):
        query = {w.encode() for w in _words(rng, 60)}
        scores = Counter()
        for w in query & index.lists.keys():
            for entry, score in zip(*index.lists[w][:2]):
                scores[entry] += score
        assert {e for e, _ in index.retrieve(query)} == {e for e, s in scores.items() if s >= 0.1}


def test_context_tree_is_a_distribution_and_learns(spark):
    rows = [(k, "the cat and the dog and the cow", "s", None) for k in range(40)] + [(90, None, "s", None)]
    got = context_tree.score_texts(spark.createDataFrame(rows, DOCS), common_words=2).collect()
    assert len(got) == 41 and {r.n_tokens for r in got} == {9, 1}
    assert all(r.score < 0 and r.bits_per_byte < 2 for r in got if r.n_tokens == 9)
    # All 256 bytes after one context have a total chance of one.
    step = lambda context, b: int.from_bytes(context + bytes([b]), "big")
    steps = [(step(context, b), 5 if b == 104 else 0, 1) for context in (b"\n\n\n t", b"abcde") for b in range(256)]
    scores = context_tree.step_scores(spark.createDataFrame(steps, "step long, trained long, seen long")).collect()
    assert len(scores) == 512 and abs(sum(10 ** r.score for r in scores) - 2) < 1e-9


def _tree_score(training, text):
    """The context tree as plain recursion over the decisions of each byte."""
    counts = defaultdict(lambda: [0, 0])

    def decisions(spelled):
        for at in range(5, len(spelled)):
            for k in range(8):
                yield spelled[at - 5:at], (k, spelled[at] >> 8 - k), spelled[at] >> 7 - k & 1

    for spelled in training:
        for context, decision, bit in decisions(spelled):
            for depth in range(6):
                counts[context[5 - depth:], decision][bit] += 1
    children = defaultdict(set)
    for context, decision in list(counts):
        if context:
            children[context[1:], decision].add(context)

    def own(node):
        zeros, ones = counts[node]
        return math.lgamma(zeros + .5) + math.lgamma(ones + .5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def code(node):
        below = [code((child, node[1])) for child in sorted(children.get(node, ()))]
        return own(node) if not below else np.logaddexp(own(node), sum(below)) - math.log(2)

    def chance(context, decision, depth=0):
        """Chance of a one, from contexts of ``depth`` bytes on."""
        node = context[5 - depth:], decision
        if node not in counts:
            return None
        estimate = (counts[node][1] + .5) / (sum(counts[node]) + 1)
        longer = chance(context, decision, depth + 1) if depth < 5 else None
        weight = math.exp(own(node) - code(node)) / 2
        return estimate if longer is None else weight * estimate + (1 - weight) * longer

    total = 0.0
    for context, decision, bit in decisions(text):
        one = chance(context, decision)
        one = .5 if one is None else one
        total += math.log10(one if bit else 1 - one)
    return total


def test_context_tree_equals_plain_recursion(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["Tea", "the", "ten", "été", "a", "an"]) for _ in range(rng.randint(0, 9))) for _ in range(40)]
    rows = [(k, text, "s", None) for k, text in enumerate(texts)] + [(50, None, "s", None), (51, "xyz \x1c q", "s", None)]
    spelled = {k: context_tree.spell(context_tree.word_list(text)) for k, text, _, _ in rows}
    training = [s for k, s in spelled.items() if not context_tree.is_held_out(k)]
    for common in (0, 10**6):
        got = context_tree.score_texts(spark.createDataFrame(rows, DOCS), common_words=common, common_steps=common).collect()
        assert {r.doc_id: r.score for r in got} == pytest.approx({k: _tree_score(training, s) for k, s in spelled.items()})


def test_context_tree_sees_the_order_of_words(spark):
    rows = [(k, "the cat and the dog and the cow", "s", None) for k in range(40)]
    rows.append((90, "cow dog cat and and the the the", "s", None))
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in context_tree.score_texts(docs).collect()}
    assert got[90].base_score == pytest.approx(got[1].base_score) and got[90].score < got[1].score - 3
    joined = {r.doc_id: r.score for r in context_tree.score_texts(docs, common_words=2, common_steps=5).collect()}
    assert joined == pytest.approx({k: r.score for k, r in got.items()})


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # These chats are made up for the test.
    calls = spark.createDataFrame(
        [("c", 5, "b", "add", '{"y": 2, "x": 1}', ["a"]), ("c", 1, "a", "add", '{"x":1,"y":"1"}', None),
         ("c", 6, "p", "add", '{"x":1}', ["q"]), ("c", 7, "q", "add", '{"x":1}', ["p"]), ("d", 1, None, "add", None, None),
         ("c", 9, "a", "add", '{"x":3}', None)],
        "conv_id string, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", 8, "b", 'three "3"'), ("c", 9, "b", "late"), ("c", 2, "zz", "none")],
                                    "conv_id string, turn long, call_id string, content string")
    rows = tool_calls.link_tool_calls(
        calls, results, {"add": {"x": ("BIGINT", True), "y": ("BIGINT", False)}}).collect()
    apart = {(r.call_id, r.status, r.turn, r.result_turn, r.record) for r in rows if r.status in ("repeated", "uncalled")}
    assert apart == {
        ("a", "repeated", 9, None, '{"arguments":{"x":3},"id":"a","result":null,"tool":"add"}'),
        ("b", "repeated", None, 9, '{"arguments":null,"id":"b","result":"late","tool":null}'),
        ("zz", "uncalled", None, 2, '{"arguments":null,"id":"zz","result":"none","tool":null}')}
    got = {r.call_id: r for r in rows if r.status not in ("repeated", "uncalled")}
    assert len(rows) == len(got) + len(apart)
    assert {k: (r.status, r.step) for k, r in got.items()} == {
        "a": ("invalid", 0), "b": ("ok", 1), "p": ("cyclic", None), "q": ("cyclic", None), "": ("invalid", 0)}
    assert got["b"].record == '{"arguments":{"x":1,"y":2},"id":"b","result":"three \\"3\\"","tool":"add"}'


def test_equal_numbers_have_one_text(spark):
    same = [["100", "1e2", "100.0", "1.0E2", "10000e-2"], ["1.5", "1.50", "15e-1"], ["-0.001", "-1e-3", "-0.0010"],
            ["0", "0.0", "0e5", "-0.0"], ["10000000000", "1e10"], ["1e300", "1.0e300"], ["1.25e-9", "12.5e-10"]]
    texts = [f'{{"b": [{n}, "1.0E2 \\"2.0"], "a": {n}}}' for group in same for n in group]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    got = [r[1] for r in df.select("k", tool_calls.canonical_json(F.try_parse_json("t"))).orderBy("k").collect()]
    for group in same:
        forms, got = set(got[:len(group)]), got[len(group):]
        assert len(forms) == 1
        form = json.loads(forms.pop())
        assert form == {"a": float(group[0]), "b": [float(group[0]), '1.0E2 "2.0']}


def test_schemas_take_any_number_and_names_with_dots(spark):
    # These calls are made up for the test.
    calls = spark.createDataFrame(
        [("c", k, str(k), "t", text, None) for k, text in enumerate(
            ['{"a.b":1.5}', '{"a.b":1}', '{"a.b":1e9,"it\'s":"x"}', '{"a.b":"1"}', '{"a":{"b":1}}', '{"a.b":1,"it\'s":2}'])],
        "conv_id string, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([], "conv_id string, turn long, call_id string, content string")
    rows = tool_calls.link_tool_calls(calls, results, {"t": {"a.b": ("NUMBER", True), "it's": ("STRING", False)}}).collect()
    assert {r.turn: r.problems for r in rows} == {0: [], 1: [], 2: [], 3: ["a.b"], 4: ["a.b", "a"], 5: ["it's"]}


def test_long_chains_of_calls_take_no_rounds(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(tool_calls, "store", lambda df, name: stored.append(name) or store(df, name))
    # These calls are made up for the test: each needs the one before it.
    calls = spark.createDataFrame(
        [("c", k, str(k), "t", "{}", [str(k - 1)]) for k in range(1000)],
        "conv_id string, turn long, call_id string, tool string, arguments string, needs array<string>")
    results = spark.createDataFrame([("c", 5, "4", "x")], "conv_id string, turn long, call_id string, content string")
    rows = tool_calls.link_tool_calls(calls, results, {"t": {}}).collect()
    assert len(rows) == 1000 and {r.step for r in rows} == {0} and len(stored) < 10
