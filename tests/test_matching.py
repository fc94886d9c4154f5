"""Tolerant and one-to-one matching against brute-force Python versions.

The ledger and feed rows here are made up for the tests; they include
repeated rows, ids with several versions on both sides, accounts with stray
spaces or a changed digit, next-day bookings, zero and negative amounts.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fundlens.operators import matching, reconcile

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("amount", T.DecimalType(18, 4)),
])

MAR1 = dt.datetime(2024, 3, 1)
MAR1_NOON = dt.datetime(2024, 3, 1, 12, 30, 5)
MAR2 = dt.datetime(2024, 3, 2)
MAR4 = dt.datetime(2024, 3, 4)
ACC = "40817000000000000001"
ACC_TYPO = "40817000000000000007"
ACC_SPACED = " 40817000000000000001 "


def _d(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.0001"))


LEDGER = [
    (1, 10, ACC, MAR1, _d(100)),            # exact in the feed
    (1, 10, ACC, MAR1, _d(100)),            # repeated row
    (2, 10, ACC, MAR1, _d(100)),            # feed books it a day late
    (3, 10, ACC, MAR1, _d(100)),            # feed has a mistyped account digit
    (4, 10, ACC, MAR1, _d(100)),            # feed account with spaces, amount 5% off
    (5, 10, ACC, MAR1, _d(100)),            # feed three days late: no pair
    (6, 10, ACC, MAR1, _d(-50)),            # negative, 8% off
    (7, 10, ACC, MAR1, _d(0)),              # zero against zero
    (8, 11, ACC, MAR1, _d(100)),            # feed under another client: no pair
    (9, 10, ACC, MAR1_NOON, _d(20)),        # time of day in the ledger only
    # id 20: several candidates on both sides
    (20, 10, ACC, MAR1, _d(100)), (20, 10, ACC, MAR1, _d(101)), (20, 10, ACC, MAR1, _d(102)),
    (20, 10, ACC, MAR1, _d(102)),
    # id 21: a chain of near amounts, best pairs overlap
    (21, 12, ACC, MAR1, _d(10.0)), (21, 12, ACC, MAR1, _d(10.6)), (21, 12, ACC, MAR1, _d(11.2)),
]
FEED = [
    (1, 10, ACC, MAR1, _d(100)),
    (2, 10, ACC, MAR2, _d(100)),
    (3, 10, ACC_TYPO, MAR1, _d(100)),
    (4, 10, ACC_SPACED, MAR1, _d(105)),
    (5, 10, ACC, MAR4, _d(100)),
    (6, 10, ACC, MAR1, _d(-54)),
    (7, 10, ACC, MAR1, _d(0)),
    (8, 12, ACC, MAR1, _d(100)),
    (9, 10, ACC, MAR1, _d(20)),
    (20, 10, ACC, MAR1, _d(102)), (20, 10, ACC, MAR1, _d(100.5)), (20, 10, ACC, MAR1, _d(102)),
    (20, 10, ACC, MAR1, _d(150)),
    (21, 12, ACC, MAR1, _d(10.3)), (21, 12, ACC, MAR1, _d(10.9)), (21, 12, ACC, MAR1, _d(11.1)),
    (99, 10, ACC, MAR1, _d(1)),             # id unknown to the ledger
]


def _staged(spark):
    ledger = spark.createDataFrame(LEDGER, SCHEMA)
    feed = spark.createDataFrame(FEED, SCHEMA)
    return reconcile.stage_sources({reconcile.LEDGER_SOURCE: ledger, reconcile.FEED_SOURCE: feed})


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _within(a: Decimal, b: Decimal, pct) -> bool:
    return abs(a - b) * 100 <= Decimal(pct) * max(abs(a), abs(b))


def _fingerprint(row) -> tuple:
    _, client, account, ts, amount = row
    return client, account, ts.date(), amount


def _brute_fuzzy(pct=10, max_shift=1, max_edits=1) -> Counter:
    out = Counter()
    for a in LEDGER:
        for b in FEED:
            if a[0] != b[0] or a[1] != b[1]:
                continue
            shift = (b[3].date() - a[3].date()).days
            edits = _levenshtein("".join(a[2].split()), "".join(b[2].split()))
            if abs(shift) > max_shift or edits > max_edits or not _within(a[4], b[4], pct):
                continue
            if _fingerprint(a) == _fingerprint(b):
                kind = "exact"
            else:
                kind = "+".join(k for k, differs in (("date", shift != 0), ("account", a[2] != b[2]),
                                                    ("amount", a[4] != b[4])) if differs)
            out[(a[0], a[4], b[4], shift, edits, kind)] += 1
    return out


def test_fuzzy_pairs_match_brute_force(spark):
    got = matching.fuzzy_pairs(_staged(spark), 10).collect()
    assert Counter((r.id, r.ledger_amount, r.feed_amount, r.day_shift, r.account_edits, r.match_kind)
                   for r in got) == _brute_fuzzy()


def test_fuzzy_pairs_respect_each_tolerance(spark):
    got = matching.fuzzy_pairs(_staged(spark), 1, max_day_shift=0, max_account_edits=0).collect()
    assert Counter((r.id, r.ledger_amount, r.feed_amount, r.day_shift, r.account_edits, r.match_kind)
                   for r in got) == _brute_fuzzy(1, 0, 0)
    assert {r.id for r in got}.isdisjoint({2, 3, 5, 6, 8})


def _key(row) -> str:
    """The version key the assignment breaks ties with (id and fields as text)."""
    ident, client, account, ts, amount = row
    text = "|".join([str(ident), str(client), account, ts.strftime("%Y-%m-%d %H:%M:%S"), f"{amount:f}"])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()


def _brute_assignment(pct=10) -> Counter:
    """Greedy over individual rows: exact first, then smallest gap, then version keys."""
    candidates = []
    for i, a in enumerate(LEDGER):
        for j, b in enumerate(FEED):
            if a[0] != b[0]:
                continue
            exact = _fingerprint(a) == _fingerprint(b)
            tolerant = a[1:4] == b[1:4] and _within(a[4], b[4], pct)
            if exact or tolerant:
                candidates.append(((0 if exact else 1, abs(a[4] - b[4]), _key(a), _key(b)), i, j))
    used_l, used_f, out = set(), set(), Counter()
    for rank, i, j in sorted(candidates):
        if i in used_l or j in used_f:
            continue
        used_l.add(i)
        used_f.add(j)
        a, b = LEDGER[i], FEED[j]
        out[(a[0], a[4], b[4], "exact" if rank[0] == 0 else "tolerant")] += 1
    return out


def test_one_to_one_assignment_matches_greedy(spark):
    got = matching.assign_one_to_one(_staged(spark), 10).collect()
    counted = Counter((r.id, r.ledger_amount, r.feed_amount, r.match_tier) for r in got)
    assert counted == _brute_assignment()
    ledger_use = Counter((r.id, r.ledger_amount) for r in got)
    feed_use = Counter((r.id, r.feed_amount) for r in got)
    assert all(n <= Counter((x[0], x[4]) for x in LEDGER)[k] for k, n in ledger_use.items())
    assert all(n <= Counter((x[0], x[4]) for x in FEED)[k] for k, n in feed_use.items())


def test_one_to_one_prefers_exact(spark):
    got = [r for r in matching.assign_one_to_one(_staged(spark), 10).collect() if r.id == 20]
    exact = sorted((r.ledger_amount, r.feed_amount) for r in got if r.match_tier == "exact")
    assert exact == [(_d(102), _d(102)), (_d(102), _d(102))]
    # 100 and 101 tie for 100.5 (same gap); one of them gets it.
    assert len(got) == 3


def test_fuzzy_tolerance_sweep_matches_brute_force(spark):
    got = {(r.max_day_shift, r.max_account_edits): (r.matched_pairs, r.matched_ids)
           for r in matching.fuzzy_tolerance_sweep(_staged(spark), 10, (0, 1, 3), (0, 1)).collect()}
    want = {}
    for d in (0, 1, 3):
        for e in (0, 1):
            pairs = _brute_fuzzy(10, d, e)
            want[(d, e)] = (sum(pairs.values()), len({k[0] for k in pairs}))
    assert got == want


def _staged_rows(folder: str):
    from .compare import duckdb_rows
    _, rows = duckdb_rows(folder, f"WITH {reconcile.STAGING_CTES} "
                                  "SELECT adapterid, id, client_id, account_number, transaction_date, amount, "
                                  "hash_val FROM staging")
    return rows


def _greedy_on_rows(rows, pct=10) -> Counter:
    """Greedy one-to-one assignment over staged rows, grouped by id."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r[1], ([], []))[0 if r[0] == reconcile.LEDGER_SOURCE else 1].append(r)
    out = Counter()
    for ident, (ledger, fed) in by_id.items():
        candidates = []
        for i, a in enumerate(ledger):
            for j, b in enumerate(fed):
                exact = a[6] == b[6]
                tolerant = a[2:5] == b[2:5] and _within(a[5], b[5], pct)
                if exact or tolerant:
                    candidates.append(((0 if exact else 1, abs(a[5] - b[5]), _key(a[1:6]), _key(b[1:6])), i, j))
        used_l, used_f = set(), set()
        for rank, i, j in sorted(candidates):
            if i in used_l or j in used_f:
                continue
            used_l.add(i)
            used_f.add(j)
            out[(ident, ledger[i][5], fed[j][5], "exact" if rank[0] == 0 else "tolerant")] += 1
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_one_to_one_assignment_on_stored_tables(spark, request, folder):
    from fundlens import catalog
    folder = request.getfixturevalue(folder)
    got = catalog.match_candidate_assignment(spark, folder).collect()
    counted = Counter((r.id, r.ledger_amount, r.feed_amount, r.match_tier) for r in got)
    assert counted == _greedy_on_rows(_staged_rows(folder))


def test_only_candidates_with_rivals_take_part_in_rounds(spark, monkeypatch):
    """Of four ledger rows that have candidates, two compete for one feed row."""
    day = dt.datetime(2024, 5, 1)
    ledger = [(i, 7, "a", day, _d(amount)) for i, amount in [(1, 10), (1, 10), (2, 100), (3, 50), (3, 52), (4, 8)]]
    fed = [(i, 7, "a", day, _d(amount)) for i, amount in [(1, 10), (2, 95), (3, 51.5), (5, 8)]]
    staged = reconcile.stage_sources({k: spark.createDataFrame(rows, SCHEMA) for k, rows in ((1, ledger), (2, fed))})
    in_rounds, rounds = [], matching.assignment_rounds
    monkeypatch.setattr(matching, "assignment_rounds", lambda edges: in_rounds.extend(edges.collect()) or rounds(edges))
    got = Counter((r.id, r.ledger_amount, r.feed_amount, r.match_tier)
                  for r in matching.assign_one_to_one(staged, 10, keep_open=True).collect())
    assert got == Counter([(1, _d(10), _d(10), "exact"), (1, _d(10), None, None), (2, _d(100), _d(95), "tolerant"),
                           (3, _d(52), _d(51.5), "tolerant"), (3, _d(50), None, None), (4, _d(8), None, None), (5, None, _d(8), None)])
    assert sorted((r.id, r.amount_1) for r in in_rounds) == [(3, _d(50)), (3, _d(52))]


def test_versions_are_stored_without_fingerprints(spark):
    versions = reconcile.staged_versions(_staged(spark))
    assert "hash_val" not in spark.read.parquet(*versions.inputFiles()).columns
    assert {tuple(r) for r in versions.select("id", "hash_val").collect()} == {
        tuple(r) for r in _staged(spark).select("id", "hash_val").collect()}
