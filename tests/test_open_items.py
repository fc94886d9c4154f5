"""Split payments, unknown ids and settlement on made-up ledger and feed rows, and depositor estimates on the test tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from fundlens import catalog, schemas
from fundlens.operators import breaks, reconcile, settlement
from fundlens.operators.customers import USER_MASTER_CTES
from fundlens.plans import depositor_summaries

from .compare import duckdb_rows

DAY = dt.datetime(2024, 3, 1)


def _staged(spark, ledger, feed):
    """Rows are ``(id, client, account, day of March, amount)``."""
    frame = lambda rows: spark.createDataFrame(
        [(i, client, account, DAY + dt.timedelta(days=day - 1), Decimal(amount)) for i, client, account, day, amount in rows],
        schemas.TRANSACTIONS)
    return reconcile.stage_sources({1: frame(ledger), 2: frame(feed)})


def test_payments_booked_in_parts_are_found(spark):
    ledger = [(1, 7, "a", 1, "10.10"), (2, 7, "a", 1, "20.20"), (3, 7, "a", 1, "5"), (4, 7, "a", 1, "5"),
              (5, 7, "a", 1, "5"), (5, 7, "a", 1, "5"), (6, 7, "a", 1, "-35.30"), (7, 7, "a", 2, "35.30"), (8, 7, "b", 1, "5"),
              (9, 7, "a", 1, "0"), (10, 8, "c", 1, "-3"), (11, 8, "c", 1, "-4"), (11, 8, "c", 1, "-9"), (12, 8, "c", 1, "-50")]
    feed = [(100, 7, "a", 1, "30.30"),    # 1 and 2
            (101, 7, "a", 1, "35.30"),    # 1, 2 and one of 3 to 5
            (102, 7, "a", 1, "15"),       # 3, 4 and 5, of equal amounts
            (103, 7, "a", 1, "40.30"),    # would take four parts
            (104, 7, "b", 1, "10"),       # one row can't be used twice
            (105, 8, "c", 1, "-7"), (105, 8, "c", 1, "-7"),
            (106, 8, "c", 1, "-13"),      # both versions of id 11 can't be used together
            (12, 8, "c", 1, "-50")]       # matched
    got = [(r.id, r.parts, r.ledger_ids) for r in breaks.split_payments(_staged(spark, ledger, feed)).collect()]
    assert sorted(got)[:1] + sorted(got)[2:] == [(100, 2, [1, 2]), (102, 3, [3, 4, 5]), (105, 2, [10, 11]), (105, 2, [10, 11])]
    _, parts, ids = sorted(got)[1]
    assert parts == 3 and ids[:2] == [1, 2] and ids[2] in (3, 4, 5)


def test_split_payments_equal_trying_all_sets(spark):
    rng = random.Random(11)
    row = lambda i, low, high: (i, rng.randint(1, 2), rng.choice("xy"), rng.randint(1, 2), str(rng.choice([-1, 1]) * rng.randint(low, high)))
    ledger = [row(rng.randint(1, 60), 1, 30) for _ in range(90)]
    feed = [row(1000 + i, 2, 70) for i in range(80)]
    groups, want = defaultdict(set), {}
    for i, client, account, day, amount in ledger:
        groups[client, account, day, int(amount) < 0].add((i, int(amount)))
    for i, client, account, day, amount in feed:
        rows = groups[client, account, day, int(amount) < 0]
        fits = lambda k: any(sum(a for _, a in s) == int(amount) and len({i for i, _ in s}) == k
                             for s in itertools.combinations(rows, k))
        if fits(2) or fits(3):
            want[i] = 2 if fits(2) else 3
    got = breaks.split_payments(_staged(spark, ledger, feed)).collect()
    assert {r.id: r.parts for r in got} == want and len(set(want.values())) == 2
    for r in got:
        rows = groups[r.client_id, r.account_number, r.transaction_date.day, r.amount < 0]
        assert len(set(r.ledger_ids)) == r.parts and r.ledger_ids == sorted(r.ledger_ids)
        assert any(sum(amounts) == r.amount for amounts in itertools.product(*[[a for i, a in rows if i == x] for x in r.ledger_ids]))


def test_every_row_is_settled_once_by_the_strongest_evidence(spark):
    ledger = [(1, 7, "a", 1, "10"), (1, 7, "a", 1, "10"), (2, 7, "a", 1, "100"), (3, 7, "a1", 5, "50"), (4, 7, "a", 9, "8"),
              (5, 7, "a", 9, "8"), (6, 7, "z", 9, "1")]
    feed = [(1, 7, "a", 1, "10"), (2, 7, "a", 1, "95"), (3, 7, "a2", 6, "51"), (40, 7, "a", 9, "8"), (7, 7, "z", 20, "1")]
    got = Counter(tuple(r) for r in settlement.settle(_staged(spark, ledger, feed)).collect())
    money = lambda amount: amount and Decimal(amount)
    assert got == Counter((status, 7, i, money(a), j, money(b)) for status, i, a, j, b in [
        ("exact", 1, "10", 1, "10"), ("open", 1, "10", None, None), ("tolerant", 2, "100", 2, "95"),
        ("fuzzy", 3, "50", 3, "51"), ("wrong_id", 4, "8", 40, "8"), ("open", 5, "8", None, None),
        ("open", 6, "1", None, None), ("open", None, None, 7, "1")])


def test_settlement_neither_loses_nor_adds_rows(spark, odd_dir):
    settled = catalog.reconcile_settle(spark, odd_dir).collect()
    staged = catalog.stage_sources(spark, odd_dir).collect()
    for source, i, amount in ((1, "ledger_id", "ledger_amount"), (2, "feed_id", "feed_amount")):
        assert Counter((r[i], r[amount]) for r in settled if r[i] is not None) == Counter(
            (r.id, r.amount) for r in staged if r.adapterid == source)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_depositors_of_thirty_days_are_close_to_the_exact_count(spark, request, folder):
    folder = request.getfixturevalue(folder)
    exact = f"""WITH {USER_MASTER_CTES}, owned AS (
        SELECT DISTINCT user_uid, login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo'),
    deposits AS (
        SELECT DISTINCT u.country, CAST(o.operation_date AS DATE) AS day, u.uuid FROM tb_operations o
        JOIN owned w ON w.login = o.login JOIN user_master u ON u.uuid = w.user_uid
        WHERE o.operation_type = 'deposit' AND o.operation_date IS NOT NULL),
    days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM deposits)
    SELECT d.country, x.day, count(DISTINCT d.uuid) FROM days x JOIN deposits d ON d.day BETWEEN x.day - 29 AND x.day GROUP BY ALL"""
    want = {row[:2]: row[2] for row in duckdb_rows(folder, exact)[1]}
    got = {tuple(r)[:2]: r[2] for r in catalog.depositors_last_30_days(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) <= max(5, 0.05 * want[key]) for key in want)


def test_summaries_answer_any_period(spark, small_dir, tmp_path):
    from fundlens.sources import tables
    b = tables.brokerage(spark, small_dir)
    depositor_summaries.store_daily_depositors(b.users, b.logins, b.operations, str(tmp_path))
    daily = depositor_summaries.read_daily_depositors(spark, str(tmp_path))
    period = depositor_summaries.depositors_between(daily, dt.date(2024, 3, 2), dt.date(2024, 3, 31))
    rolling = depositor_summaries.depositors_up_to_each_day(daily).filter("day = date'2024-03-31'").drop("day")
    assert period.count() > 0 and period.exceptAll(rolling).count() == 0 and rolling.exceptAll(period).count() == 0


def test_settling_stores_no_copy_of_settled_rows(spark, monkeypatch):
    """Only rows without a partner are looked at again."""
    stored, versions = [], reconcile.staged_versions
    monkeypatch.setattr(reconcile, "staged_versions", lambda staged: stored.extend(staged.collect()) or versions(staged))
    ledger = [(1, 7, "a", 1, "10"), (2, 7, "a", 1, "100"), (3, 7, "z", 9, "1")]
    settled = settlement.settle(_staged(spark, ledger, [(1, 7, "a", 1, "10"), (2, 7, "a", 1, "95")]))
    assert Counter(r.status for r in settled.collect()) == {"exact": 1, "tolerant": 1, "open": 1}
    assert [r.id for r in stored] == [3]
