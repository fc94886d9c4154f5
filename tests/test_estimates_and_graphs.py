"""Queries whose result is an estimate, a graph closure or published JSON.

Estimates are checked against exact DuckDB answers within their error
bounds; components against a union-find over the same rows; the published
JSON by parsing it back and comparing with the totals' SQL.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from decimal import Decimal

import pytest

from fundlens import catalog
from fundlens.operators import funnel, totals
from fundlens.sources import feed

from .compare import duckdb_rows, multiset

FOLDERS = ["medium_dir", "odd_dir"]


def _components(edges) -> dict:
    """Union-find over (group, member) memberships; member -> (smallest member, size)."""
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for group, member in edges:
        find(member)
        if group in first:
            a, b = find(first[group]), find(member)
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first[group] = member
    members = defaultdict(list)
    for m in parent:
        members[find(m)].append(m)
    out = {}
    for ms in members.values():
        if len(ms) > 1:
            for m in ms:
                out[m] = (min(ms), len(ms))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_account_components(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, ledger = duckdb_rows(folder, "SELECT account_number, client_id FROM bank_transactions "
                                    "WHERE account_number IS NOT NULL")
    _, fed = duckdb_rows(folder, f"SELECT account_number, client_id FROM ({feed.FEED_PARSE_SQL}) "
                                 "WHERE account_number IS NOT NULL AND client_id IS NOT NULL")
    want = _components(ledger + fed)
    got = {r.client_id: (r.component_id, r.component_size)
           for r in catalog.client_account_components(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_user_login_components(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, rows = duckdb_rows(folder, "SELECT login, user_uid FROM tb_logins")
    got = {r.user_uid: (r.component_id, r.component_size)
           for r in catalog.user_login_components(spark, folder).collect()}
    assert got == _components(rows)


DEPOSITORS_SQL = """WITH real_logins AS (
    SELECT DISTINCT user_uid, login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo'),
countries AS (SELECT DISTINCT uuid, country FROM tb_users)
SELECT c.country, CAST(date_trunc('month', o.operation_date) AS DATE) AS month, count(DISTINCT r.user_uid) AS n
FROM tb_operations o JOIN real_logins r ON o.login = r.login JOIN countries c ON c.uuid = r.user_uid
WHERE o.operation_type = 'deposit' AND o.operation_date IS NOT NULL
GROUP BY ALL"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_depositors_within_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    _, exact = duckdb_rows(folder, DEPOSITORS_SQL)
    want = {(c, m): n for c, m, n in exact}
    got = {(r.country, r.month): r.depositors_estimate
           for r in catalog.approx_distinct_depositors(spark, folder).collect()}
    assert set(got) == set(want)
    for key, n in want.items():
        allowed = 0.05 * n if n >= 100 else 5
        assert abs(got[key] - n) <= allowed, (key, got[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_funnel_gap_percentiles_within_rank_bound(spark, request, folder):
    folder = request.getfixturevalue(folder)
    sql = (f"WITH g AS ({funnel.DEPOSIT_TO_TRADE_GAP_SQL}), c AS (SELECT DISTINCT uuid, country FROM tb_users) "
           "SELECT c.country, g.gap_sec FROM g JOIN c ON c.uuid = g.user_uid")
    _, rows = duckdb_rows(folder, sql)
    gaps = defaultdict(list)
    for country, gap in rows:
        gaps[country].append(gap)
    got = {r.country: r for r in catalog.funnel_gap_percentiles(spark, folder).collect()}
    assert set(got) == set(gaps)
    for country, values in gaps.items():
        values.sort()
        n = len(values)
        r = got[country]
        assert r.users == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, r.p50_sec), (0.9, r.p90_sec)):
            target = math.ceil(q * n)
            lo, hi = max(1, target - slack), min(n, target + slack)
            assert values[lo - 1] <= v <= values[hi - 1], (country, q, v)
            assert v in values


@pytest.mark.parametrize("folder", FOLDERS)
def test_published_json_parses_back_to_the_totals(spark, request, folder):
    folder = request.getfixturevalue(folder)
    published = catalog.totals_publish_json(spark, folder)
    assert published.columns == ["client_id", "dtd", "dtm", "record"]
    rows = published.collect()
    parsed = []
    for r in rows:
        doc = json.loads(r.record, parse_float=Decimal, parse_int=Decimal)
        assert set(doc) == {"client_id", "dtd", "dtm", "total_amount"}
        assert isinstance(doc["dtd"], str) and isinstance(doc["dtm"], str)
        assert (int(doc["client_id"]), doc["dtd"], doc["dtm"]) == (r.client_id, r.dtd, r.dtm)
        parsed.append((int(doc["client_id"]), doc["dtd"], doc["dtm"], Decimal(doc["total_amount"])))
    _, want = duckdb_rows(folder, totals.CLIENT_DAY_MONTH_TOTALS_SQL)
    assert multiset(parsed) == multiset(want)
