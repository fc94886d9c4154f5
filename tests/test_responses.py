"""Stored service responses with odd bodies, all made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fundlens.sources import responses

BODIES = {
    1: '{"items": [{"client_id": 7, "dtd": "01", "dtm": "02", "total_amount": 1.50}, 5, null, "x"]}',
    2: '{"items": [{"client_id": "-5"}, {"client_id": "12"}, {"client_id": -5}]}',
    3: '{"items": [{"client_id": 1}]} trailing',
    4: "{'items': [{'client_id': 1}]}",
    5: '{"items": {"client_id": 1}}',
    6: '{"items": [{"client_id": 1}]}, {}',
    7: '{"items": [{"client_id": 1}',
    9: '{"items": [{"client_id": 1}]}] trailing',
    10: '{"count": 1, "count": 2, "items": [{"client_id": 12.0}, {"client_id": 12.5}, {"client_id": 1.2e1}]}',
}


def _stored(spark):
    when = dt.datetime(2024, 2, 1)
    return spark.createDataFrame([(k, when, 200, body) for k, body in BODIES.items()] + [(8, when, 504, None)],
                                 "response_id long, fetched_at timestamp_ntz, http_status int, body string")


def test_every_element_gives_a_row(spark):
    rows = responses.flatten_items(_stored(spark)).collect()
    assert sorted((r.response_id, r.item_no, r.client_id) for r in rows if r.client_id is not None) == [
        (1, 1, 7), (2, 2, 12), (2, 3, -5), (10, 1, 12), (10, 3, 12)]
    assert sorted((r.response_id, r.item_no) for r in rows) == [(1, 1), (1, 2), (1, 3), (1, 4), (2, 1), (2, 2), (2, 3), (10, 1), (10, 2), (10, 3)]
    assert [(r.dtd, r.dtm, r.total_amount) for r in rows if r.client_id == 7] == [("01", "02", Decimal("1.5000"))]


def test_unusable_responses_are_listed_with_their_reason(spark):
    rows = responses.unusable_responses(_stored(spark)).collect()
    assert {r.response_id: r.reason for r in rows} == {
        3: "invalid_json", 4: "invalid_json", 5: "no_items_array", 6: "invalid_json", 7: "invalid_json",
        8: "status_504", 9: "invalid_json"}
