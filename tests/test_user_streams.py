"""Trading sessions and stalled users while made-up rows arrive late, over restarts of the streams."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

from pyspark.sql import Row

from fundlens import schemas
from fundlens.operators import customers
from fundlens.streaming import sessions, stalls

START = dt.datetime(2024, 5, 1)


def at(minutes: int = 0, days: int = 0) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes, days=days)


def _append(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_late_trades_extend_and_join_sessions(spark, tmp_path):
    logins = spark.createDataFrame([(1, "a", "real"), (1, "b", "real"), (1, "b", "real"), (2, "b", "cent"), (1, "d", "demo")],
                                   schemas.LOGINS)
    source, out, checkpoint = (str(tmp_path / name) for name in ("orders", "sessions", "checkpoint"))

    def arrive(*trades):
        _append(spark, [(login, minutes if minutes is None else at(minutes)) for login, minutes in trades], schemas.ORDERS, source)
        sessions.track_trading_sessions(spark, source, logins, out, checkpoint).awaitTermination()
        return sorted((r.user_uid, (r.session_start - START).seconds // 60, (r.session_end - START).seconds // 60, r.trades, r.logins)
                      for r in sessions.read_trading_sessions(spark, out).collect())

    assert arrive(("a", 0), ("a", 30), ("a", 90), ("d", 60), ("a", None)) == [(1, 0, 30, 2, 1), (1, 90, 90, 1, 1)]
    # The trade at 60 closes the gap for user 1, who owns both logins; user 2 has a session of its own.
    assert arrive(("b", 60), ("b", 60)) == [(1, 0, 90, 5, 2), (2, 60, 60, 2, 1)]
    assert arrive(("b", 121)) == [(1, 0, 90, 5, 2), (1, 121, 121, 1, 1), (2, 60, 60, 2, 1), (2, 121, 121, 1, 1)]


def test_sessions_cross_midnight(spark):
    logins = spark.createDataFrame([(1, "a", "real")], schemas.LOGINS)
    orders = spark.createDataFrame([("a", at(m, 1)) for m in (-50, -20, 9, 39, 70)], schemas.ORDERS)
    assert [(r.session_end - r.session_start).seconds // 60 for r in sessions.trading_sessions(logins, orders)
            .orderBy("session_start").collect()] == [89, 0]


def test_stalls_are_reported_without_events_and_withdrawn_by_late_ones(spark, tmp_path):
    users = spark.createDataFrame([(1, at(), "x"), (2, at(), "x"), (3, at(days=25), "x"), (4, None, "x"), (5, at(), "x")], schemas.USERS)
    logins = spark.createDataFrame([(1, "a", "real"), (2, "b", "real"), (3, "c", "real"), (4, "d", "real"), (5, "e", "demo")],
                                   schemas.LOGINS)
    operations, orders, out, checkpoint = (str(tmp_path / name) for name in ("operations", "orders", "stalls", "checkpoint"))

    def arrive(deposits, trades):
        _append(spark, [("deposit", when, login, Decimal(1)) for login, when in deposits], schemas.OPERATIONS, operations)
        _append(spark, trades, schemas.ORDERS, orders)
        stalls.watch_stalls(spark, operations, orders, users, logins, out, checkpoint, at(days=30)).awaitTermination()
        return sorted((r.uuid, r.stage, (r.since - START).days, r.next_at and (r.next_at - START).days)
                      for r in stalls.read_stalls(spark, out).collect())

    # User 2 has no event at all; what lies after the report's date does not count.
    assert arrive([("a", at(days=10)), ("b", at(days=31))], [("a", at(days=31))]) == [
        (1, "deposited", 10, None), (1, "registered", 0, 10), (2, "registered", 0, None)]
    assert arrive([("a", at(days=3)), ("d", at(days=4))], [("a", at(days=9))]) == [
        (2, "registered", 0, None), (4, "deposited", 4, None)]
    assert arrive([("b", at(days=7))], [("b", at(days=29))]) == [(2, "deposited", 7, 29), (4, "deposited", 4, None)]


def test_users_of_a_bucket_share_one_state_and_one_timer():
    calls = []
    state = SimpleNamespace(get=lambda: iter(()), put=lambda users: calls.append(len(users)))
    handle = SimpleNamespace(getListState=lambda *_: state, registerTimer=lambda _: calls.append("timer"))
    watch = stalls.StallWatch(at(days=30))
    watch.init(handle)
    watch.handleInitialState((0,), Row(users=[{"uuid": k, "registered": at()} for k in range(3)]),
                             SimpleNamespace(getCurrentProcessingTimeInMs=lambda: 0))
    assert calls == [3, "timer"]


def test_one_record_per_user_whatever_the_spelling(spark):
    rows = [(1, at(5), " España"), (1, at(2), "españa\t"), (1, None, "Spain"), (2, None, "b"), (2, at(), "A"),
            (3, None, "  "), (3, None, None), (4, at(), "New   York"), (1, at(5), "Spain"), (1, at(9), "ESPAÑA")]
    got = {tuple(r) for r in customers.user_master(spark.createDataFrame(rows, schemas.USERS)).collect()}
    assert got == {(1, at(2), "españa", 2), (2, at(), "a", 2), (3, None, None, 0), (4, at(), "new york", 1)}


def test_recent_registrations_do_not_pull_the_curve_down(spark):
    """Of four users one trades on day 2; one is registered for one day only and no longer at risk then."""
    users = spark.createDataFrame([(k, at(days=-day), "x") for k, day in enumerate([10, 10, 10, 1])], schemas.USERS)
    logins = spark.createDataFrame([(k, str(k), "real") for k in range(4)], schemas.LOGINS)
    orders = spark.createDataFrame([("0", at(60, days=-8)), ("1", at(days=-11))], schemas.ORDERS)
    curve = [tuple(r) for r in customers.first_trade_curve(users, logins, orders, START).orderBy("day").collect()]
    assert [row[:4] for row in curve] == [("x", 0, 4, 1), ("x", 2, 2, 1)]
    assert [round(row[4], 9) for row in curve] == [0.25, 0.625]


def test_trades_of_one_login_are_dealt_out_by_day(spark):
    """Also where the logins are too many to be sent to every task."""
    logins = spark.createDataFrame([(1, "a", "real"), (2, "a", "cent"), (1, "b", "demo"), (1, "c", "real")], schemas.LOGINS)
    deposits = [("a", at(5), "10"), ("a", at(5), "2.5"), ("a", at(9), None), ("a", at(5, days=2), "7"), ("b", at(), "1")]
    operations = spark.createDataFrame([("deposit", when, login, amount and Decimal(amount)) for login, when, amount in deposits]
                                       + [("withdrawal", at(6), "a", Decimal(3)), ("deposit", None, "a", Decimal(4))],
                                       schemas.OPERATIONS)
    orders = spark.createDataFrame([("a", at(4)), ("a", at(5)), ("a", at(5)), ("a", at(10)), ("a", at(days=2)), ("a", at(5, days=2)),
                                    ("a", at(days=9)), ("a", None), ("b", at(5)), ("c", at(5))], schemas.ORDERS)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = customers.deposit_before_trade(logins, operations, orders)
        plan = found._jdf.queryExecution().executedPlan().toString()
        got = [tuple(r) for r in found.collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    in_time_order = plan[plan.index("Window [last(deposit"):]
    assert "day#" in in_time_order.split("hashpartitioning(")[1].split(")")[0]
    first, second = (at(5), Decimal("12.5")), (at(5, days=2), Decimal(7))
    want = [("a", at(4), None, None, None), ("a", at(5), *first, 0), ("a", at(5), *first, 0), ("a", at(10), at(9), None, 60),
            ("a", at(days=2), at(9), None, 2 * 86400 - 540), ("a", at(5, days=2), *second, 0),
            ("a", at(days=9), *second, 7 * 86400 - 300), ("c", at(5), None, None, None)]
    assert sorted(got, key=str) == sorted(want, key=str)
