"""Brokerage results worked out by hand on a small set of customers.

The customers are made up for the tests.  Each one stands for a case: the
comment beside it says which.  The edge cases at the end (a registration
exactly at the cutoff, stages out of order, simultaneous events, second-level
gaps, a mean just below the threshold) use small rows of their own.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fundlens.operators import funnel, segments

USERS = T.StructType([T.StructField("uuid", T.LongType()),
                      T.StructField("registration_date", T.TimestampNTZType()),
                      T.StructField("country", T.StringType())])
LOGINS = T.StructType([T.StructField("user_uid", T.LongType()), T.StructField("login", T.StringType()),
                       T.StructField("account_type", T.StringType())])
OPERATIONS = T.StructType([T.StructField("operation_type", T.StringType()),
                           T.StructField("operation_date", T.TimestampNTZType()),
                           T.StructField("login", T.StringType()),
                           T.StructField("amount", T.DecimalType(18, 4))])
ORDERS = T.StructType([T.StructField("login", T.StringType()),
                       T.StructField("order_close_date", T.TimestampNTZType())])


def at(day: int, hour: int = 0, month: int = 5) -> dt.datetime:
    return dt.datetime(2023, month, day, hour)


def dec(day: int) -> dt.datetime:
    return dt.datetime(2020, 12, day)


# The report's date is 2023-06-30, so the funnel looks at what came after 2023-04-01.
CUSTOMERS = [(501, at(2), "Chile"),              # deposits 30 hours before trading
             (502, at(3), "Chile"),              # deposits 10 hours before trading
             (503, at(4), "Chile"),              # never trades
             (504, at(5), "Kenya"),              # only a demo account
             (505, at(6), "Kenya"),              # two real accounts, deposits on both at the same time
             (506, at(7, month=2), "Norway"),    # registered too early
             (507, at(8), "Norway")]             # no account
ACCOUNTS = [(501, "cl-a", "real"), (501, "cl-demo", "demo"), (502, "cl-b", "real"), (503, "cl-c", "real"),
            (504, "ke-demo", "demo"), (505, "ke-a", "real"), (505, "ke-b", "real"), (506, "no-a", "real")]
MONEY = [("deposit", at(3, 6), "cl-a", 1400), ("deposit", at(9), "cl-a", 600),       # mean exactly 1000
         ("deposit", at(3, 1), "cl-demo", 9000),
         ("deposit", at(10, 4), "cl-b", 999), ("withdrawal", at(11), "cl-b", 5000),
         ("deposit", at(12), "cl-c", 2500),
         ("deposit", at(13), "ke-demo", 7000),
         ("deposit", at(14, 8), "ke-a", 40), ("deposit", at(14, 8), "ke-b", 50), ("deposit", at(15), "ke-b", 60),
         ("deposit", at(16), "ke-a", 70), ("deposit", at(17), "ke-a", 80),
         ("deposit", at(18), "no-a", 3000)]
TRADES = [("cl-a", at(4, 12)), ("cl-a", at(20)), ("cl-b", at(10, 14)), ("ke-demo", at(13, 1)), ("ke-b", at(14, 11)),
          ("no-a", at(19))]


def _brokerage(spark):
    money = [(kind, when, login, Decimal(amount)) for kind, when, login, amount in MONEY]
    return (spark.createDataFrame(CUSTOMERS, USERS), spark.createDataFrame(ACCOUNTS, LOGINS),
            spark.createDataFrame(money, OPERATIONS), spark.createDataFrame(TRADES, ORDERS))


@pytest.mark.parametrize("query", [funnel.funnel_first_touch, funnel.funnel_event_log])
def test_mean_time_from_deposit_to_trade(spark, query):
    rows = query(*_brokerage(spark), "2023-06-30", 90).collect()
    assert [tuple(r) for r in rows] == [("Chile", "0d 20h 00m 00s", 72000, 2), ("Kenya", "0d 03h 00m 00s", 10800, 1)]


def test_countries_with_high_mean_deposits(spark):
    users, logins, operations, _ = _brokerage(spark)
    rows = segments.deposit_threshold_by_country(users, logins, operations, 1000).collect()
    assert {tuple(r) for r in rows} == {("Chile", 3, 2), ("Kenya", 2, 0), ("Norway", 2, 1)}


def test_first_three_deposit_times_keep_ties(spark):
    _, logins, operations, _ = _brokerage(spark)
    rows = segments.first_n_deposits(logins, operations, 3).collect()
    assert sorted((r.login, r.rn) for r in rows if r.user_uid == 505) == [
        ("ke-a", 1), ("ke-a", 3), ("ke-b", 1), ("ke-b", 2)]
    assert sorted((r.user_uid, r.rn) for r in rows if r.user_uid != 505) == [
        (501, 1), (501, 2), (502, 1), (503, 1), (506, 1)]


def test_means_are_truncated_not_rounded(spark):
    from fundlens.functions.timefmt import trunc_mean
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(49_999_999, 10_000_000), (-49_999_999, 10_000_000), (5, 0)], "total long, n long")
    assert [r[0] for r in rows.select(trunc_mean(F.col("total"), F.col("n"))).collect()] == [4, -4, None]


def test_funnel_edge_cases(spark):
    cutoff = dt.datetime(2020, 10, 2)          # midnight 90 days before 2020-12-31
    t = dt.datetime(2020, 11, 1, 9)
    users = [(1, cutoff, "AtCutoff"),                          # registered exactly at the cutoff
             (2, t, "OutOfOrder"),                             # trade, then deposit an hour later
             (3, t, "Simultaneous"),                           # deposit and trade at the same time
             (4, t, "Seconds"), (5, t, "Seconds")]             # gaps of 1 s and 2 s
    logins = [(u, f"R{u}", "real") for u in range(1, 6)]
    hour = dt.timedelta(hours=1)
    operations = [("deposit", t, "R1", Decimal(10)), ("deposit", t + 2 * hour, "R2", Decimal(10)),
                  ("deposit", t + hour, "R3", Decimal(10)), ("deposit", t + hour, "R4", Decimal(10)),
                  ("deposit", t + hour, "R5", Decimal(10))]
    orders = [("R1", t + hour), ("R2", t + hour), ("R3", t + hour),
              ("R4", t + hour + dt.timedelta(seconds=1)), ("R5", t + hour + dt.timedelta(seconds=2))]
    frames = (spark.createDataFrame(users, USERS), spark.createDataFrame(logins, LOGINS),
              spark.createDataFrame(operations, OPERATIONS), spark.createDataFrame(orders, ORDERS))
    first_touch = {r.country: (r.avg_diff_sec, r.number_of_customers)
                   for r in funnel.funnel_first_touch(*frames, "2020-12-31", 90).collect()}
    event_log = {r.country: (r.avg_diff_sec, r.number_of_customers)
                 for r in funnel.funnel_event_log(*frames, "2020-12-31", 90).collect()}
    assert first_touch == {"OutOfOrder": (-3600, 1), "Simultaneous": (0, 1), "Seconds": (1, 2)}
    assert event_log == {"OutOfOrder": (None, 1), "Simultaneous": (0, 1), "Seconds": (1, 2)}


def test_threshold_is_exact_just_below(spark):
    from pyspark.sql import functions as F
    users = spark.createDataFrame([(1, dec(1), "X")], USERS)
    logins = spark.createDataFrame([(1, "R1", "real")], LOGINS)
    many = spark.range(29_999).select(F.lit("deposit").alias("operation_type"),
                                      F.lit(dec(2)).cast("timestamp_ntz").alias("operation_date"),
                                      F.lit("R1").alias("login"),
                                      F.lit(Decimal(1000)).cast("decimal(18,4)").alias("amount"))
    one = spark.createDataFrame([("deposit", dec(3), "R1", Decimal("999.9999"))], OPERATIONS)
    rows = segments.deposit_threshold_by_country(users, logins, many.unionByName(one), 1000).collect()
    assert [tuple(r) for r in rows] == [("X", 1, 0)]
