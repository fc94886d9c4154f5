"""The week-after-first-deposit conversion label and model.

Users, logins, deposits and trades here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
from pyspark.sql import types as T

from fundlens.operators import conversion

USERS = T.StructType([T.StructField("uuid", T.LongType()),
                      T.StructField("registration_date", T.TimestampNTZType()),
                      T.StructField("country", T.StringType())])
LOGINS = T.StructType([T.StructField("user_uid", T.LongType()),
                       T.StructField("login", T.StringType()),
                       T.StructField("account_type", T.StringType())])
OPERATIONS = T.StructType([T.StructField("operation_type", T.StringType()),
                           T.StructField("operation_date", T.TimestampNTZType()),
                           T.StructField("login", T.StringType()),
                           T.StructField("amount", T.DecimalType(18, 4))])
ORDERS = T.StructType([T.StructField("login", T.StringType()),
                       T.StructField("order_close_date", T.TimestampNTZType())])

T0 = dt.datetime(2024, 2, 1, 10, 0, 0)


def _tables(spark, users, logins, operations, orders):
    return (spark.createDataFrame(users, USERS), spark.createDataFrame(logins, LOGINS),
            spark.createDataFrame(operations, OPERATIONS), spark.createDataFrame(orders, ORDERS))


def test_label_follows_the_seven_day_rule(spark):
    day = dt.timedelta(days=1)
    users = [(1, T0 - day, "Cyprus"), (1, T0 - day, "Cyprus"),       # repeated row
             (2, T0 - day, " cyprus "), (3, T0, "Peru"), (4, None, None), (5, T0, "Peru"),
             (6, T0, "Peru")]
    logins = [(1, "a1", "real"), (2, "b1", "real"), (3, "c1", "real"), (3, "c2", "demo"),
              (4, "d1", "real"), (5, "e1", "demo"), (6, "f1", "real"), (6, "f2", "real")]
    dep = "deposit"
    operations = [(dep, T0, "a1", Decimal(100)),
                  (dep, T0, "b1", Decimal(50)),
                  (dep, T0, "c1", Decimal(70)),
                  (dep, T0 + day, "d1", Decimal(10)), ("withdrawal", T0, "d1", Decimal(5)),
                  (dep, T0, "e1", Decimal(10)),
                  (dep, T0, "f1", Decimal(30)), (dep, T0, "f2", Decimal(20)),   # simultaneous
                  (dep, T0 + 3 * day, "f1", Decimal(500))]
    orders = [("a1", T0 + 7 * day),                 # on the last moment of the week: converts
              ("b1", T0 + 7 * day + dt.timedelta(seconds=1)),   # a second late
              ("b1", T0 - day),                     # before the deposit
              ("c2", T0 + day),                     # demo login
              ("d1", T0 + 2 * day),
              ("e1", T0 + day),
              ("f2", T0 + 6 * day)]
    feats = {r.uuid: r for r in conversion.conversion_features(
        *_tables(spark, users, logins, operations, orders)).collect()}
    assert set(feats) == {1, 2, 3, 4, 6}           # user 5 deposited on a demo login only
    assert {u: feats[u].converted for u in feats} == {1: 1.0, 2: 0.0, 3: 0.0, 4: 1.0, 6: 1.0}
    assert feats[1].country == feats[2].country == "cyprus"
    assert feats[4].registration_unknown == 1.0 and feats[4].hours_to_deposit == 0.0
    assert feats[1].hours_to_deposit == 24.0
    assert abs(feats[6].log_first_amount - np.log1p(50.0)) < 1e-9
    assert feats[6].real_logins == 2.0
    # User 4's week ends a day after the latest trade but one second; the trade made settles the label.
    assert {u for u in feats if feats[u].split == "open"} == {4}


def test_users_whose_week_is_not_over_have_no_label(spark):
    day = dt.timedelta(days=1)
    users = [(u, T0, "Peru") for u in (1, 2, 3)]
    logins = [(u, f"L{u}", "real") for u in (1, 2, 3)]
    operations = [("deposit", T0 + k * day, f"L{u}", Decimal(10)) for u, k in ((1, 0), (2, 4), (3, 4))]
    feats = {r.uuid: r for r in conversion.conversion_features(
        *_tables(spark, users, logins, operations, [("L3", T0 + 5 * day), ("L9", T0 + 8 * day)])).collect()}
    assert {u: (f.converted, f.split == "open") for u, f in feats.items()} == {1: (0.0, False), 2: (None, True), 3: (1.0, True)}


def test_model_beats_chance_on_held_out_users(spark):
    rng = np.random.default_rng(7)
    users, logins, operations, orders = [], [], [], []
    for u in range(1, 801):
        reg = T0 + dt.timedelta(hours=int(rng.integers(0, 24 * 30)))
        wait = float(rng.exponential(48))
        first = reg + dt.timedelta(hours=wait)
        amount = float(np.exp(rng.normal(5, 1.5)))
        users.append((u, reg, ["Cyprus", "Peru", "Brazil"][u % 3]))
        logins.append((u, f"L{u}", "real"))
        operations.append(("deposit", first, f"L{u}", Decimal(f"{amount:.2f}")))
        # Large, quick deposits convert; small, slow ones rarely do.
        logit = 1.2 * (np.log1p(amount) - 5) - 0.03 * (wait - 48)
        if rng.random() < 1 / (1 + np.exp(-logit)):
            orders.append((f"L{u}", first + dt.timedelta(hours=float(rng.uniform(0, 160)))))
        elif rng.random() < 0.5:
            orders.append((f"L{u}", first + dt.timedelta(days=float(rng.uniform(8, 30)))))
    scored = conversion.deposit_conversion_model(*_tables(spark, users, logins, operations, orders))
    assert scored.count() == 800
    quality = conversion.held_out_quality(scored).collect()[0]
    assert quality.users > 100
    assert quality.auc > 0.75
    assert quality.accuracy >= max(quality.base_rate, 1 - quality.base_rate)
