"""Properties the queries must keep, and checks of their physical plans.

* A larger amount tolerance never loses a match.
* A second incremental publication of the same matches adds nothing.
* Results do not depend on the number of shuffle partitions.
* The two funnel formulations agree when every user's stages are in order.
* The pipelines plan without Python evaluation, cartesian products or
  windows over the whole table.

The funnel users, logins, deposits and trades below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from fundlens import catalog
from fundlens.operators import funnel, reconcile
from fundlens.plans.reconcile_job import reconcile_incremental
from fundlens.session import new_run_dir

from .compare import multiset


def test_larger_tolerance_never_loses_a_match(spark, odd_dir):
    staged = catalog._staged(spark, odd_dir)
    previous = None
    for pct in (0, 1, 5, 10, 25):
        pairs = multiset(tuple(r) for r in reconcile.reconcile_tolerance(staged, pct).collect())
        if previous is not None:
            assert not previous - pairs, pct
        previous = pairs


def test_second_incremental_run_adds_nothing(spark, small_dir):
    matches = reconcile.reconcile_tolerance(catalog._staged(spark, small_dir), 10)
    target = new_run_dir(spark, "incremental") + "/target"
    first = multiset(tuple(r) for r in reconcile_incremental(spark, matches, target).collect())
    second = multiset(tuple(r) for r in reconcile_incremental(spark, matches, target).collect())
    assert first == second
    assert first == multiset(tuple(r) for r in matches.collect())


@pytest.mark.parametrize("name", ["funnel_event_log", "first_n_deposits", "unmatched_report",
                                  "client_day_month_totals", "user_login_components"])
def test_results_do_not_depend_on_partitioning(spark, odd_dir, name):
    query = getattr(catalog, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = multiset(tuple(r) for r in query(spark, odd_dir).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = multiset(tuple(r) for r in query(spark, odd_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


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


def test_funnels_agree_when_stages_are_in_order(spark):
    base = dt.datetime(2024, 5, 1)
    users, logins, operations, orders = [], [], [], []
    for u in range(1, 41):
        reg = base + dt.timedelta(hours=u)
        dep = reg + dt.timedelta(hours=3 * u + 1, seconds=u)
        trade = dep + dt.timedelta(minutes=7 * u + 2)
        users.append((u, reg, ["Cyprus", "Peru", "Chile"][u % 3]))
        logins.append((u, f"L{u}", "real"))
        operations.append(("deposit", dep, f"L{u}", Decimal(100 + u)))
        operations.append(("deposit", dep + dt.timedelta(days=1), f"L{u}", Decimal(5)))
        orders.append((f"L{u}", trade))
        orders.append((f"L{u}", trade + dt.timedelta(days=2)))
    frames = (spark.createDataFrame(users, USERS), spark.createDataFrame(logins, LOGINS),
              spark.createDataFrame(operations, OPERATIONS), spark.createDataFrame(orders, ORDERS))
    as_of = "2024-07-01"
    event_log = funnel.funnel_event_log(*frames, as_of, 90).collect()
    first_touch = funnel.funnel_first_touch(*frames, as_of, 90).collect()
    assert Counter(tuple(r) for r in event_log) == Counter(tuple(r) for r in first_touch)
    assert sum(r.number_of_customers for r in event_log) == 40


PIPELINES = ["funnel_event_log", "funnel_first_touch", "deposit_threshold_by_country", "first_n_deposits",
             "reconcile_exact", "reconcile_tolerance", "client_day_month_totals", "constraint_audit"]


@pytest.mark.parametrize("name", PIPELINES)
def test_pipeline_plans_stay_in_the_jvm_and_partitioned(spark, small_dir, name):
    df = getattr(catalog, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)
    for line in plan.splitlines():
        if "windowspecdefinition(" in line:
            # A partitioned window's spec starts with a partition key; an
            # unpartitioned one starts with its sort order.
            first = line.split("windowspecdefinition(")[1].split(",")[0]
            assert " ASC" not in first and " DESC" not in first, (name, line)


def test_plan_check_sees_an_unpartitioned_window(spark, small_dir):
    plan = catalog.top_trading_logins(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    firsts = [line.split("windowspecdefinition(")[1].split(",")[0]
              for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert firsts and all(" DESC" in f for f in firsts)
