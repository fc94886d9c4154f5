"""Reconciliation results on hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from fundlens.operators import reconcile, totals
from fundlens.plans.reconcile_job import reconcile_incremental
from fundlens.session import new_run_dir
from fundlens.sources import feed

LINES = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
                      T.StructField("line", T.StringType())])
ROWS = T.StructType([T.StructField("id", T.LongType()), T.StructField("client_id", T.LongType()),
                     T.StructField("account_number", T.StringType()),
                     T.StructField("transaction_date", T.TimestampNTZType()),
                     T.StructField("amount", T.DecimalType(18, 4))])


# Ledger rows and the feed's lines for them, made up for the tests.
LEDGER = [(7001, 31, "ACC-31", dt.datetime(2023, 9, 4), Decimal("250.00")),     # confirmed as it is
          (7002, 31, "ACC-31", dt.datetime(2023, 9, 5), Decimal("80.00")),      # 5 % less in the feed
          (7003, 32, "ACC-32", dt.datetime(2023, 9, 5), Decimal("60.00")),      # half in the feed
          (7004, 33, "ACC-33", dt.datetime(2023, 9, 6), Decimal("-12.50"))]     # not in the feed
FEED = ["7001,31,ACC-31,2023-9-4,250", "7002,31,ACC-31,2023-09-05,76.0", "7003,32,ACC-32,2023-09-05,30",
        "7009,39,ACC-39,2023-09-06,1", "7001,31,ACC-31,2023-009-4,250", "\t7001,31,ACC-31,2023-09-04,250",
        "7001,31,ACC-31,12023-09-04,250"]


def _feed_lines(spark):
    return spark.createDataFrame([("day.csv", k, line) for k, line in enumerate([feed.HEADER, *FEED], 1)], LINES)


def _staged(spark):
    return reconcile.stage_banking(spark.createDataFrame(LEDGER, ROWS), _feed_lines(spark))


def test_malformed_lines_are_set_aside_with_their_place(spark):
    rows = feed.malformed_lines(_feed_lines(spark)).collect()
    assert sorted((r.line_no, r.line, r.reason) for r in rows) == [
        (6, FEED[4], "bad_date"), (7, FEED[5], "bad_id"), (8, FEED[6], "bad_date")]


def test_exact_and_tolerant_matches(spark):
    staged = _staged(spark)
    assert staged.count() == 8
    assert [r.id for r in reconcile.reconcile_exact(staged).collect()] == [7001]
    tolerant = {r.id: r.amount for r in reconcile.reconcile_tolerance(staged, 10).collect()}
    assert tolerant == {7001: Decimal("250.0000"), 7002: Decimal("80.0000")}


def test_incremental_adds_the_tolerant_match_once(spark):
    staged = _staged(spark)
    target = new_run_dir(spark, "golden_incremental") + "/target"
    assert reconcile_incremental(spark, reconcile.reconcile_exact(staged), target).count() == 1
    assert reconcile_incremental(spark, reconcile.reconcile_tolerance(staged, 10), target).count() == 2
    assert reconcile_incremental(spark, reconcile.reconcile_tolerance(staged, 10), target).count() == 2


def test_totals_count_both_sources(spark):
    rows = totals.client_day_month_totals(_staged(spark)).filter("client_id = 32").collect()
    assert [(r.dtd, r.dtm, r.total_amount) for r in rows] == [("05", "09", Decimal("90.0000"))]


def _pairs(spark, ledger, fed, pct=10):
    staged = reconcile.stage_sources({1: spark.createDataFrame(ledger, ROWS), 2: spark.createDataFrame(fed, ROWS)})
    return reconcile.reconcile_tolerance(staged, pct).collect()


D = dt.datetime(2024, 3, 5)


def test_fingerprint_fields_do_not_run_together(spark):
    # Client 1 with account "23" and client 12 with account "3" concatenate alike without a separator.
    assert _pairs(spark, [(1, 1, "23", D, Decimal(5))], [(1, 12, "3", D, Decimal(5))], None) == []


def test_time_of_day_counts_only_for_tolerant_matches(spark):
    noon = D.replace(hour=12)
    assert len(_pairs(spark, [(1, 1, "A", noon, Decimal(100))], [(1, 1, "A", D, Decimal(100))])) == 1
    assert _pairs(spark, [(1, 1, "A", noon, Decimal(100))], [(1, 1, "A", D, Decimal(99))]) == []


def test_tolerance_boundary_and_signs(spark):
    ledger = [(1, 1, "A", D, Decimal(100)), (2, 1, "A", D, Decimal(100)), (3, 1, "A", D, Decimal(100)),
              (4, 1, "A", D, Decimal(-100)), (5, 1, "A", D, Decimal(0))]
    fed = [(1, 1, "A", D, Decimal(90)), (2, 1, "A", D, Decimal("89.9999")), (3, 1, "A", D, Decimal(111)),
           (4, 1, "A", D, Decimal(-500)), (5, 1, "A", D, Decimal(-5))]
    assert sorted(r.id for r in _pairs(spark, ledger, fed)) == [1, 3]


def test_repeated_id_in_the_feed_gives_two_rows(spark):
    fed = [(1, 1, "A", D, Decimal(100)), (1, 1, "A", D, Decimal(100))]
    assert len(_pairs(spark, [(1, 1, "A", D, Decimal(100))], fed)) == 2


def test_totals_merge_years(spark):
    rows = [(1, 7, "A", dt.datetime(2023, 3, 5), Decimal(10)), (2, 7, "A", dt.datetime(2024, 3, 5), Decimal(5))]
    staged = reconcile.stage_sources({1: spark.createDataFrame(rows, ROWS)})
    got = totals.client_day_month_totals(staged).collect()
    assert [(r.client_id, r.dtd, r.dtm, r.total_amount) for r in got] == [(7, "05", "03", Decimal("15.0000"))]
