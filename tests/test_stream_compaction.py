"""Streaming aggregates over several micro-batches, with snapshots of their logs.

The input tables are copied into several files so the stream runs one file
per batch; snapshots are taken every two batches.  The final tables must
still equal what the batch SQL states over the whole input.
"""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql import functions as F

from fundlens.operators import segments
from fundlens.session import new_run_dir
from fundlens.sources import storage, tables
from fundlens.streaming import tables as streams

from .compare import assert_same


def _split_copy(spark, folder: str, name: str, run: str, files: int = 6) -> str:
    out = f"{run}/{name}"
    tables.read_table(spark, folder, name).repartition(files).write.parquet(out)
    return out


def _finish(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


JOBS = {"hourly_trades": "tb_orders", "first_deposits": "tb_operations", "threshold_watch": "tb_operations"}


@pytest.mark.parametrize("job", sorted(JOBS))
def test_compacted_stream_matches_sql(spark, odd_dir, job):
    run = new_run_dir(spark, f"compaction_{job}")
    source = _split_copy(spark, odd_dir, JOBS[job], run)
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    logins = tables.read_table(spark, odd_dir, "tb_logins")
    if job == "hourly_trades":
        start = partial(streams.track_hourly_trades, spark, source, out, checkpoint, 1, compact_every=2)
        read, sql = partial(streams.read_hourly_trades, spark, out), streams.HOURLY_TRADES_SQL
    elif job == "first_deposits":
        start = partial(streams.track_first_deposits, spark, source, logins, out, checkpoint, 1, compact_every=2)
        read, sql = partial(streams.read_first_deposits, spark, out), streams.FIRST_DEPOSITS_SQL
    else:
        start = partial(streams.watch_deposit_threshold, spark, source, logins, out, checkpoint, 1,
                        compact_every=2)
        read, sql = partial(streams.read_threshold_watch, spark, out), segments.USERS_AVG_DEPOSIT_SQL
    _finish(start())
    assert storage.latest_snapshot(spark, out) is not None
    assert_same(read(), odd_dir, sql)
    # A restart from the checkpoint finds nothing new and changes nothing.
    _finish(start())
    assert_same(read(), odd_dir, sql)


def test_compacted_totals_stream_matches_sql(spark, odd_dir):
    from fundlens.operators import totals
    from fundlens.plans.reconcile_job import write_staging
    run = new_run_dir(spark, "compaction_totals")
    b = tables.banking(spark, odd_dir)
    write_staging(spark, b.ledger, b.feed_lines, f"{run}/staging", f"{run}/quarantine")
    source = f"{run}/staging_files"
    spark.read.parquet(f"{run}/staging").repartition(6).write.parquet(source)
    out, checkpoint = f"{run}/out", f"{run}/checkpoint"
    _finish(streams.track_day_month_totals(spark, source, out, checkpoint, 1, compact_every=2))
    assert storage.latest_snapshot(spark, out) is not None
    assert_same(streams.read_day_month_totals(spark, out), odd_dir, totals.CLIENT_DAY_MONTH_TOTALS_SQL)


def test_ingest_quarantines_exactly_the_invalid_rows(spark, odd_dir):
    run = new_run_dir(spark, "ingest_quarantine")
    source = _split_copy(spark, odd_dir, "tb_operations", run, files=3)
    logins = tables.read_table(spark, odd_dir, "tb_logins")
    _finish(streams.ingest_operations(spark, source, logins, f"{run}/valid", f"{run}/quarantine",
                                      f"{run}/checkpoint", 1))
    quarantined = spark.read.parquet(f"{run}/quarantine").drop("batch_id")
    rules = F.array_join("rules", ",").alias("rules")
    assert_same(quarantined.select("operation_type", "operation_date", "login", "amount", rules),
                odd_dir, streams.QUARANTINED_OPERATIONS_SQL)
    assert_same(streams.read_valid_operations(spark, f"{run}/valid"), odd_dir, streams.VALID_OPERATIONS_SQL)
