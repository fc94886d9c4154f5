"""Feed files on disk, the job that reads them, and the refresh of the totals."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal
from types import SimpleNamespace

from fundlens import schemas
from fundlens.plans import reconcile_job, totals_jobs
from fundlens.sources import feed

# Made up for the tests: the first line of a file is its header whatever it says.
MONDAY = ["any,other,header", "1,5,ACC-5,2024-03-04,10", "", "2,5,ACC-5,2024-03-04,abc", "3,6,ACC-6,2024-3-4,20"]
TUESDAY = [feed.HEADER, feed.HEADER, "4,6,ACC-6,2024-03-05,7.5"]
LEDGER = [(1, 5, "ACC-5", dt.datetime(2024, 3, 4), Decimal(10)), (3, 6, "ACC-6", dt.datetime(2024, 3, 4), Decimal(21)),
          (4, 6, "ACC-6", dt.datetime(2024, 3, 9), Decimal("7.5"))]


def _files(folder):
    folder.mkdir()
    (folder / "monday.csv").write_text("\n".join(MONDAY) + "\n")
    (folder / "tuesday.csv").write_text("\n".join(TUESDAY) + "\n")
    return str(folder)


def test_lines_keep_their_numbers_when_a_file_is_split(spark, tmp_path):
    lines = [f"{k},5,ACC-5,2024-03-04,{k}" for k in range(5000)]
    (tmp_path / "long.csv").write_text("\n".join(lines))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        got = feed.read_feed_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.line for r in sorted(got, key=lambda r: r.line_no)] == lines
    assert sorted(r.line_no for r in got) == list(range(1, 5001))


def test_header_is_the_first_line_and_rejects_keep_their_place(spark, tmp_path):
    lines = feed.read_feed_files(spark, _files(tmp_path / "feed"))
    assert sorted(r.id for r in feed.parse_feed(lines).collect()) == [1, 3, 4]
    assert sorted((r.file_name, r.line_no, r.reason) for r in feed.malformed_lines(lines).collect()) == [
        ("monday.csv", 3, "too_few_fields"), ("monday.csv", 4, "bad_amount"), ("tuesday.csv", 2, "bad_id")]


def test_job_stores_the_counts_of_every_run(spark, tmp_path):
    ledger, target = str(tmp_path / "ledger"), str(tmp_path / "target")
    spark.createDataFrame(LEDGER, schemas.TRANSACTIONS).write.parquet(ledger)
    args = (spark, ledger, _files(tmp_path / "feed"), str(tmp_path / "staging"), target, str(tmp_path / "rejects"))
    for _ in range(2):
        reconcile_job.run_reconciliation_from_files(*args)
    runs = spark.read.parquet(f"{target}_report").orderBy("appended_rows").collect()
    assert [(r.ledger_rows_read, r.feed_lines_read, r.staged_rows, r.matched_pairs, r.appended_rows, r.quarantined,
             r.target_rows) for r in runs] == [(3, 6, 6, 2, 0, 3, 2), (3, 6, 6, 2, 2, 3, 2)]


def test_totals_are_refreshed_from_the_staging_of_the_moment(spark, tmp_path, monkeypatch):
    staging, root = str(tmp_path / "staging"), str(tmp_path / "totals")

    def stage(amount):
        row = (1, 1, 7, "A", dt.datetime(2024, 3, 4), Decimal(amount), "x")
        spark.createDataFrame([row], schemas.STAGED).write.mode("overwrite").parquet(staging)

    def total():
        return [int(r.total_amount) for r in totals_jobs.read_current_totals(spark, root).collect()]

    seen = []
    stage(10)
    # New rows arrive while the job waits for its next round.
    clock = SimpleNamespace(monotonic=time.monotonic, sleep=lambda seconds: (seen.append(total()), stage(25)))
    monkeypatch.setattr(totals_jobs, "time", clock)
    assert len(totals_jobs.refresh_on_interval(spark, staging, root, 60, rounds=2)) == 2
    assert seen == [[10]] and total() == [25]
    (tmp_path / "totals" / "v=999999999999999-unfinished").mkdir()
    assert total() == [25]
