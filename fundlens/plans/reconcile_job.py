"""End-to-end reconciliation: read, validate, stage, match, publish.

1. Read the ledger table and the feed (CSV files or a table of raw lines).
2. Set aside ledger rows with a null field and malformed feed lines, with a
   reason, in a quarantine folder.  Nothing malformed stops the run.
3. Replace the staging table with both sources, tagged and fingerprinted.
4. Match the written staging at the tolerance and append to the target only
   pairs whose id the target does not hold yet, so a rerun adds nothing.
5. Append the run's counts to ``<target>_report``.

The staging table is written and read back before matching: it is reused by
the totals and it cuts the plan's lineage, so a lost executor recomputes from
the stored staging rather than from the raw inputs.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import reconcile
from fundlens.sources import feed, storage


def reconcile_incremental(spark: SparkSession, matches: DataFrame, target_path: str) -> DataFrame:
    """Append matches whose id the target does not yet hold; return the target after the run.

    All pairs of a new id are appended, even several; existing rows are never
    changed.  The target's ids are read once, before the append, and the
    anti join shuffles only ids.
    """
    matches = matches.select(*schemas.RECON_COLUMNS)
    existing = storage.read_parquet_or_none(spark, target_path, schemas.TRANSACTIONS)
    new = matches if existing is None else matches.join(existing.select("id").distinct(), "id", "left_anti")
    new.write.mode("append").parquet(target_path)
    return spark.read.schema(schemas.TRANSACTIONS).parquet(target_path)


def rejected_rows(ledger: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """What staging leaves out: ledger rows with a null field and malformed feed lines, with the reason."""
    return (reconcile.ledger_rejects(ledger)
            .select(F.lit("bank_transactions").alias("source"), F.lit(None).cast("string").alias("file_name"),
                    F.lit(None).cast("long").alias("line_no"),
                    F.to_json(F.struct(*schemas.RECON_COLUMNS)).alias("line"), "reason")
            .unionByName(feed.malformed_lines(feed_lines)
                         .select(F.lit("feed").alias("source"), "file_name", "line_no", "line", "reason")))


def write_staging(spark: SparkSession, ledger: DataFrame, feed_lines: DataFrame, staging_path: str,
                  quarantine_path: str | None = None) -> DataFrame:
    """Replace the staging table (and the quarantine of what could not be staged); return staging."""
    if quarantine_path is not None:
        rejected_rows(ledger, feed_lines).write.mode("overwrite").parquet(quarantine_path)
    reconcile.stage_banking(ledger, feed_lines).write.mode("overwrite").parquet(staging_path)
    return spark.read.schema(schemas.STAGED).parquet(staging_path)


@dataclass
class ReconcileReport:
    ledger_rows_read: int
    feed_lines_read: int
    staged_rows: int
    matched_pairs: int
    appended_rows: int
    quarantined: int
    target_rows: int

    def as_dict(self) -> dict:
        return asdict(self)


def run_reconciliation(spark: SparkSession, ledger: DataFrame, feed_lines: DataFrame, staging_path: str,
                       target_path: str, quarantine_path: str,
                       tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> ReconcileReport:
    """Run the whole reconciliation once; return its counts and append them to ``<target>_report``."""
    before = storage.read_parquet_or_none(spark, target_path, schemas.TRANSACTIONS)
    rows_before = 0 if before is None else before.count()
    staged = write_staging(spark, ledger, feed_lines, staging_path, quarantine_path)
    # Stored, so that publishing and counting share one join.
    matches = storage.store(reconcile.match_pairs(staged, tolerance_pct), "matched_pairs")
    target = reconcile_incremental(spark, matches, target_path)
    target_rows = target.count()
    report = ReconcileReport(
        ledger_rows_read=ledger.count(),
        feed_lines_read=feed.data_lines(feed_lines).count(),
        staged_rows=staged.count(),
        matched_pairs=matches.count(),
        appended_rows=target_rows - rows_before,
        quarantined=spark.read.parquet(quarantine_path).count(),
        target_rows=target_rows,
    )
    spark.createDataFrame([report.as_dict()]).write.mode("append").parquet(f"{target_path.rstrip('/')}_report")
    return report


def run_reconciliation_from_files(spark: SparkSession, ledger_path: str, feed_folder: str, staging_path: str,
                                  target_path: str, quarantine_path: str,
                                  tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> ReconcileReport:
    """The job as deployed: the ledger as a Parquet table, the feed as CSV files with a header."""
    ledger = spark.read.schema(schemas.TRANSACTIONS).parquet(ledger_path)
    lines = storage.store(feed.read_feed_files(spark, feed_folder), "feed_lines")
    return run_reconciliation(spark, ledger, lines, staging_path, target_path, quarantine_path, tolerance_pct)


RUN_REPORT = ("adapterid int, rows_read long, rows_quarantined long, rows_staged long, rows_matched long, "
              "rows_unmatched long, amount_staged decimal(28,4), amount_unmatched decimal(28,4)")
SOURCES = {reconcile.LEDGER_SOURCE: "bank_transactions", reconcile.FEED_SOURCE: "feed"}


def _observed_write(df: DataFrame, path: str, source: str, amount: str | None = None) -> dict[str, int | Decimal]:
    """Write ``df`` and return, per source, its rows and the sum of ``amount``, counted while it is written."""
    seen = Observation()
    figures = [F.count_if(F.col(source) == key).alias(f"rows_{key}") for key in _keys(source)]
    if amount:
        figures += [F.sum(F.when(F.col(source) == key, F.col(amount))).alias(f"amount_{key}") for key in _keys(source)]
    df.observe(seen, *figures).write.mode("overwrite").parquet(path)
    return {name: value or 0 for name, value in seen.get.items()}


def _keys(source: str) -> list:
    return list(SOURCES) if source == "adapterid" else list(SOURCES.values())


def reconcile_with_report(spark: SparkSession, ledger: DataFrame, feed_lines: DataFrame, folder: str,
                          tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Reconcile into ``folder`` and report, per source, what became of its rows.

    Writes ``quarantine``, ``staging``, ``target`` (the matches), ``open``
    (unmatched rows of both sources) and ``target_run_report``, which is
    returned.  All figures are taken while these tables are written, so no
    table is read again to count it.  Nothing is shuffled between a count and
    its write, so a task that is run again is counted once.
    """
    read_ledger, read_feed = Observation(), Observation()
    rows = F.count(F.lit(1)).alias("rows")
    quarantined = _observed_write(
        rejected_rows(ledger.observe(read_ledger, rows), feed.data_lines(feed_lines).observe(read_feed, rows)),
        f"{folder}/quarantine", "source")
    staged_sums = _observed_write(reconcile.stage_banking(ledger, feed_lines), f"{folder}/staging", "adapterid", "amount")
    staged = spark.read.schema(schemas.STAGED).parquet(f"{folder}/staging")
    reconcile_incremental(spark, reconcile.match_pairs(staged, tolerance_pct), f"{folder}/target")
    still_open = [reconcile.unmatched_rows(staged, tolerance_pct, key).withColumn("adapterid", F.lit(key)) for key in SOURCES]
    open_sums = _observed_write(still_open[0].unionByName(still_open[1]), f"{folder}/open", "adapterid", "amount")
    read = {reconcile.LEDGER_SOURCE: read_ledger.get["rows"], reconcile.FEED_SOURCE: read_feed.get["rows"]}
    report = [(key, read[key], quarantined[f"rows_{name}"], staged_sums[f"rows_{key}"],
               staged_sums[f"rows_{key}"] - open_sums[f"rows_{key}"], open_sums[f"rows_{key}"],
               Decimal(staged_sums[f"amount_{key}"]), Decimal(open_sums[f"amount_{key}"])) for key, name in SOURCES.items()]
    spark.createDataFrame(report, RUN_REPORT).write.mode("overwrite").parquet(f"{folder}/target_run_report")
    return spark.read.schema(RUN_REPORT).parquet(f"{folder}/target_run_report")


# --- What the report holds after a run at 10% tolerance, as DuckDB SQL ----------------------------

RUN_REPORT_SQL = f"""WITH {reconcile.STAGING_CTES},
checked AS (
    SELECT s1.adapterid, s1.amount, EXISTS (
        SELECT 1 FROM staging s2 WHERE s2.id = s1.id AND s2.adapterid <> s1.adapterid AND {reconcile.tolerant_sql('10')}) AS hit
    FROM staging s1),
inputs AS (
    SELECT 1 AS adapterid, count(*) AS rows_read FROM bank_transactions
    UNION ALL SELECT 2, count(*) FROM feed_checked),
sums AS (
    SELECT adapterid, count(*) AS staged, count(*) FILTER (WHERE hit) AS matched, sum(amount) AS amount_staged,
           sum(amount) FILTER (WHERE NOT hit) AS amount_unmatched
    FROM checked GROUP BY adapterid)
SELECT i.adapterid, i.rows_read, i.rows_read - coalesce(s.staged, 0) AS rows_quarantined, coalesce(s.staged, 0) AS rows_staged,
       coalesce(s.matched, 0) AS rows_matched, coalesce(s.staged - s.matched, 0) AS rows_unmatched,
       coalesce(s.amount_staged, 0) AS amount_staged, coalesce(s.amount_unmatched, 0) AS amount_unmatched
FROM inputs i LEFT JOIN sums s ON s.adapterid = i.adapterid"""
