"""Streaming jobs over the brokerage and staging tables.

Every job reads an append-only file stream, keeps its state in a checkpoint
folder, and writes each micro-batch through ``foreachBatch`` as partition
``batch_id=<n>`` of its output table, replacing only that partition.  A batch
that runs again after a failure therefore overwrites its own earlier output:
with the checkpoint, a stop and restart neither loses nor repeats rows.

Aggregating jobs run in update mode and carry no watermark: a row is never
dropped for arriving late, at the price of state that grows with the number
of keys (users, logins by hour, client/day/month).  Their output tables hold
the successive values of each key; the readers below pick the current one.
Every ``compact_every`` batches the sink also stores the reduced table as a
snapshot (see ``storage.read_log``), so a reader combines one snapshot with
the batches after it instead of the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import accounts as A
from fundlens.operators import segments
from fundlens.sources import storage

OPERATION_TYPES = (A.DEPOSIT, A.WITHDRAWAL)
COMPACT_EVERY = 10


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(storage.stream_path(path))


def run_stream(stream: DataFrame, checkpoint: str, sink, mode: str = "append", available_now: bool = True,
         query_name: str | None = None):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    return storage.read_parquet_or_none(spark, path)


# --- validated ingest -------------------------------------------------------------

def operation_problems() -> F.Column:
    """Names of the rules an operation row breaks (login membership is added by the join)."""
    typ, amount = F.col("operation_type"), F.col("amount")
    flags = [
        F.when(typ.isNull() | ~typ.isin(*OPERATION_TYPES), F.lit("operation_type_allowed")),
        F.when(F.col("operation_date").isNull(), F.lit("operation_date_not_null")),
        F.when(amount.isNull(), F.lit("amount_not_null")),
        F.when(amount.isNotNull() & (amount <= 0), F.lit("amount_positive")),
        F.when(F.col("_known").isNull(), F.lit("login_fk")),
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def ingest_operations(spark: SparkSession, source_path: str, logins: DataFrame, valid_path: str,
                      quarantine_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the validated ingest of operations; returns the streaming query handle."""
    known = logins.select("login").distinct().withColumn("_known", F.lit(True))
    stream = read_stream(spark, source_path, schemas.OPERATIONS, max_files_per_trigger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        checked = batch.join(known, "login", "left").withColumn("rules", operation_problems())
        cols = ["operation_type", "operation_date", "login", "amount"]
        storage.write_batch(checked.filter(F.size("rules") == 0).select(*cols), valid_path, batch_id)
        storage.write_batch(checked.filter(F.size("rules") > 0).select(*cols, "rules"), quarantine_path, batch_id)

    return run_stream(stream, checkpoint, sink)


def read_valid_operations(spark: SparkSession, valid_path: str) -> DataFrame:
    df = _read_batches(spark, valid_path)
    if df is None:
        return spark.createDataFrame([], schemas.OPERATIONS)
    return df.select("operation_type", "operation_date", "login", "amount")


# --- first deposit per user ---------------------------------------------------------

def _first_deposit_state(log: DataFrame) -> DataFrame:
    return log.groupBy("user_uid").agg(F.min("first_deposit_at").alias("first_deposit_at"))


def track_first_deposits(spark: SparkSession, source_path: str, logins: DataFrame, out_path: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         compact_every: int = COMPACT_EVERY):
    """Keep each user's earliest real-login deposit up to date as operations stream in."""
    real = A.real_logins(logins)
    stream = read_stream(spark, source_path, schemas.OPERATIONS, max_files_per_trigger)
    firsts = (A.deposits(stream).filter(F.col("operation_date").isNotNull())
              .join(real, "login")
              .groupBy("user_uid").agg(F.min("operation_date").alias("first_deposit_at")))
    return run_stream(firsts, checkpoint, lambda b, i: storage.write_batch_compacting(
        b, out_path, i, _first_deposit_state, compact_every), mode="update")


def read_first_deposits(spark: SparkSession, out_path: str) -> DataFrame:
    """Current first deposit per user (an earlier late row only ever lowers it)."""
    df = storage.read_log(spark, out_path, _first_deposit_state)
    if df is None:
        return spark.createDataFrame([], "user_uid long, first_deposit_at timestamp_ntz")
    return df.select("user_uid", "first_deposit_at")


# --- trades per login and hour --------------------------------------------------------

def hour_of(ts: str) -> F.Column:
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def _hourly_state(log: DataFrame) -> DataFrame:
    return log.groupBy("login", "hour").agg(F.max("trades").cast("long").alias("trades"))


def track_hourly_trades(spark: SparkSession, source_path: str, out_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY):
    """Count trades per login and close hour as trades stream in, late rows included."""
    stream = read_stream(spark, source_path, schemas.ORDERS, max_files_per_trigger)
    counts = (stream.filter(F.col("order_close_date").isNotNull())
              .groupBy("login", hour_of("order_close_date").alias("hour"))
              .agg(F.count(F.lit(1)).alias("trades")))
    return run_stream(counts, checkpoint, lambda b, i: storage.write_batch_compacting(
        b, out_path, i, _hourly_state, compact_every), mode="update")


def read_hourly_trades(spark: SparkSession, out_path: str) -> DataFrame:
    """Current count per (login, hour): counts only grow, so the largest emitted value."""
    df = storage.read_log(spark, out_path, _hourly_state)
    if df is None:
        return spark.createDataFrame([], "login string, hour timestamp_ntz, trades long")
    return df.select("login", "hour", "trades")


# --- deposit threshold watch ------------------------------------------------------------

def _threshold_state(log: DataFrame) -> DataFrame:
    # Counts only grow, so the row with the most deposits is the user's latest state.
    latest = log.groupBy("user_uid").agg(F.max_by(F.struct("deposits", "deposit_sum"), "deposits").alias("s"))
    return latest.select("user_uid", F.col("s.deposits").alias("deposits"),
                         F.col("s.deposit_sum").alias("deposit_sum"))


def watch_deposit_threshold(spark: SparkSession, source_path: str, logins: DataFrame, out_path: str,
                            checkpoint: str, max_files_per_trigger: int | None = None,
                            compact_every: int = COMPACT_EVERY):
    """Keep per-user real-login deposit counts and sums up to date as operations stream in."""
    real = A.real_logins(logins)
    stream = read_stream(spark, source_path, schemas.OPERATIONS, max_files_per_trigger)
    per_user = (A.deposits(stream).filter(F.col("amount").isNotNull())
                .join(real, "login")
                .groupBy("user_uid")
                .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("deposit_sum")))
    return run_stream(per_user, checkpoint, lambda b, i: storage.write_batch_compacting(
        b, out_path, i, _threshold_state, compact_every), mode="update")


def read_threshold_watch(spark: SparkSession, out_path: str, threshold=segments.DEFAULT_THRESHOLD) -> DataFrame:
    """Users whose current mean deposit meets ``threshold`` (latest state per user)."""
    df = storage.read_log(spark, out_path, _threshold_state)
    if df is None:
        return spark.createDataFrame([], "user_uid long, deposits long, deposit_sum decimal(28,4), "
                                         "avg_deposit decimal(22,8)")
    latest = df.select("user_uid", "deposits", F.col("deposit_sum").cast("decimal(28,4)").alias("deposit_sum"))
    return segments.users_avg_deposit_from_totals(latest, threshold)


# --- totals over staging ------------------------------------------------------------------

def _totals_state(log: DataFrame) -> DataFrame:
    # Row counts only grow, so the value emitted with the most rows behind it is the current one.
    latest = (log.groupBy("client_id", "dtd", "dtm")
              .agg(F.max_by(F.struct("total_amount", "rows"), "rows").alias("s")))
    return latest.select("client_id", "dtd", "dtm", F.col("s.total_amount").alias("total_amount"),
                         F.col("s.rows").alias("rows"))


def track_day_month_totals(spark: SparkSession, staging_path: str, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, compact_every: int = COMPACT_EVERY):
    """Keep client / day-of-month / month totals up to date as staged rows stream in."""
    stream = read_stream(spark, staging_path, schemas.STAGED, max_files_per_trigger)
    sums = (stream.groupBy("client_id",
                           F.date_format("transaction_date", "dd").alias("dtd"),
                           F.date_format("transaction_date", "MM").alias("dtm"))
            .agg(F.sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("rows")))
    return run_stream(sums, checkpoint, lambda b, i: storage.write_batch_compacting(
        b, out_path, i, _totals_state, compact_every), mode="update")


def read_day_month_totals(spark: SparkSession, out_path: str) -> DataFrame:
    """Current total per (client, day, month): the value emitted with the most rows behind it."""
    df = storage.read_log(spark, out_path, _totals_state)
    if df is None:
        return spark.createDataFrame([], "client_id long, dtd string, dtm string, total_amount decimal(28,4)")
    return df.select("client_id", "dtd", "dtm", F.col("total_amount").cast("decimal(28,4)").alias("total_amount"))


# What the streaming jobs' tables hold once every input row is processed, as
# DuckDB SQL over the input tables (the per-user deposit threshold and the
# client/day/month totals are stated by their batch queries' SQL).
VALID_OPERATIONS_SQL = """SELECT operation_type, operation_date, login, amount FROM tb_operations
WHERE operation_type IN ('deposit', 'withdrawal') AND operation_date IS NOT NULL
  AND amount IS NOT NULL AND amount > 0 AND login IN (SELECT login FROM tb_logins)"""

FIRST_DEPOSITS_SQL = """WITH real_logins AS (
    SELECT DISTINCT user_uid, login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo')
SELECT r.user_uid, min(o.operation_date) AS first_deposit_at
FROM tb_operations o JOIN real_logins r ON o.login = r.login
WHERE o.operation_type = 'deposit' AND o.operation_date IS NOT NULL
GROUP BY r.user_uid"""

HOURLY_TRADES_SQL = """SELECT login, date_trunc('hour', order_close_date) AS hour, CAST(count(*) AS BIGINT) AS trades
FROM tb_orders WHERE order_close_date IS NOT NULL GROUP BY login, date_trunc('hour', order_close_date)"""

QUARANTINED_OPERATIONS_SQL = """SELECT operation_type, operation_date, login, amount,
       array_to_string(rules, ',') AS rules FROM (
    SELECT o.operation_type, o.operation_date, o.login, o.amount,
           list_filter([
               CASE WHEN o.operation_type IS NULL OR o.operation_type NOT IN ('deposit', 'withdrawal')
                    THEN 'operation_type_allowed' END,
               CASE WHEN o.operation_date IS NULL THEN 'operation_date_not_null' END,
               CASE WHEN o.amount IS NULL THEN 'amount_not_null' END,
               CASE WHEN o.amount IS NOT NULL AND o.amount <= 0 THEN 'amount_positive' END,
               CASE WHEN k.login IS NULL THEN 'login_fk' END], lambda x: x IS NOT NULL) AS rules
    FROM tb_operations o LEFT JOIN (SELECT DISTINCT login FROM tb_logins) k ON k.login = o.login) c
WHERE len(rules) > 0"""
