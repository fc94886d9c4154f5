"""Trading sessions per user, kept up to date while trades arrive in any order.

A session is a run of a user's trades without a pause of more than 30 minutes.
Sessions of a part of the trades can be joined with those of another part and
give the same result as all trades at once.  So each micro-batch adds the
sessions of its own trades, and the table joins them with the ones it holds: a
late trade extends a session or closes the gap between two, and none is ever
dropped, which a watermark would do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.functions.timefmt import seconds_between
from fundlens.operators.customers import owned_logins
from fundlens.sources import storage
from fundlens.streaming import tables as st

PAUSE_SECONDS = 30 * 60
SESSIONS = ("user_uid long, session_start timestamp_ntz, session_end timestamp_ntz, trades long, login_names array<string>")


def _joined(sessions: DataFrame, *keys: str) -> DataFrame:
    """Sessions of equal ``keys`` joined wherever no long pause lies between them."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    last_end = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = F.coalesce(seconds_between(last_end, F.col("session_start")) > PAUSE_SECONDS, F.lit(True))
    run = F.sum(F.col("_new").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return (sessions.withColumn("_new", starts_new).withColumn("_run", run).groupBy(*keys, "_run")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("trades").alias("trades"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("login_names")))).alias("login_names"))
            .drop("_run"))


def join_sessions(sessions: DataFrame) -> DataFrame:
    """All of a user's sessions joined; first within each day, so that one user's history is split over many tasks."""
    in_days = _joined(sessions.withColumn("_day", F.to_date("session_start")), "user_uid", "_day").drop("_day")
    return _joined(in_days, "user_uid").select("user_uid", "session_start", "session_end", "trades", "login_names")


def trading_sessions(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions of all real trades in ``orders``, taking each owner's real logins together."""
    trades = (orders.filter("order_close_date is not null").groupBy("login", "order_close_date")
              .agg(F.count(F.lit(1)).alias("trades")).join(owned_logins(logins), "login"))
    return join_sessions(trades.select("user_uid", F.col("order_close_date").alias("session_start"),
                                       F.col("order_close_date").alias("session_end"), "trades",
                                       F.array("login").alias("login_names")))


def track_trading_sessions(spark: SparkSession, source_path: str, logins: DataFrame, out_path: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, compact_every: int = 1):
    """Keep the sessions up to date as trades stream in; returns the streaming query.

    After every ``compact_every`` batches the table is stored anew without
    the sessions that were joined into others.
    """
    stream = st.read_stream(spark, source_path, schemas.ORDERS, max_files_per_trigger)
    return st.run_stream(stream, checkpoint, lambda batch, batch_id: storage.write_batch_compacting(
        trading_sessions(logins, batch), out_path, batch_id, join_sessions, compact_every))


def read_trading_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """Current sessions, each with its number of distinct logins."""
    sessions = storage.read_log(spark, out_path, join_sessions)
    if sessions is None:
        sessions = spark.createDataFrame([], SESSIONS)
    return sessions.select("user_uid", "session_start", "session_end", "trades",
                           F.size("login_names").cast("long").alias("logins"))


# --- What the table holds once every trade is processed, as DuckDB SQL ----------------------------

TRADING_SESSIONS_SQL = f"""WITH owned AS (
    SELECT DISTINCT user_uid, login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo'),
trades AS (
    SELECT w.user_uid, o.login, o.order_close_date AS closed,
           lag(o.order_close_date) OVER (PARTITION BY w.user_uid ORDER BY o.order_close_date) AS previous
    FROM tb_orders o JOIN owned w ON w.login = o.login WHERE o.order_close_date IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (WHERE previous IS NULL OR date_diff('second', previous, closed) > {PAUSE_SECONDS})
              OVER (PARTITION BY user_uid ORDER BY closed) AS session FROM trades)
SELECT user_uid, min(closed) AS session_start, max(closed) AS session_end, count(*) AS trades, count(DISTINCT login) AS logins
FROM numbered GROUP BY user_uid, session"""
