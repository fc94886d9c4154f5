"""Brokerage building blocks: real logins, users, deposits and trades per user.

Shared rules:

* A login is *real* when its ``account_type`` is non-null and not exactly
  ``'demo'``.  ``tb_logins`` is taken as distinct rows, and a login listed
  under two users belongs to both.  Logins match by exact text.
* Users are the distinct ``(uuid, country)`` rows of ``tb_users``; a uuid under
  two countries counts in each.  Its registration is the earliest non-null
  ``registration_date`` over all of its rows.
* A deposit is an operation whose type is exactly ``'deposit'``.

Scale: operations and trades are the fact tables (billions of rows, one login
may hold a large share).  Every per-user figure is first reduced per login
with a partial (map-side) aggregate, so the hot login collapses to one row per
task before the shuffle, and only then joined to the logins dimension.  The
logins join is left to the planner: it broadcasts the dimension when its
measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.timefmt import ts_literal

DEMO = "demo"
DEPOSIT = "deposit"
WITHDRAWAL = "withdrawal"


def is_real(account_type: Column | str = "account_type") -> Column:
    c = F.col(account_type) if isinstance(account_type, str) else account_type
    return c.isNotNull() & (c != DEMO)


def distinct_logins(logins: DataFrame) -> DataFrame:
    """``tb_logins`` as distinct rows."""
    return logins.select("user_uid", "login", "account_type").distinct()


def real_logins(logins: DataFrame) -> DataFrame:
    """``(user_uid, login)`` for every distinct real login row."""
    return distinct_logins(logins).filter(is_real()).select("user_uid", "login")


def real_login_names(logins: DataFrame) -> DataFrame:
    """Each login text that has at least one real row, once."""
    return logins.filter(is_real()).select("login").distinct()


def user_countries(users: DataFrame) -> DataFrame:
    """Distinct ``(uuid, country)``; null country is a group of its own."""
    return users.select("uuid", "country").distinct()


def registrations(users: DataFrame) -> DataFrame:
    """``(uuid, registration_date)``: earliest non-null registration per uuid (null if none)."""
    return users.groupBy("uuid").agg(F.min("registration_date").alias("registration_date"))


def real_owners(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Distinct uuids of ``tb_users`` that own at least one real login."""
    owners = real_logins(logins).select(F.col("user_uid").alias("uuid")).distinct()
    return users.select("uuid").distinct().join(owners, "uuid", "left_semi")


def deposits(operations: DataFrame) -> DataFrame:
    return operations.filter(F.col("operation_type") == DEPOSIT)


def after(ts_col: str, cutoff: dt.datetime | None) -> Column:
    """Non-null ``ts_col`` strictly after ``cutoff`` (or any non-null time)."""
    cond = F.col(ts_col).isNotNull()
    if cutoff is not None:
        cond = cond & (F.col(ts_col) > ts_literal(cutoff))
    return cond


def first_time_per_user(rows: DataFrame, ts_col: str, logins: DataFrame, out: str,
                        cutoff: dt.datetime | None = None) -> DataFrame:
    """``(user_uid, out)``: earliest ``ts_col`` of ``rows`` on the user's real logins.

    ``rows`` carries a ``login`` column.  The minimum is taken per login first
    (a partial aggregate), then per user over that user's real logins.
    """
    per_login = (rows.filter(after(ts_col, cutoff))
                 .groupBy("login").agg(F.min(ts_col).alias(out)))
    return (per_login.join(real_logins(logins), "login")
            .groupBy("user_uid").agg(F.min(out).alias(out)))


def first_deposits(operations: DataFrame, logins: DataFrame,
                   cutoff: dt.datetime | None = None, out: str = "first_deposit_at") -> DataFrame:
    return first_time_per_user(deposits(operations), "operation_date", logins, out, cutoff)


def first_trades(orders: DataFrame, logins: DataFrame,
                 cutoff: dt.datetime | None = None, out: str = "first_trade_at") -> DataFrame:
    return first_time_per_user(orders, "order_close_date", logins, out, cutoff)


def real_deposits_with_owner(operations: DataFrame, logins: DataFrame) -> DataFrame:
    """Deposit rows joined to every distinct real login row of their login.

    One row per (deposit row, owning login row): repeated operations repeat and
    a login under two users yields a row for each.  Columns: ``user_uid, login,
    operation_date, amount``.
    """
    return (deposits(operations)
            .select("login", "operation_date", "amount")
            .join(real_logins(logins), "login")
            .select("user_uid", "login", "operation_date", "amount"))


def deposit_totals_per_user(operations: DataFrame, logins: DataFrame) -> DataFrame:
    """``(user_uid, deposits, deposit_sum)`` over real-login deposits, all time.

    Null amounts are skipped, repeated rows counted, zero and negative amounts
    kept.  Sums and counts are reduced per login before the join.
    """
    per_login = (deposits(operations).filter(F.col("amount").isNotNull())
                 .groupBy("login")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    return (per_login.join(real_logins(logins), "login")
            .groupBy("user_uid")
            .agg(F.sum("n").alias("deposits"),
                 F.sum("s").cast("decimal(28,4)").alias("deposit_sum")))


# --- What the operators return, as DuckDB SQL -----------------------------------------------------
# Common table expressions shared by the SQL statements that state what the
# brokerage operators return; tables are views named after the stored tables.

REAL_LOGINS_CTE = """real_logins AS (
    SELECT user_uid, login FROM (SELECT DISTINCT user_uid, login, account_type FROM tb_logins) d
    WHERE account_type IS NOT NULL AND account_type <> 'demo')"""

REGISTRATIONS_CTE = """registrations AS (
    SELECT uuid, min(registration_date) AS registration_date FROM tb_users GROUP BY uuid)"""

USER_COUNTRIES_CTE = """user_countries AS (SELECT DISTINCT uuid, country FROM tb_users)"""

FIRST_DEPOSITS_CTE = """first_deposits AS (
    SELECT r.user_uid, min(o.operation_date) AS first_deposit_at
    FROM tb_operations o JOIN real_logins r ON o.login = r.login
    WHERE o.operation_type = 'deposit' AND o.operation_date IS NOT NULL
    GROUP BY r.user_uid)"""

FIRST_TRADES_CTE = """first_trades AS (
    SELECT r.user_uid, min(t.order_close_date) AS first_trade_at
    FROM tb_orders t JOIN real_logins r ON t.login = r.login
    WHERE t.order_close_date IS NOT NULL
    GROUP BY r.user_uid)"""


def duration_sql(x: str) -> str:
    """SQL text rendering seconds ``x`` as ``<d>d <hh>h <mm>m <ss>s``."""
    a = f"abs({x})"
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || "
            f"CAST({a} // 86400 AS VARCHAR) || 'd ' || lpad(CAST(({a} % 86400) // 3600 AS VARCHAR), 2, '0') || 'h ' || "
            f"lpad(CAST(({a} % 3600) // 60 AS VARCHAR), 2, '0') || 'm ' || lpad(CAST({a} % 60 AS VARCHAR), 2, '0') || 's' END")


def trunc_mean_sql(x: str) -> str:
    """SQL text of the mean of ``x`` truncated toward zero (null when no value)."""
    return f"CAST(CASE WHEN count({x}) > 0 THEN CAST(sum({x}) AS HUGEINT) // count({x}) END AS BIGINT)"
