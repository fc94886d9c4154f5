"""Segments, rankings and per-user / per-login summaries of the brokerage tables.

Shared rules are those of :mod:`fundlens.operators.accounts`.  Money sums are
exact decimals; means are compared as ``sum >= threshold * count`` so that no
rounding of the mean can let a user through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.timefmt import lookback_cutoff, month_start, seconds_between, ts_literal
from fundlens.operators import accounts as A

DEFAULT_THRESHOLD = 1000


def _qualifies(threshold) -> F.Column:
    return (F.col("deposits") > 0) & (
        F.col("deposit_sum") >= F.lit(threshold).cast("decimal(20,4)") * F.col("deposits"))


def deposit_threshold_by_country(users: DataFrame, logins: DataFrame, operations: DataFrame,
                                 threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Per country: users, and users whose mean real-account deposit reaches ``threshold``.

    The mean is exact and pooled over all of a user's real logins, all time.
    Per-user sums are computed before joining the user dimension, and the
    country totals keep users with no deposits at all.
    """
    qualifying = (A.deposit_totals_per_user(operations, logins)
                  .filter(_qualifies(threshold))
                  .select(F.col("user_uid").alias("uuid"), F.lit(1).alias("_q")))
    return (A.user_countries(users)
            .join(qualifying, "uuid", "left")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("number_of_customers"),
                 F.count("_q").alias("number_of_customers_with_1000")))


def users_avg_deposit_at_least(logins: DataFrame, operations: DataFrame,
                               threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Users whose mean real-account deposit reaches ``threshold``: count, sum and mean."""
    return users_avg_deposit_from_totals(A.deposit_totals_per_user(operations, logins), threshold)


def users_avg_deposit_from_totals(totals: DataFrame, threshold=DEFAULT_THRESHOLD) -> DataFrame:
    """Filter per-user ``(deposits, deposit_sum)`` totals by their exact mean."""
    # decimal(38,16) / decimal(20,0) keeps 16 decimals (22 integer digits), so
    # the half-up rounding to 8 decimals sees the exact quotient's digits.
    avg = F.round(F.col("deposit_sum").cast("decimal(38,16)") / F.col("deposits").cast("decimal(20,0)"), 8)
    return (totals.filter(_qualifies(threshold))
            .select("user_uid", F.col("deposits").cast("long").alias("deposits"),
                    F.col("deposit_sum").cast("decimal(28,4)").alias("deposit_sum"),
                    avg.cast("decimal(22,8)").alias("avg_deposit")))


def _numbered_in_time(df: DataFrame, key: str, name: str, number: Column, order: list, per_month: Column) -> DataFrame:
    """``df`` with ``number`` counting through each key's whole history.

    Every month is sorted on its own and continues after the ``per_month``
    numbers of the months before it, so a very active key is split over many
    tasks.
    """
    df = df.withColumn("_month", F.trunc(F.col("operation_date").cast("date"), "month"))
    earlier = Window.partitionBy("_key").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(F.col(key).alias("_key"), F.col("_month").alias("_from")).agg(per_month.alias("_numbers"))
              .select("_key", "_from", F.coalesce(F.sum("_numbers").over(earlier), F.lit(0)).alias("_before")))
    in_month = number.over(Window.partitionBy(key, "_month").orderBy(*order))
    return (df.withColumn(name, in_month)
            .join(starts, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_month") == F.col("_from")))
            .withColumn(name, (F.col(name) + F.col("_before")).cast("int"))
            .drop("_month", "_key", "_from", "_before"))


def deposit_time_rank(logins: DataFrame, operations: DataFrame, n: int | None = None) -> DataFrame:
    """Every real-account deposit ranked by time within its owner (dense rank).

    With ``n``, only ranks up to ``n`` are kept.  That filter is planned as a
    window group limit that runs before the shuffle, so each map task passes on
    only the rows of each user's first ``n`` distinct times: a user with a
    huge history sends a handful of rows, not all of them.
    """
    deposits = A.real_deposits_with_owner(operations, logins).filter(F.col("operation_date").isNotNull())
    if n is None:
        return _numbered_in_time(deposits, "user_uid", "rn", F.dense_rank(), ["operation_date"],
                                 F.count_distinct("operation_date"))
    w = Window.partitionBy("user_uid").orderBy("operation_date")
    return deposits.withColumn("rn", F.dense_rank().over(w).cast("int")).filter(F.col("rn") <= n)


def first_n_deposits(logins: DataFrame, operations: DataFrame, n: int = 3) -> DataFrame:
    """Each user's real deposits at their first ``n`` distinct times; ties share a rank."""
    return deposit_time_rank(logins, operations, n).select("user_uid", "login", "operation_date", "rn")


def user_first_deposit(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Each user's earliest real-login deposit, how many rows share that time, one login and amount.

    Only the deposits at each user's earliest time pass the ranking, which
    limits them before the shuffle.
    """
    # Of the deposits on one login, one with a known amount stands for them.
    pick = F.min(F.struct("login", F.col("amount").isNull().alias("unknown"), "amount"))
    first = (deposit_time_rank(logins, operations, 1).groupBy("user_uid")
             .agg(F.min("operation_date").alias("first_deposit_at"), F.count(F.lit(1)).alias("deposits_at_first"),
                  pick.alias("pick")))
    return first.select("user_uid", "first_deposit_at", "deposits_at_first", "pick.login", "pick.amount")


def user_first_trade(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Each user's earliest real-login trade and number of trades (repeats counted)."""
    per_login = (orders.filter(F.col("order_close_date").isNotNull())
                 .groupBy("login")
                 .agg(F.min("order_close_date").alias("t"), F.count(F.lit(1)).alias("n")))
    return (per_login.join(A.real_logins(logins), "login")
            .groupBy("user_uid")
            .agg(F.min("t").alias("first_trade_at"), F.sum("n").cast("long").alias("trades")))


def dormant_depositors(logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Users with a dated real-login deposit and no trade row on any of their real logins."""
    per_login = (A.deposits(operations).filter(F.col("operation_date").isNotNull())
                 .groupBy("login")
                 .agg(F.min("operation_date").alias("t"), F.count(F.lit(1)).alias("n"),
                      F.sum("amount").alias("s")))
    per_user = (per_login.join(A.real_logins(logins), "login")
                .groupBy("user_uid")
                .agg(F.min("t").alias("first_deposit_at"), F.sum("n").cast("long").alias("deposits"),
                     F.sum("s").cast("decimal(28,4)").alias("deposit_sum")))
    traders = (orders.select("login").distinct()
               .join(A.real_logins(logins), "login").select("user_uid").distinct())
    return per_user.join(traders, "user_uid", "left_anti")


def _sum_if(cond, value) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, value)), F.lit(0)).cast("decimal(28,4)")


def user_monthly_net_flow(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Per user and month: real-login deposits, withdrawals, net flow and operation count."""
    typ = F.col("operation_type")
    ops = (operations
           .filter(typ.isin(A.DEPOSIT, A.WITHDRAWAL) & F.col("operation_date").isNotNull()
                   & F.col("amount").isNotNull())
           .select("login", typ, month_start("operation_date").alias("month"), "amount"))
    per_login = (ops.groupBy("login", "month")
                 .agg(_sum_if(typ == A.DEPOSIT, F.col("amount")).alias("d"),
                      _sum_if(typ == A.WITHDRAWAL, F.col("amount")).alias("w"),
                      F.count(F.lit(1)).alias("n")))
    return (per_login.join(A.real_logins(logins), "login")
            .groupBy("user_uid", "month")
            .agg(F.sum("d").cast("decimal(28,4)").alias("deposits"),
                 F.sum("w").cast("decimal(28,4)").alias("withdrawals"),
                 F.sum("n").cast("long").alias("operations"))
            .select("user_uid", "month", "deposits", "withdrawals",
                    (F.col("deposits") - F.col("withdrawals")).cast("decimal(28,4)").alias("net"),
                    "operations"))


def country_daily_deposits(users: DataFrame, logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Per country and day: distinct depositing users, deposit rows and their total.

    Deposits are reduced per (login, day) first; the distinct-user count is a
    second aggregate over (country, day, user), so no set of users is held in
    one place.
    """
    per_login_day = (A.deposits(operations).filter(F.col("operation_date").isNotNull())
                     .groupBy("login", F.to_date("operation_date").alias("day"))
                     .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("s")))
    per_user_day = (per_login_day.join(A.real_logins(logins), "login")
                    .groupBy(F.col("user_uid").alias("uuid"), "day")
                    .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    return (per_user_day.join(A.user_countries(users), "uuid")
            .groupBy("country", "day")
            .agg(F.count(F.lit(1)).alias("depositors"),
                 F.sum("n").cast("long").alias("deposits"),
                 F.sum("s").cast("decimal(28,4)").alias("amount_total")))


def approx_distinct_depositors(users: DataFrame, logins: DataFrame, operations: DataFrame,
                               rsd: float = 0.01) -> DataFrame:
    """Per country and month, an estimate of distinct depositing users (HyperLogLog++).

    The sketch is merged map-side and has a fixed size per group, so the
    cost does not grow with the number of users.  At ``rsd=0.01`` the error is
    about 1% (and exact for small groups).
    """
    per_login_month = (A.deposits(operations).filter(F.col("operation_date").isNotNull())
                       .select("login", month_start("operation_date").alias("month")).distinct())
    owned = (per_login_month.join(A.real_logins(logins), "login")
             .select(F.col("user_uid").alias("uuid"), "month"))
    return (owned.join(A.user_countries(users), "uuid")
            .groupBy("country", "month")
            .agg(F.approx_count_distinct("uuid", rsd).cast("long").alias("depositors_estimate")))


def login_balance(operations: DataFrame) -> DataFrame:
    """Per login (known or not): deposits minus withdrawals, counts and last operation time."""
    typ = F.col("operation_type")
    return (operations
            .filter(typ.isin(A.DEPOSIT, A.WITHDRAWAL) & F.col("amount").isNotNull())
            .groupBy("login")
            .agg(_sum_if(typ == A.DEPOSIT, F.col("amount")).alias("deposited"),
                 _sum_if(typ == A.WITHDRAWAL, F.col("amount")).alias("withdrawn"),
                 F.count(F.lit(1)).alias("operations"),
                 F.max("operation_date").alias("last_operation_at"))
            .select("login", "deposited", "withdrawn",
                    (F.col("deposited") - F.col("withdrawn")).cast("decimal(28,4)").alias("balance"),
                    "operations", "last_operation_at"))


def operation_sequence(operations: DataFrame) -> DataFrame:
    """Number each login's dated operations in time order (ties: type, then amount, nulls first)."""
    order = [F.asc("operation_date"), F.asc_nulls_first("operation_type"), F.asc_nulls_first("amount")]
    return (_numbered_in_time(operations.filter(F.col("operation_date").isNotNull()), "login", "seq",
                              F.row_number(), order, F.count(F.lit(1)))
            .select("login", "seq", "operation_date", "operation_type", "amount"))


def top_trading_logins(orders: DataFrame, k: int = 100) -> DataFrame:
    """Logins with the most trade rows; rank = 1 + logins with more trades, ties kept.

    Counts are per login (partial aggregate); the ranking runs over the
    per-login counts as a global top-k with ties, which Spark plans as a
    per-partition limit before the single sort.
    """
    counts = orders.groupBy("login").agg(F.count(F.lit(1)).alias("trades"))
    w = Window.orderBy(F.desc("trades"))
    return (counts.withColumn("trade_rank", F.rank().over(w).cast("int"))
            .filter(F.col("trade_rank") <= k))


def activity_before_registration(users: DataFrame, logins: DataFrame, operations: DataFrame,
                                 orders: DataFrame) -> DataFrame:
    """Operations and trades dated strictly before their owner's registration."""
    owners = (A.distinct_logins(logins).select("user_uid", "login")
              .join(A.registrations(users).withColumnRenamed("uuid", "user_uid")
                    .filter(F.col("registration_date").isNotNull()), "user_uid"))
    events = (operations.select(F.lit("operation").alias("source"), "login",
                                F.col("operation_date").alias("event_at"))
              .unionByName(orders.select(F.lit("order").alias("source"), "login",
                                         F.col("order_close_date").alias("event_at"))))
    return (events.filter(F.col("event_at").isNotNull())
            .join(owners, "login")
            .filter(F.col("event_at") < F.col("registration_date"))
            .select("source", "user_uid", "login", "event_at", "registration_date",
                    seconds_between("event_at", "registration_date").alias("seconds_before")))


def operations_with_owner(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Each operation with its owning user and account type (one row per matching login row)."""
    return (operations.join(A.distinct_logins(logins), "login")
            .select("user_uid", "login", "account_type", "operation_type", "operation_date", "amount"))


def filter_real_deposits(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Deposits on logins having at least one real row (semi join: never multiplied)."""
    return (A.deposits(operations)
            .join(A.real_login_names(logins), "login", "left_semi")
            .select("operation_date", "login", "amount"))


def filter_lookback(operations: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Operations booked strictly after midnight ``days`` days before ``as_of``'s date.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    cutoff: dt.datetime = lookback_cutoff(as_of, days)
    return operations.filter(F.col("operation_date") > ts_literal(cutoff))


def users_with_real_account(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Users of ``tb_users`` owning a real login, with their number of distinct real logins."""
    real = (logins.filter(A.is_real()).select(F.col("user_uid").alias("uuid"), "login").distinct()
            .groupBy("uuid").agg(F.count(F.lit(1)).alias("real_logins")))
    return real.join(users.select("uuid").distinct(), "uuid", "left_semi")


# --- What the operators return, as DuckDB SQL, threshold 1000 -------------------------------------

_REAL = f"WITH {A.REAL_LOGINS_CTE}"
_DEPOSITS = f"""{_REAL},
deps AS (
    SELECT r.user_uid, o.login, o.operation_date, o.amount
    FROM tb_operations o JOIN real_logins r ON o.login = r.login
    WHERE o.operation_type = 'deposit')"""
_TOTALS = f"""{_DEPOSITS},
totals AS (SELECT user_uid, count(amount) AS n, sum(amount) AS s FROM deps GROUP BY user_uid)"""

THRESHOLD_BY_COUNTRY_SQL = f"""{_TOTALS},
{A.USER_COUNTRIES_CTE},
qualifying AS (SELECT user_uid FROM totals WHERE n > 0 AND s >= 1000 * n)
SELECT c.country, CAST(count(*) AS BIGINT) AS number_of_customers,
       CAST(count(q.user_uid) AS BIGINT) AS number_of_customers_with_1000
FROM user_countries c LEFT JOIN qualifying q ON q.user_uid = c.uuid GROUP BY c.country"""

# The mean is rounded half up to 8 decimals in exact integer arithmetic
# (units of 1e-8); qualifying sums are positive.
USERS_AVG_DEPOSIT_SQL = f"""{_TOTALS}
SELECT user_uid, CAST(n AS BIGINT) AS deposits, CAST(s AS DECIMAL(28,4)) AS deposit_sum,
       CAST(CAST((2 * CAST(s * 10000 AS HUGEINT) * 10000 + n) // (2 * n) AS DECIMAL(38,0))
            * CAST(0.00000001 AS DECIMAL(18,8)) AS DECIMAL(22,8)) AS avg_deposit
FROM totals WHERE n > 0 AND s >= 1000 * n"""

FIRST_THREE_DEPOSITS_SQL = f"""{_DEPOSITS},
ranked AS (
    SELECT user_uid, login, operation_date,
           dense_rank() OVER (PARTITION BY user_uid ORDER BY operation_date) AS rn
    FROM deps WHERE operation_date IS NOT NULL)
SELECT user_uid, login, operation_date, CAST(rn AS INTEGER) AS rn FROM ranked WHERE rn <= 3"""

DEPOSIT_TIME_RANK_SQL = f"""{_DEPOSITS}
SELECT user_uid, login, operation_date, amount,
       CAST(dense_rank() OVER (PARTITION BY user_uid ORDER BY operation_date) AS INTEGER) AS rn
FROM deps WHERE operation_date IS NOT NULL"""

# Among rows at the earliest time, the smallest login and its smallest amount.
USER_FIRST_DEPOSIT_SQL = f"""{_DEPOSITS},
firsts AS (SELECT user_uid, min(operation_date) AS t FROM deps WHERE operation_date IS NOT NULL GROUP BY user_uid),
at_first AS (SELECT d.* FROM deps d JOIN firsts f ON f.user_uid = d.user_uid AND d.operation_date = f.t),
picked AS (SELECT user_uid, min(login) AS login, count(*) AS n FROM at_first GROUP BY user_uid)
SELECT f.user_uid, f.t AS first_deposit_at, CAST(p.n AS BIGINT) AS deposits_at_first, p.login,
       (SELECT min(a.amount) FROM at_first a WHERE a.user_uid = f.user_uid AND a.login = p.login) AS amount
FROM firsts f JOIN picked p ON p.user_uid = f.user_uid"""

USER_FIRST_TRADE_SQL = f"""{_REAL}
SELECT r.user_uid, min(t.order_close_date) AS first_trade_at, CAST(count(*) AS BIGINT) AS trades
FROM tb_orders t JOIN real_logins r ON t.login = r.login
WHERE t.order_close_date IS NOT NULL GROUP BY r.user_uid"""

DORMANT_DEPOSITORS_SQL = f"""{_DEPOSITS},
traders AS (SELECT DISTINCT r.user_uid FROM tb_orders t JOIN real_logins r ON t.login = r.login)
SELECT user_uid, min(operation_date) AS first_deposit_at, CAST(count(*) AS BIGINT) AS deposits,
       CAST(sum(amount) AS DECIMAL(28,4)) AS deposit_sum
FROM deps WHERE operation_date IS NOT NULL AND user_uid NOT IN (SELECT user_uid FROM traders)
GROUP BY user_uid"""

MONTHLY_NET_FLOW_SQL = f"""{_REAL},
ops AS (
    SELECT r.user_uid, CAST(date_trunc('month', o.operation_date) AS DATE) AS month, o.operation_type, o.amount
    FROM tb_operations o JOIN real_logins r ON o.login = r.login
    WHERE o.operation_type IN ('deposit', 'withdrawal') AND o.operation_date IS NOT NULL AND o.amount IS NOT NULL),
sums AS (
    SELECT user_uid, month,
           CAST(coalesce(sum(amount) FILTER (WHERE operation_type = 'deposit'), 0) AS DECIMAL(28,4)) AS deposits,
           CAST(coalesce(sum(amount) FILTER (WHERE operation_type = 'withdrawal'), 0) AS DECIMAL(28,4)) AS withdrawals,
           CAST(count(*) AS BIGINT) AS operations
    FROM ops GROUP BY user_uid, month)
SELECT user_uid, month, deposits, withdrawals, CAST(deposits - withdrawals AS DECIMAL(28,4)) AS net, operations
FROM sums"""

COUNTRY_DAILY_DEPOSITS_SQL = f"""{_DEPOSITS},
{A.USER_COUNTRIES_CTE}
SELECT c.country, CAST(d.operation_date AS DATE) AS day, CAST(count(DISTINCT d.user_uid) AS BIGINT) AS depositors,
       CAST(count(*) AS BIGINT) AS deposits, CAST(sum(d.amount) AS DECIMAL(28,4)) AS amount_total
FROM deps d JOIN user_countries c ON c.uuid = d.user_uid
WHERE d.operation_date IS NOT NULL GROUP BY c.country, CAST(d.operation_date AS DATE)"""

LOGIN_BALANCE_SQL = """WITH sums AS (
    SELECT login,
           CAST(coalesce(sum(amount) FILTER (WHERE operation_type = 'deposit'), 0) AS DECIMAL(28,4)) AS deposited,
           CAST(coalesce(sum(amount) FILTER (WHERE operation_type = 'withdrawal'), 0) AS DECIMAL(28,4)) AS withdrawn,
           CAST(count(*) AS BIGINT) AS operations, max(operation_date) AS last_operation_at
    FROM tb_operations
    WHERE operation_type IN ('deposit', 'withdrawal') AND amount IS NOT NULL GROUP BY login)
SELECT login, deposited, withdrawn, CAST(deposited - withdrawn AS DECIMAL(28,4)) AS balance, operations,
       last_operation_at FROM sums"""

OPERATION_SEQUENCE_SQL = """SELECT login,
       CAST(row_number() OVER (PARTITION BY login ORDER BY operation_date, operation_type NULLS FIRST,
                                                       amount NULLS FIRST) AS INTEGER) AS seq,
       operation_date, operation_type, amount
FROM tb_operations WHERE operation_date IS NOT NULL"""

TOP_TRADING_LOGINS_SQL = """WITH counts AS (SELECT login, count(*) AS trades FROM tb_orders GROUP BY login),
ranked AS (SELECT login, trades, rank() OVER (ORDER BY trades DESC) AS trade_rank FROM counts)
SELECT login, CAST(trades AS BIGINT) AS trades, CAST(trade_rank AS INTEGER) AS trade_rank
FROM ranked WHERE trade_rank <= 100"""

ACTIVITY_BEFORE_REGISTRATION_SQL = """WITH reg AS (
    SELECT uuid, min(registration_date) AS r FROM tb_users GROUP BY uuid HAVING min(registration_date) IS NOT NULL),
owners AS (SELECT user_uid, login FROM (SELECT DISTINCT user_uid, login, account_type FROM tb_logins) d),
events AS (
    SELECT 'operation' AS source, login, operation_date AS event_at FROM tb_operations WHERE operation_date IS NOT NULL
    UNION ALL
    SELECT 'order', login, order_close_date FROM tb_orders WHERE order_close_date IS NOT NULL)
SELECT e.source, o.user_uid, e.login, e.event_at, g.r AS registration_date,
       CAST(date_diff('second', e.event_at, g.r) AS BIGINT) AS seconds_before
FROM events e JOIN owners o ON o.login = e.login JOIN reg g ON g.uuid = o.user_uid
WHERE e.event_at < g.r"""

OPERATIONS_WITH_OWNER_SQL = """SELECT l.user_uid, o.login, l.account_type, o.operation_type, o.operation_date, o.amount
FROM tb_operations o JOIN (SELECT DISTINCT user_uid, login, account_type FROM tb_logins) l ON l.login = o.login"""

REAL_DEPOSITS_SQL = """SELECT operation_date, login, amount FROM tb_operations
WHERE operation_type = 'deposit'
  AND login IN (SELECT login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo')"""

LOOKBACK_OPERATIONS_SQL = """SELECT operation_type, operation_date, login, amount FROM tb_operations
WHERE operation_date > TIMESTAMP '2024-04-02 00:00:00'"""

USERS_WITH_REAL_ACCOUNT_SQL = """SELECT user_uid AS uuid, CAST(count(DISTINCT login) AS BIGINT) AS real_logins
FROM tb_logins
WHERE account_type IS NOT NULL AND account_type <> 'demo' AND user_uid IN (SELECT uuid FROM tb_users)
GROUP BY user_uid"""
