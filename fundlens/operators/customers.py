"""Customer tables and reports: one clean record per user, profiles, retention and time to the first trade.

Shared rules are those of :mod:`fundlens.operators.accounts`.  Operations and
trades are reduced per login before they meet the logins, so a very active
login sends one row per task into the shuffle.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fundlens.functions.timefmt import month_start, seconds_between, ts_literal
from fundlens.operators import accounts as A

DAY_SECONDS = 86400


@F.pandas_udf(StringType())
def clean_name(names: pd.Series) -> pd.Series:
    """Names in Unicode normal form C and lower case, with single spaces inside and none outside; null if blank."""
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()) or None,
                     na_action="ignore")


def user_master(users: DataFrame) -> DataFrame:
    """One row per uuid: earliest registration, the country on most of its rows, and its number of countries.

    Spellings are cleaned once each, not once per user: Spark has no function
    for normal forms, so only the distinct spellings pass through Python.
    """
    spellings = users.select("country").distinct().withColumn("_clean", clean_name("country"))
    return (users.join(spellings, "country", "left").groupBy("uuid")
            .agg(F.min("registration_date").alias("registration_date"),
                 F.mode("_clean", deterministic=True).alias("country"),
                 F.size(F.collect_set("_clean")).cast("long").alias("countries")))


def owned_logins(logins: DataFrame) -> DataFrame:
    """``(user_uid, login)``, each real login once per owner however often it is listed."""
    return logins.filter(A.is_real()).select("user_uid", "login").distinct()


def user_profile(users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """One wide row per user of ``user_master`` with real logins, deposits, withdrawals and trades."""
    kind, amount, date = F.col("operation_type"), F.col("amount"), F.col("operation_date")
    money = (operations.filter(kind.isin(A.DEPOSIT, A.WITHDRAWAL)).groupBy("login")
             .agg(F.count_if(kind == A.DEPOSIT).alias("deposits"), F.sum(F.when(kind == A.DEPOSIT, amount)).alias("deposit_sum"),
                  F.count_if(kind == A.WITHDRAWAL).alias("withdrawals"),
                  F.sum(F.when(kind == A.WITHDRAWAL, amount)).alias("withdrawal_sum"),
                  F.min(F.when(kind == A.DEPOSIT, date)).alias("first_deposit_at")))
    trades = orders.groupBy("login").agg(F.count(F.lit(1)).alias("trades"), F.min("order_close_date").alias("first_trade_at"),
                                         F.max("order_close_date").alias("last_trade_at"))

    def total(name: str, kind: str = "long"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    activity = (owned_logins(logins).join(money, "login", "left").join(trades, "login", "left").groupBy("user_uid")
                .agg(F.count(F.lit(1)).alias("real_logins"), total("deposits"), total("deposit_sum", "decimal(28,4)"),
                     total("withdrawals"), total("withdrawal_sum", "decimal(28,4)"),
                     F.min("first_deposit_at").alias("first_deposit_at"), total("trades"),
                     F.min("first_trade_at").alias("first_trade_at"), F.max("last_trade_at").alias("last_trade_at")))
    counted = ["real_logins", "deposits", "deposit_sum", "withdrawals", "withdrawal_sum", "trades"]
    master = user_master(users).drop("countries").withColumnRenamed("uuid", "user_uid")
    return (master.join(activity, "user_uid", "left").fillna(0, counted).withColumnRenamed("user_uid", "uuid"))


def trading_retention(logins: DataFrame, orders: DataFrame) -> DataFrame:
    """Per month of first real trade and months since then: users who trade, and users of the cohort.

    Trades become distinct months per login first, so at most a row per owner
    and month is left to count.
    """
    months = (orders.filter("order_close_date is not null").select("login", month_start("order_close_date").alias("month"))
              .distinct().join(owned_logins(logins), "login").select("user_uid", "month").distinct())
    cohorts = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_uid")))
    since = F.months_between("month", "cohort").cast("int").alias("months_since")
    # Everybody of a cohort trades in its first month.
    everybody = F.max("active_users").over(Window.partitionBy("cohort"))
    return (cohorts.groupBy("cohort", since).agg(F.count(F.lit(1)).alias("active_users"))
            .select("cohort", "months_since", everybody.alias("cohort_users"), "active_users"))


def first_trade_curve(users: DataFrame, logins: DataFrame, orders: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Kaplan-Meier estimate, per country, of the share of users who have traded within so many days of registering.

    Users without a trade count as at risk only for the days they have been
    registered, so recent registrations do not pull the share down.  Users are
    counted per country and day before anything is put in order.
    """
    now = ts_literal(dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of)
    first = A.first_trades(orders, logins).filter(F.col("first_trade_at") < now).withColumnRenamed("user_uid", "uuid")
    seconds = seconds_between(F.col("registration_date"), F.coalesce("first_trade_at", now))
    days = (user_master(users).filter(F.col("registration_date") < now).join(first, "uuid", "left")
            .groupBy("country", F.greatest(F.floor(seconds / DAY_SECONDS), F.lit(0)).cast("int").alias("day"))
            .agg(F.count("first_trade_at").alias("first_trades"), F.count(F.lit(1)).alias("users")))
    by_day = Window.partitionBy("country")
    at_risk = F.sum("users").over(by_day.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, 0))
    up_to_day = by_day.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    still_waiting = F.product(1 - F.col("first_trades") / F.col("at_risk")).over(up_to_day)
    return (days.withColumn("at_risk", at_risk).withColumn("traded_share", 1 - still_waiting).filter("first_trades > 0")
            .select("country", "day", "at_risk", "first_trades", "traded_share"))


def deposit_before_trade(logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Each real trade with the latest deposit on its login at or before it.

    Deposits and trades of a login are merged in time order day by day, so a
    login that trades all the time is split over many tasks.  A trade before
    the day's first deposit takes the last one of the days before, of which
    there is one row per login and day.  Only those rows meet the real logins:
    joined to them directly, all trades of a login would go to one task.
    """
    deposits = A.deposits(operations).selectExpr("login", "operation_date as at", "amount", "false as is_trade")
    trades = orders.selectExpr("login", "order_close_date as at", "null as amount", "true as is_trade")
    # Dealt out once, for all windows within a day.
    merged = (deposits.unionByName(trades).withColumn("day", F.to_date("at")).filter("day is not null")
              .repartition("login", "day"))
    amount = F.sum("amount").over(Window.partitionBy("login", "day", "at")).cast("decimal(28,4)")
    deposit = F.struct(F.col("at").alias("deposit_at"), amount.alias("deposit_amount"))
    merged = merged.withColumn("deposit", F.when(~F.col("is_trade"), deposit))
    days_before = Window.partitionBy("login").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (merged.groupBy("login", "day").agg(F.max("deposit").alias("last"))
               .join(A.real_login_names(logins), "login")
               .select("login", "day", F.last("last", ignorenulls=True).over(days_before).alias("carried")))
    # By time, not by row: a deposit comes before the trades of the same second.
    so_far = Window.partitionBy("login", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (merged.withColumn("deposit", F.last("deposit", ignorenulls=True).over(so_far)).filter("is_trade")
             .join(carried, ["login", "day"]).withColumn("deposit", F.coalesce("deposit", "carried")))
    return found.select("login", F.col("at").alias("order_close_date"), "deposit.deposit_at", "deposit.deposit_amount",
                        seconds_between(F.col("deposit.deposit_at"), F.col("at")).alias("seconds_since"))


# --- What the operators return, as DuckDB SQL, as of 2024-07-01 -----------------------------------

USER_MASTER_CTES = r"""spelled AS (
    SELECT uuid, registration_date,
           nullif(trim(regexp_replace(lower(nfc_normalize(country)), '[\s\pZ\x{85}\x{0B}\x{1C}-\x{1F}]+', ' ', 'g')), '') AS clean
    FROM tb_users),
votes AS (SELECT uuid, clean, count(*) AS n FROM spelled WHERE clean IS NOT NULL GROUP BY uuid, clean),
winners AS (SELECT uuid, clean FROM votes QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY n DESC, clean) = 1),
user_master AS (
    SELECT s.uuid, min(s.registration_date) AS registration_date, min(w.clean) AS country,
           CAST(count(DISTINCT s.clean) AS BIGINT) AS countries
    FROM spelled s LEFT JOIN winners w ON w.uuid = s.uuid GROUP BY s.uuid)"""

USER_MASTER_SQL = f"WITH {USER_MASTER_CTES} SELECT * FROM user_master"

_OWNED_CTE = """owned AS (
    SELECT DISTINCT user_uid, login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo')"""

USER_PROFILE_SQL = f"""WITH {USER_MASTER_CTES}, {_OWNED_CTE},
money AS (
    SELECT w.user_uid, count(*) FILTER (WHERE operation_type = 'deposit') AS deposits,
           sum(amount) FILTER (WHERE operation_type = 'deposit') AS deposit_sum,
           count(*) FILTER (WHERE operation_type = 'withdrawal') AS withdrawals,
           sum(amount) FILTER (WHERE operation_type = 'withdrawal') AS withdrawal_sum,
           min(operation_date) FILTER (WHERE operation_type = 'deposit') AS first_deposit_at
    FROM tb_operations o JOIN owned w ON w.login = o.login GROUP BY w.user_uid),
trades AS (
    SELECT w.user_uid, count(*) AS trades, min(order_close_date) AS first_trade_at, max(order_close_date) AS last_trade_at
    FROM tb_orders o JOIN owned w ON w.login = o.login GROUP BY w.user_uid),
accounts AS (SELECT user_uid, count(*) AS real_logins FROM owned GROUP BY user_uid)
SELECT u.uuid, u.registration_date, u.country, coalesce(a.real_logins, 0) AS real_logins,
       coalesce(m.deposits, 0) AS deposits, coalesce(m.deposit_sum, 0) AS deposit_sum,
       coalesce(m.withdrawals, 0) AS withdrawals, coalesce(m.withdrawal_sum, 0) AS withdrawal_sum, m.first_deposit_at,
       coalesce(t.trades, 0) AS trades, t.first_trade_at, t.last_trade_at
FROM user_master u LEFT JOIN accounts a ON a.user_uid = u.uuid LEFT JOIN money m ON m.user_uid = u.uuid
LEFT JOIN trades t ON t.user_uid = u.uuid"""

TRADING_RETENTION_SQL = f"""WITH {_OWNED_CTE},
months AS (
    SELECT DISTINCT w.user_uid, date_trunc('month', o.order_close_date) AS month
    FROM tb_orders o JOIN owned w ON w.login = o.login WHERE o.order_close_date IS NOT NULL),
firsts AS (SELECT user_uid, min(month) AS cohort FROM months GROUP BY user_uid),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM firsts GROUP BY cohort)
SELECT CAST(f.cohort AS DATE) AS cohort, CAST(date_diff('month', f.cohort, m.month) AS INTEGER) AS months_since,
       any_value(s.cohort_users) AS cohort_users, count(*) AS active_users
FROM months m JOIN firsts f ON f.user_uid = m.user_uid JOIN sizes s ON s.cohort = f.cohort GROUP BY ALL"""

FIRST_TRADE_CURVE_SQL = f"""WITH {USER_MASTER_CTES}, {A.REAL_LOGINS_CTE}, {A.FIRST_TRADES_CTE},
waits AS (
    SELECT u.country, t.first_trade_at IS NOT NULL AS traded,
           CAST(greatest(date_diff('second', u.registration_date, coalesce(t.first_trade_at, TIMESTAMP '2024-07-01')), 0)
                // 86400 AS INTEGER) AS day
    FROM user_master u LEFT JOIN first_trades t ON t.user_uid = u.uuid AND t.first_trade_at < TIMESTAMP '2024-07-01'
    WHERE u.registration_date < TIMESTAMP '2024-07-01'),
steps AS (
    SELECT w.country, w.day, (SELECT count(*) FROM waits x WHERE x.country IS NOT DISTINCT FROM w.country AND x.day >= w.day)
               AS at_risk, count(*) AS first_trades
    FROM waits w WHERE w.traded GROUP BY w.country, w.day)
SELECT s.country, s.day, s.at_risk, s.first_trades,
       1 - (SELECT product(1 - x.first_trades / x.at_risk) FROM steps x
            WHERE x.country IS NOT DISTINCT FROM s.country AND x.day <= s.day) AS traded_share
FROM steps s"""

DEPOSIT_BEFORE_TRADE_SQL = """WITH names AS (
    SELECT DISTINCT login FROM tb_logins WHERE account_type IS NOT NULL AND account_type <> 'demo'),
deposits AS (
    SELECT login, operation_date, sum(amount) AS amount FROM tb_operations
    WHERE operation_type = 'deposit' AND operation_date IS NOT NULL GROUP BY login, operation_date),
trades AS (SELECT o.* FROM tb_orders o JOIN names n ON n.login = o.login WHERE o.order_close_date IS NOT NULL)
SELECT t.login, t.order_close_date, d.operation_date AS deposit_at, d.amount AS deposit_amount,
       date_diff('second', d.operation_date, t.order_close_date) AS seconds_since
FROM trades t ASOF LEFT JOIN deposits d ON d.login = t.login AND d.operation_date <= t.order_close_date"""
