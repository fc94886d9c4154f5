"""Funnel timing: registration, first real deposit, first real trade.

Two formulations of "how long from first deposit to trading" are kept, since
they disagree once stages come out of order:

* :func:`funnel_first_touch` takes the first deposit and first trade over all
  time for users registered after the cutoff; the gap may be negative.
* :func:`funnel_event_log` takes each stage's first event after the cutoff,
  orders the three events in time (ties by stage) and measures from the
  deposit to whatever comes next; the gap is null when the deposit is last.

The cutoff is midnight of ``as_of``'s date minus ``lookback_days``, compared
strictly.  Means are truncated toward zero and rendered as
``<d>d <hh>h <mm>m <ss>s``.

Every operator reduces to one row per user (partial aggregates per login,
then per user) before anything is ordered or windowed, so no user's history
is ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions.timefmt import (format_duration, lookback_cutoff, month_start,
                                        seconds_between, trunc_mean, ts_literal)
from fundlens.operators import accounts as A

DEFAULT_LOOKBACK_DAYS = 90


def _country_means(per_user: DataFrame, users: DataFrame, gap: str) -> DataFrame:
    """Per country: truncated mean of ``gap`` (non-null only) and number of users."""
    return (per_user.join(A.user_countries(users), "uuid")
            .groupBy("country")
            .agg(F.sum(gap).alias("_sum"), F.count(gap).alias("_n"),
                 F.count(F.lit(1)).alias("number_of_customers"))
            .select("country",
                    trunc_mean(F.col("_sum"), F.col("_n")).alias("avg_diff_sec"),
                    "number_of_customers"))


def _report(by_country: DataFrame) -> DataFrame:
    return (by_country
            .select("country",
                    format_duration("avg_diff_sec").alias("avg_diff"),
                    F.col("avg_diff_sec").cast("long").alias("avg_diff_sec"),
                    F.col("number_of_customers").cast("long").alias("number_of_customers"))
            .orderBy(F.desc("number_of_customers"), F.asc_nulls_first("country")))


def funnel_first_touch(users: DataFrame, logins: DataFrame, operations: DataFrame,
                       orders: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS
                       ) -> DataFrame:
    """Per country, mean seconds from first real deposit to first real trade.

    Users registered after the cutoff who have both; deposits and trades over
    all time.  Columns: ``country, avg_diff, avg_diff_sec, number_of_customers``,
    most users first.
    """
    cutoff = lookback_cutoff(as_of, lookback_days)
    reg = A.registrations(users).filter(F.col("registration_date") > ts_literal(cutoff))
    per_user = (reg
                .join(A.first_deposits(operations, logins).withColumnRenamed("user_uid", "uuid"), "uuid")
                .join(A.first_trades(orders, logins).withColumnRenamed("user_uid", "uuid"), "uuid")
                .select("uuid", seconds_between("first_deposit_at", "first_trade_at").alias("gap")))
    return _report(_country_means(per_user, users, "gap"))


def stage_times(users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame,
                cutoff: dt.datetime) -> DataFrame:
    """One wide row per uuid of ``tb_users`` owning a real login.

    ``reg_at``, ``deposit_at`` and ``trade_at`` are the stage times after the
    cutoff (null when the stage was not reached), ``stages_reached`` counts them.
    """
    cut = ts_literal(cutoff)
    reg = A.registrations(users)
    reg = reg.select("uuid", F.when(F.col("registration_date") > cut, F.col("registration_date"))
                     .alias("reg_at"))
    dep = A.first_deposits(operations, logins, cutoff, "deposit_at").withColumnRenamed("user_uid", "uuid")
    trd = A.first_trades(orders, logins, cutoff, "trade_at").withColumnRenamed("user_uid", "uuid")
    wide = (A.real_owners(users, logins)
            .join(reg, "uuid", "left")
            .join(dep, "uuid", "left")
            .join(trd, "uuid", "left"))
    reached = sum(F.col(c).isNotNull().cast("int") for c in ("reg_at", "deposit_at", "trade_at"))
    return wide.withColumn("stages_reached", reached.cast("int"))


def _next_after_deposit(reg: str, dep: str, trd: str):
    """Time of the event right after the deposit, events ordered by (time, stage).

    Registration (stage 1) follows the deposit only if strictly later; the
    trade (stage 3) follows it when at the same time or later.  Null when the
    deposit is last.
    """
    r, d, t = F.col(reg), F.col(dep), F.col(trd)
    reg_next = r > d
    trd_next = t >= d
    return (F.when(reg_next & trd_next, F.when(r <= t, r).otherwise(t))
            .when(reg_next, r)
            .when(trd_next, t))


def funnel_event_log(users: DataFrame, logins: DataFrame, operations: DataFrame,
                     orders: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS
                     ) -> DataFrame:
    """Per country, mean seconds from the first deposit to the next funnel event.

    Only users whose three stages all fall after the cutoff count.  The gap is
    null when the deposit is the user's last event: left out of the mean, but
    the user is still counted.
    """
    cutoff = lookback_cutoff(as_of, lookback_days)
    wide = stage_times(users, logins, operations, orders, cutoff).filter(F.col("stages_reached") == 3)
    per_user = wide.select(
        "uuid",
        seconds_between(F.col("deposit_at"), _next_after_deposit("reg_at", "deposit_at", "trade_at"))
        .alias("gap"))
    return _report(_country_means(per_user, users, "gap"))


def funnel_stage_log(users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame,
                     as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Long event log: one row per (uuid, stage) reached after the cutoff."""
    cutoff = lookback_cutoff(as_of, lookback_days)
    return _stage_rows(stage_times(users, logins, operations, orders, cutoff))


def _stage_rows(wide: DataFrame) -> DataFrame:
    long = wide.select(
        "uuid", "stages_reached",
        F.explode(F.array(
            F.struct(F.lit(1).alias("stage"), F.col("reg_at").alias("stage_time")),
            F.struct(F.lit(2).alias("stage"), F.col("deposit_at").alias("stage_time")),
            F.struct(F.lit(3).alias("stage"), F.col("trade_at").alias("stage_time")),
        )).alias("e"))
    return (long.filter(F.col("e.stage_time").isNotNull())
            .select("uuid", F.col("e.stage").cast("int").alias("stage"),
                    F.col("e.stage_time").alias("stage_time"),
                    F.col("stages_reached").cast("int").alias("stages_reached")))


def next_event_gap(users: DataFrame, logins: DataFrame, operations: DataFrame, orders: DataFrame,
                   as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """For each funnel event, the following event of the same user and the seconds until it.

    Events come from the wide per-user rows, already partitioned by user, so
    the window below adds no shuffle and holds at most three rows per user.
    """
    from pyspark.sql import Window
    log = funnel_stage_log(users, logins, operations, orders, as_of, lookback_days)
    w = Window.partitionBy("uuid").orderBy("stage_time", "stage")
    return (log
            .withColumn("next_stage", F.lead("stage").over(w))
            .withColumn("next_time", F.lead("stage_time").over(w))
            .select("uuid", "stage", "stage_time",
                    F.col("next_stage").cast("int").alias("next_stage"), "next_time",
                    seconds_between("stage_time", "next_time").alias("gap_sec")))


def funnel_stage_distribution(users: DataFrame, logins: DataFrame, operations: DataFrame,
                              orders: DataFrame, as_of,
                              lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per country, users that reached exactly one, two or three stages after the cutoff."""
    cutoff = lookback_cutoff(as_of, lookback_days)
    wide = stage_times(users, logins, operations, orders, cutoff).filter(F.col("stages_reached") > 0)
    return (wide.select("uuid", "stages_reached")
            .join(A.user_countries(users), "uuid")
            .groupBy("country", "stages_reached")
            .agg(F.count(F.lit(1)).alias("users")))


def funnel_both_legs(users: DataFrame, logins: DataFrame, operations: DataFrame,
                     orders: DataFrame, as_of, lookback_days: int = DEFAULT_LOOKBACK_DAYS
                     ) -> DataFrame:
    """Per country, registration-to-deposit and deposit-to-trade legs with drop-out counts.

    Users registered after the cutoff owning a real login; first deposit and
    first trade over all time.  A user who never deposits still counts as
    registered, one who never trades as deposited.
    """
    cutoff = lookback_cutoff(as_of, lookback_days)
    reg = (A.registrations(users)
           .filter(F.col("registration_date") > ts_literal(cutoff))
           .join(A.real_owners(users, logins), "uuid", "left_semi"))
    per_user = (reg
                .join(A.first_deposits(operations, logins).withColumnRenamed("user_uid", "uuid"), "uuid", "left")
                .join(A.first_trades(orders, logins).withColumnRenamed("user_uid", "uuid"), "uuid", "left")
                .select("uuid",
                        seconds_between("registration_date", "first_deposit_at").alias("leg1"),
                        F.when(F.col("first_deposit_at").isNotNull(),
                               seconds_between("first_deposit_at", "first_trade_at")).alias("leg2")))
    return (per_user.join(A.user_countries(users), "uuid")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("registered"),
                 F.count("leg1").alias("deposited"),
                 F.count("leg2").alias("traded"),
                 F.sum("leg1").alias("_s1"), F.sum("leg2").alias("_s2"))
            .select("country", "registered", "deposited", "traded",
                    trunc_mean(F.col("_s1"), F.col("deposited")).alias("reg_to_deposit_sec"),
                    trunc_mean(F.col("_s2"), F.col("traded")).alias("deposit_to_trade_sec")))


def deposit_trade_gaps(logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """``(user_uid, first_deposit_at, first_trade_at, gap_sec)`` for users with both, all time."""
    return (A.first_deposits(operations, logins)
            .join(A.first_trades(orders, logins), "user_uid")
            .withColumn("gap_sec", seconds_between("first_deposit_at", "first_trade_at")))


def first_deposit_to_trade_gap(logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Per user, signed seconds from first real deposit to first real trade, and as text."""
    return (deposit_trade_gaps(logins, operations, orders)
            .select("user_uid", "first_deposit_at", "first_trade_at", "gap_sec",
                    format_duration("gap_sec").alias("gap_text")))


def trade_before_deposit_users(logins: DataFrame, operations: DataFrame, orders: DataFrame) -> DataFrame:
    """Users whose first real trade came strictly before their first real deposit."""
    return (deposit_trade_gaps(logins, operations, orders)
            .filter(F.col("first_trade_at") < F.col("first_deposit_at"))
            .select("user_uid", "first_trade_at", "first_deposit_at",
                    seconds_between("first_trade_at", "first_deposit_at").alias("lead_sec")))


def funnel_gap_percentiles(users: DataFrame, logins: DataFrame, operations: DataFrame,
                           orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per country, approximate median and 90th percentile of the deposit-to-trade gap.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group size) and merges sketches map-side, so a
    country with most users never gathers its gaps in one place.
    """
    gaps = deposit_trade_gaps(logins, operations, orders).select(
        F.col("user_uid").alias("uuid"), "gap_sec")
    return (gaps.join(A.user_countries(users), "uuid")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.percentile_approx("gap_sec", [0.5, 0.9], accuracy).alias("_p"))
            .select("country", "users",
                    F.col("_p")[0].cast("long").alias("p50_sec"),
                    F.col("_p")[1].cast("long").alias("p90_sec")))


def registration_cohort_conversion(users: DataFrame, logins: DataFrame, operations: DataFrame,
                                   orders: DataFrame, window_days: int = 7) -> DataFrame:
    """Per registration month: users, and those who deposited / traded within ``window_days``.

    Activity counts when ``registration <= t <= registration + window_days``
    on a real login.  The range test runs on the (login, time) rows joined to
    the logins dimension carrying each owner's registration, so no per-user
    list of events is built.
    """
    reg = A.registrations(users).filter(F.col("registration_date").isNotNull())
    login_reg = (A.real_logins(logins)
                 .join(reg.withColumnRenamed("uuid", "user_uid"), "user_uid"))

    def converted(rows: DataFrame, ts_col: str, name: str) -> DataFrame:
        limit = F.col("registration_date") + F.make_dt_interval(F.lit(window_days))
        hits = (rows.filter(F.col(ts_col).isNotNull()).select("login", ts_col)
                .join(login_reg, "login")
                .filter((F.col(ts_col) >= F.col("registration_date")) & (F.col(ts_col) <= limit))
                .select(F.col("user_uid").alias("uuid")).distinct())
        return hits.withColumn(name, F.lit(1))

    dep = converted(A.deposits(operations), "operation_date", "_dep")
    trd = converted(orders, "order_close_date", "_trd")
    return (reg.join(dep, "uuid", "left").join(trd, "uuid", "left")
            .groupBy(month_start("registration_date").alias("cohort"))
            .agg(F.count(F.lit(1)).alias("registered"),
                 F.count("_dep").alias("deposited_7d"),
                 F.count("_trd").alias("traded_7d")))


# --- What the operators return, as DuckDB SQL, at as_of 2024-07-01 with a 90-day lookback ---------

_CUTOFF_SQL = "TIMESTAMP '2024-04-02 00:00:00'"
_WITH = f"WITH {A.REAL_LOGINS_CTE},\n{A.REGISTRATIONS_CTE},\n{A.USER_COUNTRIES_CTE}"

FIRST_TOUCH_FUNNEL_SQL = f"""{_WITH},
{A.FIRST_DEPOSITS_CTE},
{A.FIRST_TRADES_CTE},
per_user AS (
    SELECT r.uuid, date_diff('second', d.first_deposit_at, t.first_trade_at) AS gap
    FROM registrations r JOIN first_deposits d ON d.user_uid = r.uuid JOIN first_trades t ON t.user_uid = r.uuid
    WHERE r.registration_date > {_CUTOFF_SQL}),
by_country AS (
    SELECT c.country, {A.trunc_mean_sql('gap')} AS avg_diff_sec, count(*) AS n
    FROM per_user p JOIN user_countries c ON c.uuid = p.uuid GROUP BY c.country)
SELECT country, {A.duration_sql('avg_diff_sec')} AS avg_diff, avg_diff_sec,
       CAST(n AS BIGINT) AS number_of_customers
FROM by_country ORDER BY n DESC, country NULLS FIRST"""

# Stage events after the cutoff for tb_users uuids owning a real login.
_STAGE_EVENTS = f"""{_WITH},
owners AS (SELECT DISTINCT uuid FROM tb_users WHERE uuid IN (SELECT user_uid FROM real_logins)),
dep AS (
    SELECT r.user_uid, min(o.operation_date) AS t FROM tb_operations o JOIN real_logins r ON o.login = r.login
    WHERE o.operation_type = 'deposit' AND o.operation_date > {_CUTOFF_SQL} GROUP BY r.user_uid),
trd AS (
    SELECT r.user_uid, min(t.order_close_date) AS t FROM tb_orders t JOIN real_logins r ON t.login = r.login
    WHERE t.order_close_date > {_CUTOFF_SQL} GROUP BY r.user_uid),
events AS (
    SELECT o.uuid, 1 AS stage, g.registration_date AS stage_time
    FROM owners o JOIN registrations g ON g.uuid = o.uuid WHERE g.registration_date > {_CUTOFF_SQL}
    UNION ALL SELECT o.uuid, 2, d.t FROM owners o JOIN dep d ON d.user_uid = o.uuid
    UNION ALL SELECT o.uuid, 3, t.t FROM owners o JOIN trd t ON t.user_uid = o.uuid),
staged_events AS (
    SELECT uuid, stage, stage_time, count(*) OVER (PARTITION BY uuid) AS stages_reached FROM events)"""

EVENT_LOG_FUNNEL_SQL = f"""{_STAGE_EVENTS},
nexts AS (
    SELECT uuid, stage, stage_time,
           lead(stage_time) OVER (PARTITION BY uuid ORDER BY stage_time, stage) AS next_time
    FROM staged_events WHERE stages_reached = 3),
gaps AS (SELECT uuid, date_diff('second', stage_time, next_time) AS gap FROM nexts WHERE stage = 2),
by_country AS (
    SELECT c.country, {A.trunc_mean_sql('gap')} AS avg_diff_sec, count(*) AS n
    FROM gaps g JOIN user_countries c ON c.uuid = g.uuid GROUP BY c.country)
SELECT country, {A.duration_sql('avg_diff_sec')} AS avg_diff, avg_diff_sec,
       CAST(n AS BIGINT) AS number_of_customers
FROM by_country ORDER BY n DESC, country NULLS FIRST"""

STAGE_LOG_SQL = f"""{_STAGE_EVENTS}
SELECT uuid, CAST(stage AS INTEGER) AS stage, stage_time, CAST(stages_reached AS INTEGER) AS stages_reached
FROM staged_events"""

STAGE_DISTRIBUTION_SQL = f"""{_STAGE_EVENTS},
per_user AS (SELECT DISTINCT uuid, stages_reached FROM staged_events)
SELECT c.country, CAST(p.stages_reached AS INTEGER) AS stages_reached, CAST(count(*) AS BIGINT) AS users
FROM per_user p JOIN user_countries c ON c.uuid = p.uuid GROUP BY c.country, p.stages_reached"""

NEXT_EVENT_GAP_SQL = f"""{_STAGE_EVENTS},
nexts AS (
    SELECT uuid, stage, stage_time,
           lead(stage) OVER (PARTITION BY uuid ORDER BY stage_time, stage) AS next_stage,
           lead(stage_time) OVER (PARTITION BY uuid ORDER BY stage_time, stage) AS next_time
    FROM staged_events)
SELECT uuid, CAST(stage AS INTEGER) AS stage, stage_time, CAST(next_stage AS INTEGER) AS next_stage, next_time,
       CAST(date_diff('second', stage_time, next_time) AS BIGINT) AS gap_sec
FROM nexts"""

BOTH_LEGS_FUNNEL_SQL = f"""{_WITH},
{A.FIRST_DEPOSITS_CTE},
{A.FIRST_TRADES_CTE},
entrants AS (
    SELECT uuid, registration_date FROM registrations
    WHERE registration_date > {_CUTOFF_SQL} AND uuid IN (SELECT user_uid FROM real_logins)),
per_user AS (
    SELECT e.uuid,
           date_diff('second', e.registration_date, d.first_deposit_at) AS leg1,
           CASE WHEN d.first_deposit_at IS NOT NULL
                THEN date_diff('second', d.first_deposit_at, t.first_trade_at) END AS leg2
    FROM entrants e LEFT JOIN first_deposits d ON d.user_uid = e.uuid
    LEFT JOIN first_trades t ON t.user_uid = e.uuid)
SELECT c.country, CAST(count(*) AS BIGINT) AS registered, CAST(count(leg1) AS BIGINT) AS deposited,
       CAST(count(leg2) AS BIGINT) AS traded,
       {A.trunc_mean_sql('leg1')} AS reg_to_deposit_sec, {A.trunc_mean_sql('leg2')} AS deposit_to_trade_sec
FROM per_user p JOIN user_countries c ON c.uuid = p.uuid GROUP BY c.country"""

_GAPS = f"""WITH {A.REAL_LOGINS_CTE},
{A.FIRST_DEPOSITS_CTE},
{A.FIRST_TRADES_CTE},
gaps AS (
    SELECT d.user_uid, d.first_deposit_at, t.first_trade_at,
           CAST(date_diff('second', d.first_deposit_at, t.first_trade_at) AS BIGINT) AS gap_sec
    FROM first_deposits d JOIN first_trades t ON t.user_uid = d.user_uid)"""

DEPOSIT_TO_TRADE_GAP_SQL = f"""{_GAPS}
SELECT user_uid, first_deposit_at, first_trade_at, gap_sec, {A.duration_sql('gap_sec')} AS gap_text FROM gaps"""

TRADE_BEFORE_DEPOSIT_SQL = f"""{_GAPS}
SELECT user_uid, first_trade_at, first_deposit_at, -gap_sec AS lead_sec FROM gaps
WHERE first_trade_at < first_deposit_at"""

COHORT_CONVERSION_SQL = f"""WITH {A.REAL_LOGINS_CTE},
reg AS (SELECT uuid, min(registration_date) AS r FROM tb_users GROUP BY uuid HAVING min(registration_date) IS NOT NULL),
dep AS (
    SELECT DISTINCT g.uuid FROM reg g JOIN real_logins l ON l.user_uid = g.uuid JOIN tb_operations o ON o.login = l.login
    WHERE o.operation_type = 'deposit' AND o.operation_date >= g.r AND o.operation_date <= g.r + INTERVAL 7 DAY),
trd AS (
    SELECT DISTINCT g.uuid FROM reg g JOIN real_logins l ON l.user_uid = g.uuid JOIN tb_orders t ON t.login = l.login
    WHERE t.order_close_date >= g.r AND t.order_close_date <= g.r + INTERVAL 7 DAY)
SELECT CAST(date_trunc('month', g.r) AS DATE) AS cohort, CAST(count(*) AS BIGINT) AS registered,
       CAST(count(d.uuid) AS BIGINT) AS deposited_7d, CAST(count(t.uuid) AS BIGINT) AS traded_7d
FROM reg g LEFT JOIN dep d ON d.uuid = g.uuid LEFT JOIN trd t ON t.uuid = g.uuid
GROUP BY 1"""
