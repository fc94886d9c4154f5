"""Users who stay in a funnel stage for more than seven days, reported while deposits and trades arrive in any order.

A registered user is expected to deposit, and a depositor to trade.  Each user's
first deposit and first trade are kept as state, with a timer for the day on
which a stage has lasted too long, so a stall is reported without another
event of that user.  A late deposit or trade withdraws a stall that it
disproves.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from fundlens import schemas
from fundlens.functions.timefmt import ts_literal
from fundlens.operators import accounts as A
from fundlens.operators.customers import owned_logins
from fundlens.sources import storage
from fundlens.streaming import tables as st

PATIENCE = dt.timedelta(days=7)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCHES_WITHOUT_DATA = "spark.sql.streaming.noDataMicroBatches.enabled"
CHANGES = "uuid long, stage string, since timestamp_ntz, next_at timestamp_ntz, stalled boolean, version long"
STALLS = ["uuid", "stage", "since", "next_at"]
TIMES = ("registered", "deposited", "traded")
EPOCH = dt.datetime(1970, 1, 1)
# Users are dealt into so many groups of state; a checkpoint keeps this number.
BUCKETS = 1 << 16
NEW_USER = (None, None, None, repr({}), 0)


def _seconds(at: dt.datetime | None) -> int | None:
    return None if at is None else int((at - EPOCH).total_seconds())


def _time(seconds: int | None) -> dt.datetime | None:
    return None if seconds is None else EPOCH + dt.timedelta(seconds=seconds)


def stalls_at(now: dt.datetime, registered, deposited, traded) -> dict[str, tuple]:
    """Stages that have lasted too long by ``now``: stage to its start and the time of the awaited event."""
    found = {}
    for stage, since, next_at in (("registered", registered, deposited), ("deposited", deposited, traded)):
        if since is not None and since + PATIENCE <= now and (next_at is None or next_at > since + PATIENCE):
            found[stage] = (since, next_at)
    return found


class StallWatch(StatefulProcessor):
    """Reports changes of users' stalls; ``as_of`` fixes the time of day for reports about the past.

    Every call on the state or a timer leaves the Python process, so the users
    of a bucket share one state, which is read and written once for all of
    their new events, and one timer for the next day on which a stage of
    theirs will have lasted too long.
    """

    def __init__(self, as_of: dt.datetime | None):
        self.as_of = as_of

    def init(self, handle) -> None:
        self.handle = handle
        # Times in seconds, and what was reported last.
        self.state = handle.getListState(
            "users", "uuid long, registered long, deposited long, traded long, reported string, version long")

    def close(self) -> None:
        pass

    def _now(self, timers) -> dt.datetime:
        return self.as_of or EPOCH + dt.timedelta(milliseconds=timers.getCurrentProcessingTimeInMs())

    def _store(self, users: dict[int, tuple], timers) -> None:
        self.state.put([(uuid, *user) for uuid, user in users.items()])
        if self.as_of is None:
            now = self._now(timers)
            due = [_time(since) + PATIENCE for user in users.values() for since in user[:2] if since is not None]
            coming = min((at for at in due if at > now), default=None)
            if coming is not None:
                self.handle.registerTimer(_seconds(coming) * 1000)

    def _report(self, users: dict[int, tuple], looked_at: Iterable[int], timers) -> Iterator[Row]:
        """Rows for stalls that are new, changed or withdrawn since the last report; stores ``users``."""
        rows, now = [], self._now(timers)
        for uuid in looked_at:
            *times, reported, version = users[uuid]
            stalls = stalls_at(now, *map(_time, times))
            if repr(stalls) != reported:
                users[uuid] = (*times, repr(stalls), version + 1)
                for stage in TIMES[:2]:
                    since, next_at = stalls.get(stage, (None, None))
                    rows.append(Row(uuid=uuid, stage=stage, since=since, next_at=next_at, stalled=stage in stalls,
                                    version=version + 1))
        self._store(users, timers)
        return iter(rows)

    def _users(self) -> dict[int, tuple]:
        return {uuid: tuple(user) for uuid, *user in self.state.get()}

    def handleInitialState(self, key, initialState: Row, timerValues) -> None:
        self._store({user["uuid"]: (_seconds(user["registered"]), *NEW_USER[1:]) for user in initialState.users}, timerValues)
        # Nothing can be reported from here, but by a timer that is due.
        self.handle.registerTimer(timerValues.getCurrentProcessingTimeInMs() - 1)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        users, seen = self._users(), set()
        for row in rows:
            user = list(users.get(row.uuid, NEW_USER))
            place, at = TIMES.index(row.stage), _seconds(row.at)
            user[place] = at if user[place] is None else min(user[place], at)
            users[row.uuid] = tuple(user)
            seen.add(row.uuid)
        return self._report(users, seen, timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        users = self._users()
        return self._report(users, list(users), timerValues)


def _earliest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield frame.groupby(["uuid", "stage"], as_index=False)["at"].min()


def _current(log: DataFrame) -> DataFrame:
    """The latest report of every user and stage."""
    return log.groupBy("uuid", "stage").agg(F.max_by(F.struct("since", "next_at", "stalled", "version"), "version").alias("s")
                                            ).select("uuid", "stage", "s.*")


def watch_stalls(spark: SparkSession, operations_path: str, orders_path: str, users: DataFrame, logins: DataFrame,
                 out_path: str, checkpoint: str, as_of: dt.datetime | None = None,
                 max_files_per_trigger: int | None = None, compact_every: int = st.COMPACT_EVERY,
                 available_now: bool = True):
    """Keep the table of stalls up to date as operations and trades stream in; returns the streaming query.

    With ``as_of`` the report is as of that time and ignores what is dated later.  With ``available_now`` the
    query ends once it has read what is there; otherwise it goes on, and timers fire without new data.
    """
    registered = A.registrations(users)
    owned = owned_logins(logins).withColumnRenamed("user_uid", "uuid").join(registered.select("uuid"), "uuid", "left_semi")
    deposits = A.deposits(st.read_stream(spark, operations_path, schemas.OPERATIONS, max_files_per_trigger))
    trades = st.read_stream(spark, orders_path, schemas.ORDERS, max_files_per_trigger)
    events = (deposits.select("login", F.lit("deposited").alias("stage"), F.col("operation_date").alias("at"))
              .unionByName(trades.select("login", F.lit("traded").alias("stage"), F.col("order_close_date").alias("at"))))
    events = events.filter("at is not null" if as_of is None else F.col("at") <= ts_literal(as_of))
    # Each task passes on the earliest event of a user only, so a very active one stays small.
    first = events.join(owned, "login").select("uuid", "stage", "at").mapInPandas(
        _earliest, "uuid long, stage string, at timestamp_ntz")
    everybody = (registered.join(owned.select("uuid").distinct(), "uuid", "left_semi")
                 .select("uuid", F.col("registration_date").alias("registered")))
    bucket = F.pmod(F.xxhash64("uuid"), F.lit(BUCKETS)).alias("bucket")
    known = everybody.groupBy(bucket).agg(F.collect_list(F.struct("uuid", "registered")).alias("users"))
    changes = first.select(bucket, "*").groupBy("bucket").transformWithState(
        StallWatch(as_of), CHANGES, "Update", "ProcessingTime", known.groupBy("bucket"))
    # Timers need this store.  A query keeps the settings that it started with.
    settings = {STATE_STORE: ROCKS_DB, BATCHES_WITHOUT_DATA: str(not available_now).lower()}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return st.run_stream(changes, checkpoint, lambda batch, batch_id: storage.write_batch_compacting(
            batch, out_path, batch_id, _current, compact_every), mode="update", available_now=available_now)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def read_stalls(spark: SparkSession, out_path: str) -> DataFrame:
    """Users who are stalled now, without withdrawn stalls."""
    reports = storage.read_log(spark, out_path, _current)
    if reports is None:
        reports = spark.createDataFrame([], CHANGES)
    return reports.filter("stalled").select(*STALLS)


# --- What the table holds once every event is processed, as DuckDB SQL, as of 2024-07-01 ----------

STALLED_USERS_SQL = f"""WITH {A.REGISTRATIONS_CTE}, {A.REAL_LOGINS_CTE},
deposits AS (
    SELECT r.user_uid, min(o.operation_date) AS at_time FROM tb_operations o JOIN real_logins r ON r.login = o.login
    WHERE o.operation_type = 'deposit' AND o.operation_date <= TIMESTAMP '2024-07-01' GROUP BY r.user_uid),
trades AS (
    SELECT r.user_uid, min(o.order_close_date) AS at_time FROM tb_orders o JOIN real_logins r ON r.login = o.login
    WHERE o.order_close_date <= TIMESTAMP '2024-07-01' GROUP BY r.user_uid),
stages AS (
    SELECT u.uuid, 'registered' AS stage, u.registration_date AS since, d.at_time AS next_at
    FROM registrations u LEFT JOIN deposits d ON d.user_uid = u.uuid WHERE u.uuid IN (SELECT user_uid FROM real_logins)
    UNION ALL
    SELECT u.uuid, 'deposited', d.at_time, t.at_time FROM registrations u JOIN deposits d ON d.user_uid = u.uuid
    LEFT JOIN trades t ON t.user_uid = u.uuid)
SELECT * FROM stages WHERE since + INTERVAL 7 DAY <= TIMESTAMP '2024-07-01'
AND (next_at IS NULL OR next_at > since + INTERVAL 7 DAY)"""
