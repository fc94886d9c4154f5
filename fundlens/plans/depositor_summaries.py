"""Distinct depositors over any period, from stored daily summaries.

Daily counts cannot be added up, since users deposit on many days.  Instead
each country and day keeps a HyperLogLog sketch of its depositors, of a fixed
size however many there are, and the sketches of a period are merged when it is
asked for.  Up to a few hundred users the estimate is exact; beyond that its
standard error is about 1%.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlens.operators import accounts as A
from fundlens.operators.customers import owned_logins, user_master
from fundlens.sources import storage

SKETCH_BITS = 14


def store_daily_depositors(users: DataFrame, logins: DataFrame, operations: DataFrame, root: str) -> str:
    """Write ``country, day, depositors`` (a sketch) as a new version under ``root``; return its path."""
    owned = (A.deposits(operations).filter("operation_date is not null")
             .select("login", F.to_date("operation_date").alias("day")).distinct()
             .join(owned_logins(logins), "login").select(F.col("user_uid").alias("uuid"), "day"))
    daily = (owned.join(user_master(users).select("uuid", "country"), "uuid").groupBy("country", "day")
             .agg(F.hll_sketch_agg("uuid", SKETCH_BITS).alias("depositors")))
    return storage.write_version(daily, root)


def read_daily_depositors(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored summaries."""
    version = storage.latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no stored summaries under {root}")
    return spark.read.parquet(version)


def depositors_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Estimated distinct depositors per country from day ``first`` to day ``last``."""
    return (summaries.filter(F.col("day").between(first, last)).groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("depositors")).alias("depositors_estimate")))


def depositors_up_to_each_day(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct depositors per country in the ``days`` days up to each day.

    Days without deposits of their own have a row too, as long as a deposit
    lies within their period; the last day is that of the latest deposit.
    """
    latest = summaries.agg(F.max("day").alias("latest"))
    reached = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    # Empty summaries mark the days on which a country only looks back.
    marks = (summaries.select("country", reached.alias("day")).distinct().join(F.broadcast(latest), F.col("day") <= F.col("latest"))
             .select("country", "day", F.lit(None).cast("binary").alias("depositors")))
    number = F.unix_date("day")
    period = Window.partitionBy("country").orderBy("number").rangeBetween(1 - days, 0)
    return (summaries.unionByName(marks).withColumn("number", number)
            .withColumn("merged", F.hll_union_agg("depositors").over(period)).filter("depositors is null")
            .select("country", "day", F.hll_sketch_estimate("merged").alias("depositors_estimate")))
