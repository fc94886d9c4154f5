"""Delivery checks of the transaction feed, per file and per line.

A feed file is named ``txn_YYYYMMDD_bNNN.csv``; its day is the date in the
name.  A line is *late* when its transaction date is before its file's day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.sources import feed

FILE_DAY_PATTERN = r"txn_([0-9]{8})"


def file_day(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_timestamp(F.regexp_extract(c, FILE_DAY_PATTERN, 1), F.lit("yyyyMMdd")).cast("date")


def late_feed_lines(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose transaction date is before their file's day, and by how many days."""
    parsed = feed.parse_feed(lines).withColumn("file_day", file_day())
    days_late = F.datediff(F.col("file_day"), F.to_date("transaction_date"))
    return (parsed.filter(F.to_date("transaction_date") < F.col("file_day"))
            .select("file_name", "line_no", "id", "transaction_date", days_late.cast("int").alias("days_late")))


def delivery_lag_by_day(lines: DataFrame) -> DataFrame:
    """Per booking date and delivery lag in days (file day minus booking day): well-formed lines.

    A lag of 0 is an on-time delivery; the lag is null when a file name
    carries no day.  One grouped aggregate, combined map-side.
    """
    parsed = feed.parse_feed(lines)
    txn_date = F.to_date("transaction_date")
    lag = F.datediff(file_day(), txn_date).cast("int")
    return (parsed.groupBy(txn_date.alias("txn_date"), lag.alias("days_late"))
            .agg(F.count(F.lit(1)).alias("lines")))


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: data lines, malformed, late and distinct ids, and whether the header is right.

    Per-file distinct ids are counted as a second aggregate over distinct
    (file, id) rows rather than a per-file set.
    """
    parsed = feed.parse_with_reason(lines).withColumn("file_day", file_day())
    ok = F.col("reason").isNull()
    per_file = (parsed.groupBy("file_name")
                .agg(F.count(F.lit(1)).alias("data_lines"),
                     F.count_if(~ok).alias("malformed"),
                     F.count_if(ok & (F.to_date("transaction_date") < F.col("file_day"))).alias("late_lines")))
    ids = (parsed.filter(ok).select("file_name", "id").distinct()
           .groupBy("file_name").agg(F.count(F.lit(1)).alias("distinct_ids")))
    headers = (lines.filter(F.col("line_no") == 1)
               .groupBy("file_name")
               .agg(F.max((F.lower(F.col("line")) == feed.HEADER).cast("int")).alias("_h")))
    names = lines.select("file_name").distinct()
    return (names.join(per_file, "file_name", "left")
            .join(ids, "file_name", "left")
            .join(headers, "file_name", "left")
            .select("file_name", file_day().alias("file_day"),
                    F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                    F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed"),
                    F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
                    F.coalesce("distinct_ids", F.lit(0)).cast("long").alias("distinct_ids"),
                    F.coalesce(F.col("_h") == 1, F.lit(False)).alias("header_ok")))


# --- What the operators return, as DuckDB SQL -----------------------------------------------------

_FILE_DAY_SQL = "CAST(strptime(regexp_extract(file_name, 'txn_([0-9]{8})', 1), '%Y%m%d') AS DATE)"

LATE_LINES_SQL = f"""WITH {feed.FEED_CTES}
SELECT file_name, line_no, id, transaction_date,
       CAST(date_diff('day', CAST(transaction_date AS DATE), {_FILE_DAY_SQL}) AS INTEGER) AS days_late
FROM feed_good WHERE CAST(transaction_date AS DATE) < {_FILE_DAY_SQL}"""

DELIVERY_LAG_SQL = f"""WITH {feed.FEED_CTES}
SELECT CAST(transaction_date AS DATE) AS txn_date,
       CAST(date_diff('day', CAST(transaction_date AS DATE), {_FILE_DAY_SQL}) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS lines
FROM feed_good GROUP BY ALL"""

FILE_SUMMARY_SQL = f"""WITH {feed.FEED_CTES},
per_file AS (
    SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE NOT ok) AS malformed,
           count(*) FILTER (WHERE ok AND CAST(transaction_date AS DATE) < {_FILE_DAY_SQL}) AS late_lines,
           count(DISTINCT id) FILTER (WHERE ok) AS distinct_ids
    FROM feed_checked GROUP BY file_name),
headers AS (
    SELECT file_name, bool_or(lower(line) = '{feed.HEADER}') AS header_ok
    FROM transaction_file_lines WHERE line_no = 1 GROUP BY file_name),
names AS (SELECT DISTINCT file_name FROM transaction_file_lines)
SELECT n.file_name, CAST(strptime(regexp_extract(n.file_name, 'txn_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS file_day,
       CAST(coalesce(p.data_lines, 0) AS BIGINT) AS data_lines, CAST(coalesce(p.malformed, 0) AS BIGINT) AS malformed,
       CAST(coalesce(p.late_lines, 0) AS BIGINT) AS late_lines, CAST(coalesce(p.distinct_ids, 0) AS BIGINT) AS distinct_ids,
       coalesce(h.header_ok, false) AS header_ok
FROM names n LEFT JOIN per_file p ON p.file_name = n.file_name LEFT JOIN headers h ON h.file_name = n.file_name"""
