"""Open items of a reconciliation: how long they stay open, and what may explain them.

Sources, staging and pairs are those of :mod:`fundlens.operators.reconcile`.
An unmatched row is one in no pair at the given tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.money import row_fingerprint
from fundlens.operators import reconcile
from fundlens.operators.feedcheck import file_day
from fundlens.schemas import RECON_COLUMNS
from fundlens.sources import feed, storage

MONEY_SUM = "decimal(28,4)"


def open_breaks_by_day(ledger: DataFrame, feed_lines: DataFrame,
                       tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Per delivery day of the feed and number of days open: ledger rows that no file has confirmed yet.

    A ledger row is open from its booking date until the day of the first
    file that confirms it.  Rows are summed by these two dates, and only
    the sums are spread over the delivery days, so that step grows with the
    calendar and not with the ledger.
    """
    fields = reconcile.ALL_FIELDS
    booked = (reconcile.stage_sources({reconcile.LEDGER_SOURCE: ledger})
              .groupBy("id", *[F.col(c).alias(f"{c}_1") for c in fields]).agg(F.count(F.lit(1)).alias("rows")))
    known = (feed.parse_feed(feed_lines).withColumns({"known_from": file_day(), "hash_val": row_fingerprint()})
             .filter("known_from is not null")
             .groupBy(F.col("id").alias("id_2"), *[F.col(c).alias(f"{c}_2") for c in fields])
             .agg(F.min("known_from").alias("known_from")))
    confirmed = (booked.join(known, reconcile.pair_join(tolerance_pct), "left")
                 .groupBy(*booked.columns).agg(F.min("known_from").alias("known_from")))
    spans = (confirmed.groupBy(F.to_date("transaction_date_1").alias("booked_on"), "known_from")
             .agg(F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("amount_1")).alias("amount")))
    days = feed_lines.select(file_day().alias("report_day")).filter("report_day is not null").distinct()
    still_open = (F.col("booked_on") <= F.col("report_day")) & (
        F.col("known_from").isNull() | (F.col("known_from") > F.col("report_day")))
    # There are at most as many report days as the calendar has.
    return (spans.join(F.broadcast(days), still_open)
            .groupBy("report_day", F.datediff("report_day", "booked_on").alias("days_open"))
            .agg(F.sum("rows").cast("long").alias("open_rows"), F.sum("amount").cast(MONEY_SUM).alias("open_amount")))


def account_turnover_check(staged: DataFrame) -> DataFrame:
    """Accounts and days on which ledger and feed disagree in number of rows or in total."""
    sources = {"ledger": reconcile.LEDGER_SOURCE, "feed": reconcile.FEED_SOURCE}
    of = lambda name: F.col("adapterid") == sources[name]
    sums = (staged.groupBy("account_number", F.to_date("transaction_date").alias("txn_date"))
            .agg(*[F.count_if(of(name)).alias(f"{name}_rows") for name in sources],
                 *[F.coalesce(F.sum(F.when(of(name), F.col("amount"))), F.lit(0)).cast(MONEY_SUM).alias(f"{name}_total")
                   for name in sources]))
    difference = (F.col("ledger_total") - F.col("feed_total")).cast(MONEY_SUM)
    return (sums.withColumn("difference", difference)
            .filter((F.col("ledger_rows") != F.col("feed_rows")) | (F.col("difference") != 0)))


def explain_unknown_feed_ids(ledger: DataFrame, feed_lines: DataFrame,
                             tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Feed rows whose id the ledger lacks, with the ledger row of equal client, account, day and amount.

    ``wrong_id``: such a ledger row is itself unmatched, so the feed row is
    probably that transaction under a mistyped id.  ``booked_twice``: all of
    them are matched.  ``unknown``: there is none.
    """
    staged = storage.store(reconcile.stage_banking(ledger, feed_lines), "staged")
    unknown = (staged.filter(F.col("adapterid") == reconcile.FEED_SOURCE)
               .join(ledger.select("id").distinct(), "id", "left_anti"))
    # Only ledger rows that some unknown row resembles are looked into.
    alike = (staged.filter(F.col("adapterid") == reconcile.LEDGER_SOURCE)
             .join(unknown.select("hash_val").distinct(), "hash_val", "left_semi"))
    others = staged.filter(F.col("adapterid") == reconcile.FEED_SOURCE).join(
        alike.select("id").distinct(), "id", "left_semi")
    still_open = (reconcile.unmatched_rows(alike.unionByName(others), tolerance_pct)
                  .select("id", row_fingerprint().alias("hash_val"), F.lit(True).alias("open")).distinct())
    found = (alike.select("id", "hash_val").distinct().join(still_open, ["id", "hash_val"], "left").groupBy("hash_val")
             .agg(F.count(F.lit(1)).alias("counterparts"), F.min(F.when(F.col("open"), F.col("id"))).alias("open_id"),
                  F.min("id").alias("any_id")))
    explanation = (F.when(F.col("open_id").isNotNull(), "wrong_id").when(F.col("any_id").isNotNull(), "booked_twice")
                   .otherwise("unknown"))
    return unknown.join(found, "hash_val", "left").select(
        *RECON_COLUMNS, explanation.alias("explanation"), F.coalesce("counterparts", F.lit(0)).cast("long").alias("counterparts"),
        F.coalesce("open_id", "any_id").alias("ledger_id"))


GROUP = ["client_id", "account_number", "day", "debit"]
MOST_PARTS = 3


def split_payments(staged: DataFrame, tolerance_pct=reconcile.DEFAULT_TOLERANCE_PCT) -> DataFrame:
    """Unmatched feed rows that are the exact sum of two or three unmatched ledger rows.

    The parts share the feed row's client, account, day and sign and have
    different ids.  Sums are met in the middle: sums of two parts are built
    once per client, account and day and looked up by value, for two parts
    with the feed amount itself and for three with what a third part leaves
    of it.  Of rows with equal amounts, three are enough to choose from, so a
    busy account's work is bounded by its distinct amounts.
    """
    staged = storage.store(staged, "staged")
    group = {"day": F.to_date("transaction_date"), "debit": F.col("amount") < 0}
    lines = storage.store(reconcile.unmatched_rows(staged, tolerance_pct, reconcile.FEED_SOURCE)
                          .withColumns(group).filter("amount != 0"), "unmatched_feed")
    wanted = lines.select(*GROUP, F.abs("amount").alias("total")).distinct()
    largest = wanted.groupBy(*GROUP).agg(F.max("total").alias("largest"))
    same_amount = Window.partitionBy(*GROUP, "part").orderBy("part_id")
    parts = storage.store(
        reconcile.unmatched_rows(staged, tolerance_pct).withColumns(group).filter("amount != 0")
        .select(*GROUP, F.abs("amount").alias("part"), F.col("id").alias("part_id")).distinct()
        .join(largest, GROUP).filter("part < largest")
        .withColumn("_place", F.row_number().over(same_amount)).filter(F.col("_place") <= MOST_PARTS).drop("_place"), "parts")
    # Parts in ascending order, so that each set of parts is built once.
    second = parts.select(*GROUP, F.col("part").alias("part_2"), F.col("part_id").alias("id_2"))
    pairs = (parts.withColumnsRenamed({"part": "part_1", "part_id": "id_1"}).join(second, GROUP)
             .filter("(part_1 < part_2 or (part_1 = part_2 and id_1 < id_2)) and id_1 != id_2 and part_1 + part_2 <= largest")
             .select(*GROUP, (F.col("part_1") + F.col("part_2")).cast("decimal(18,4)").alias("two"), "part_2", "id_1", "id_2"))
    pairs = storage.store(pairs, "sums_of_two")
    of_two = (wanted.join(pairs.withColumnRenamed("two", "total"), [*GROUP, "total"]).groupBy(*GROUP, "total")
              .agg(F.min(F.array("id_1", "id_2")).alias("ids")))
    thirds = (wanted.join(of_two, [*GROUP, "total"], "left_anti").join(parts.drop("largest"), GROUP).filter("part < total")
              .withColumn("two", (F.col("total") - F.col("part")).cast("decimal(18,4)")))
    of_three = (thirds.join(pairs, [*GROUP, "two"]).filter("part >= part_2 and part_id != id_1 and part_id != id_2")
                .groupBy(*GROUP, "total").agg(F.min(F.array("id_1", "id_2", "part_id")).alias("ids")))
    return (lines.withColumn("total", F.abs("amount")).join(of_two.unionByName(of_three), [*GROUP, "total"])
            .select(*RECON_COLUMNS, F.size("ids").alias("parts"), F.array_sort("ids").alias("ledger_ids")))


# --- What the operators return, as DuckDB SQL, tolerance 10% --------------------------------------

_PAIRED = f"s1.id = s2.id AND s1.adapterid = 1 AND s2.adapterid = 2 AND {reconcile.tolerant_sql('10')}"

OPEN_BREAKS_SQL = f"""WITH {reconcile.STAGING_CTES},
files AS (
    SELECT DISTINCT file_name, CAST(try_strptime(regexp_extract(file_name, 'txn_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS day
    FROM transaction_file_lines),
lines AS (
    SELECT g.id, 2 AS adapterid, g.client_id, g.account_number, g.transaction_date, g.amount, f.day,
           sha1(CAST(g.client_id AS VARCHAR) || '|' || g.account_number || '|' || strftime(g.transaction_date, '%Y-%m-%d')
                || '|' || CAST(g.amount AS VARCHAR)) AS hash_val
    FROM feed_good g JOIN files f ON f.file_name = g.file_name WHERE f.day IS NOT NULL),
ledger AS (
    SELECT CAST(s1.transaction_date AS DATE) AS booked_on, s1.amount,
           (SELECT min(s2.day) FROM lines s2 WHERE {_PAIRED}) AS known_from
    FROM staging s1 WHERE s1.adapterid = 1)
SELECT d.day AS report_day, CAST(d.day - l.booked_on AS INTEGER) AS days_open, count(*) AS open_rows,
       CAST(sum(l.amount) AS DECIMAL(28,4)) AS open_amount
FROM (SELECT DISTINCT day FROM files WHERE day IS NOT NULL) d
JOIN ledger l ON l.booked_on <= d.day AND (l.known_from IS NULL OR l.known_from > d.day) GROUP BY ALL"""

ACCOUNT_TURNOVER_SQL = f"""WITH {reconcile.STAGING_CTES},
sums AS (
    SELECT account_number, CAST(transaction_date AS DATE) AS txn_date,
           count(*) FILTER (WHERE adapterid = 1) AS ledger_rows, count(*) FILTER (WHERE adapterid = 2) AS feed_rows,
           coalesce(sum(amount) FILTER (WHERE adapterid = 1), 0) AS ledger_total,
           coalesce(sum(amount) FILTER (WHERE adapterid = 2), 0) AS feed_total
    FROM staging GROUP BY ALL)
SELECT *, ledger_total - feed_total AS difference FROM sums WHERE ledger_rows <> feed_rows OR ledger_total <> feed_total"""

UNKNOWN_FEED_IDS_SQL = f"""WITH {reconcile.STAGING_CTES},
ledger AS (
    SELECT s1.id, s1.hash_val, NOT EXISTS (SELECT 1 FROM staging s2 WHERE {_PAIRED}) AS open FROM staging s1 WHERE adapterid = 1),
found AS (
    SELECT hash_val, count(DISTINCT id) AS counterparts, min(id) FILTER (WHERE open) AS open_id, min(id) AS any_id
    FROM ledger GROUP BY hash_val)
SELECT s.id, s.client_id, s.account_number, s.transaction_date, s.amount,
       CASE WHEN f.open_id IS NOT NULL THEN 'wrong_id' WHEN f.any_id IS NOT NULL THEN 'booked_twice' ELSE 'unknown' END
           AS explanation,
       coalesce(f.counterparts, 0) AS counterparts, coalesce(f.open_id, f.any_id) AS ledger_id
FROM staging s LEFT JOIN found f ON f.hash_val = s.hash_val
WHERE s.adapterid = 2 AND s.id NOT IN (SELECT id FROM bank_transactions)"""

# Without the parts themselves, of which any fitting set will do.
SPLIT_PAYMENTS_SQL = f"""WITH {reconcile.STAGING_CTES},
open_ledger AS (
    SELECT DISTINCT s1.id, s1.client_id, s1.account_number, CAST(s1.transaction_date AS DATE) AS day, s1.amount
    FROM staging s1 WHERE s1.adapterid = 1 AND NOT EXISTS (SELECT 1 FROM staging s2 WHERE {_PAIRED})),
open_feed AS (SELECT s2.* FROM staging s2 WHERE s2.adapterid = 2 AND NOT EXISTS (SELECT 1 FROM staging s1 WHERE {_PAIRED})),
wanted AS (SELECT DISTINCT client_id, account_number, CAST(transaction_date AS DATE) AS day, amount AS total FROM open_feed),
near AS (
    SELECT w.*, l.id, l.amount FROM wanted w JOIN open_ledger l
    ON l.client_id = w.client_id AND l.account_number = w.account_number AND l.day = w.day AND l.amount * w.total > 0),
two AS (
    SELECT DISTINCT client_id, account_number, day, total, 2 AS parts FROM near a JOIN near b
    USING (client_id, account_number, day, total) WHERE a.id < b.id AND a.amount + b.amount = total),
three AS (
    SELECT DISTINCT client_id, account_number, day, total, 3 AS parts FROM near a JOIN near b
    USING (client_id, account_number, day, total) JOIN near c USING (client_id, account_number, day, total)
    WHERE a.id < b.id AND b.id < c.id AND a.amount + b.amount + c.amount = total),
fitting AS (SELECT client_id, account_number, day, total, min(parts) AS parts FROM (FROM two UNION ALL FROM three) GROUP BY ALL)
SELECT f.id, f.client_id, f.account_number, f.transaction_date, f.amount, p.parts
FROM open_feed f JOIN fitting p ON p.client_id = f.client_id AND p.account_number = f.account_number
 AND p.day = CAST(f.transaction_date AS DATE) AND p.total = f.amount"""
