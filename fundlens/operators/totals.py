"""Totals over transactions: per client and calendar day/month, per client and account.

All sums are exact decimals and every aggregate is two-phase (map-side
partial sums, then one shuffle on the grouping key), so a client holding a
large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.sources import responses


def client_day_month_totals(transactions: DataFrame) -> DataFrame:
    """Sum of amounts per client, day of month and month; the year is not a key.

    ``dtd`` and ``dtm`` are two-digit strings.  Over staging, a transaction
    present in both sources counts twice.  Ordered by ``client_id`` (a range
    partitioned sort, so the ordering itself is distributed).
    """
    return (transactions
            .groupBy("client_id",
                     F.date_format("transaction_date", "dd").alias("dtd"),
                     F.date_format("transaction_date", "MM").alias("dtm"))
            .agg(F.sum("amount").cast("decimal(28,4)").alias("total_amount"))
            .orderBy("client_id"))


def totals_records(totals: DataFrame) -> DataFrame:
    """Each totals row with its JSON record ``{client_id, dtd, dtm, total_amount}``.

    Decimals are written as JSON numbers straight from their exact text, with
    no floating-point rounding.
    """
    record = F.to_json(F.struct("client_id", "dtd", "dtm", "total_amount"))
    return totals.select("client_id", "dtd", "dtm", record.alias("record"))


def client_daily_totals(ledger: DataFrame) -> DataFrame:
    """Per client and calendar date: rows, credits, debits and net amount."""
    amount = F.col("amount")
    return (ledger.filter(F.col("transaction_date").isNotNull() & amount.isNotNull())
            .groupBy("client_id", F.to_date("transaction_date").alias("txn_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0)).cast("decimal(28,4)")
                 .alias("credit_total"),
                 F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0)).cast("decimal(28,4)")
                 .alias("debit_total"),
                 F.sum(amount).cast("decimal(28,4)").alias("net_amount")))


def client_account_activity(ledger: DataFrame) -> DataFrame:
    """Per client and account: rows, total amount, first and last booking time."""
    return (ledger.filter(F.col("account_number").isNotNull())
            .groupBy("client_id", "account_number")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").cast("decimal(28,4)").alias("total_amount"),
                 F.min("transaction_date").alias("first_at"),
                 F.max("transaction_date").alias("last_at")))


def heavy_clients(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Clients holding at least ``min_share`` of all ledger rows, with their share.

    Per-client counts are combined map-side, and the total is one more
    aggregate over the per-client counts, so both passes stay small.  The
    shares are exact, which meets any error bound asked of an estimate.
    """
    per_client = ledger.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"))
    # Scalar subquery: evaluated once and used as a constant by every task.
    total = per_client.agg(F.sum("n")).scalar()
    return (per_client
            .select("client_id", (F.col("n") / total).cast("double").alias("share_estimate"))
            .filter(F.col("share_estimate") >= min_share))


def served_totals_check(items: DataFrame, computed: DataFrame) -> DataFrame:
    """Totals last returned by the service (``items`` of its responses) beside freshly ``computed`` ones.

    Of several items for one client, day and month, the one fetched last counts.
    """
    padded = lambda name: F.when(F.length(name) == 1, F.concat(F.lit("0"), name)).otherwise(F.col(name)).alias(name)
    served = (items.dropna(subset=["client_id", "dtd", "dtm", "total_amount"])
              .select("client_id", padded("dtd"), padded("dtm"),
                      F.struct("fetched_at", "response_id", "item_no", "total_amount").alias("item"))
              .groupBy("client_id", "dtd", "dtm").agg(F.max("item").alias("item")))
    return (served.join(computed.withColumnRenamed("total_amount", "computed_total"), ["client_id", "dtd", "dtm"], "left")
            .select("client_id", "dtd", "dtm", F.col("item.fetched_at").alias("served_at"),
                    F.col("item.total_amount").alias("served_total"), "computed_total",
                    (F.col("item.total_amount") - F.col("computed_total")).cast("decimal(28,4)").alias("difference")))


# --- What the operators return, as DuckDB SQL -----------------------------------------------------

def _staging_ctes() -> str:
    from fundlens.operators.reconcile import STAGING_CTES
    return STAGING_CTES


CLIENT_DAY_MONTH_TOTALS_SQL = f"""WITH {_staging_ctes()}
SELECT client_id, strftime(transaction_date, '%d') AS dtd, strftime(transaction_date, '%m') AS dtm,
       CAST(sum(amount) AS DECIMAL(28,4)) AS total_amount
FROM staging GROUP BY ALL ORDER BY client_id"""

CLIENT_DAILY_TOTALS_SQL = """SELECT client_id, CAST(transaction_date AS DATE) AS txn_date,
       CAST(count(*) AS BIGINT) AS transactions,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(28,4)) AS credit_total,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,4)) AS debit_total,
       CAST(sum(amount) AS DECIMAL(28,4)) AS net_amount
FROM bank_transactions WHERE transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY client_id, CAST(transaction_date AS DATE)"""

CLIENT_ACCOUNT_ACTIVITY_SQL = """SELECT client_id, account_number, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(amount) AS DECIMAL(28,4)) AS total_amount, min(transaction_date) AS first_at,
       max(transaction_date) AS last_at
FROM bank_transactions WHERE account_number IS NOT NULL GROUP BY client_id, account_number"""

HEAVY_CLIENTS_SQL = """WITH per_client AS (SELECT client_id, count(*) AS n FROM bank_transactions GROUP BY client_id)
SELECT client_id, CAST(n AS DOUBLE) / (SELECT sum(n) FROM per_client) AS share_estimate
FROM per_client WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM per_client) >= 0.01"""

SERVED_TOTALS_CHECK_SQL = f"""WITH served AS (
    SELECT client_id, CASE WHEN len(dtd) = 1 THEN '0' || dtd ELSE dtd END AS dtd,
           CASE WHEN len(dtm) = 1 THEN '0' || dtm ELSE dtm END AS dtm, fetched_at, response_id, item_no, total_amount
    FROM ({responses.RESPONSE_ITEMS_SQL}) i
    WHERE client_id IS NOT NULL AND dtd IS NOT NULL AND dtm IS NOT NULL AND total_amount IS NOT NULL),
latest AS (
    SELECT * FROM served QUALIFY row_number() OVER (
        PARTITION BY client_id, dtd, dtm ORDER BY fetched_at DESC, response_id DESC, item_no DESC) = 1)
SELECT l.client_id, l.dtd, l.dtm, l.fetched_at AS served_at, l.total_amount AS served_total,
       c.total_amount AS computed_total, l.total_amount - c.total_amount AS difference
FROM latest l LEFT JOIN ({CLIENT_DAY_MONTH_TOTALS_SQL}) c
ON c.client_id = l.client_id AND c.dtd = l.dtd AND c.dtm = l.dtm"""
