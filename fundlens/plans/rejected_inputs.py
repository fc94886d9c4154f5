"""One list of everything the jobs set aside: feed lines, ledger rows and service responses, each with its reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.operators import reconcile
from fundlens.schemas import RECON_COLUMNS
from fundlens.sources import feed, responses

LISTED = ["source", "file_name", "line_no", "record_id", "reason"]
# What senders are told for each reason that the parsers give.
FEED_REASONS = {"too_few_fields": "fields", "bad_id": "id", "bad_client_id": "client_id",
                "empty_account": "account_number", "bad_date": "transaction_date", "bad_amount": "amount"}
SERVICE_REASONS = {"null_body": "body", "invalid_json": "body", "no_items_array": "items"}


def _named(reasons: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(text) for pair in reasons.items() for text in pair])[F.col("reason")]


def rejected_inputs(ledger: DataFrame, feed_lines: DataFrame, stored_responses: DataFrame, quarantine_path: str) -> DataFrame:
    """Write all rejected inputs with their original ``content`` to ``quarantine_path``; return the list of them."""
    nothing = {"file_name": F.lit(None).cast("string"), "line_no": F.lit(None).cast("long"),
               "record_id": F.lit(None).cast("long")}

    def listed(rejects: DataFrame, source: str, reason: Column, content: Column, **place: Column) -> DataFrame:
        columns = nothing | place
        return rejects.select(F.lit(source).alias("source"), *[c.alias(name) for name, c in columns.items()],
                              reason.alias("reason"), content.alias("content"))

    rejects = (
        listed(feed.malformed_lines(feed_lines), "feed", _named(FEED_REASONS), F.col("line"),
               file_name=F.col("file_name"), line_no=F.col("line_no"))
        .unionByName(listed(reconcile.ledger_rejects(ledger), "ledger", F.regexp_replace("reason", "^null_", ""),
                            F.to_json(F.struct(*RECON_COLUMNS)), record_id=F.col("id")))
        .unionByName(listed(responses.unusable_responses(stored_responses, "body"), "service",
                            F.coalesce(_named(SERVICE_REASONS), F.lit("status")), F.col("body"), record_id=F.col("response_id"))))
    rejects.write.mode("overwrite").parquet(quarantine_path)
    return ledger.sparkSession.read.schema(rejects.schema).parquet(quarantine_path).select(*LISTED)


# --- What the job returns, as DuckDB SQL ----------------------------------------------------------

REJECTED_INPUTS_SQL = f"""WITH {feed.FEED_CTES}
SELECT 'feed' AS source, file_name, line_no, CAST(NULL AS BIGINT) AS record_id, reason FROM (
    SELECT file_name, line_no, CASE WHEN len(string_split(line, ',')) < 5 THEN 'fields' WHEN id IS NULL THEN 'id'
           WHEN client_id IS NULL THEN 'client_id' WHEN account_number IS NULL OR account_number = '' THEN 'account_number'
           WHEN transaction_date IS NULL THEN 'transaction_date' ELSE 'amount' END AS reason
    FROM feed_checked WHERE NOT ok) f
UNION ALL
SELECT 'ledger', NULL, NULL, id, CASE WHEN id IS NULL THEN 'id' WHEN client_id IS NULL THEN 'client_id'
       WHEN account_number IS NULL THEN 'account_number' WHEN transaction_date IS NULL THEN 'transaction_date' ELSE 'amount' END
FROM bank_transactions
WHERE id IS NULL OR client_id IS NULL OR account_number IS NULL OR transaction_date IS NULL OR amount IS NULL
UNION ALL
SELECT 'service', NULL, NULL, response_id, CASE WHEN reason LIKE 'status%' THEN 'status'
       WHEN reason IN ('null_body', 'invalid_json') THEN 'body' ELSE 'items' END
FROM ({responses.UNUSABLE_RESPONSES_SQL}) u"""
