"""Stored responses of the totals service: ``{"items": [...], "hasMore", "limit", ...}``.

Responses are flattened to one row per element of ``items``, whatever its
type; an element that is no object gives a row without values.  Bodies must be
JSON by the letter: single quotes or text after the closing brace make them
unusable.  Numbers keep their exact digits, so no amount passes through
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _parsed(responses: DataFrame) -> DataFrame:
    # The parser stops at the end of the first value.  Text after it may close an array or an object around
    # the body, but not both, and a second element shows in the array.
    listed = F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"body":'), "body", F.lit("}")))
    whole = named.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return (responses.withColumn("_b", F.when(whole, F.try_variant_get(listed, "$[0]", "variant")))
            .withColumn("_items", F.try_variant_get("_b", "$.items", "array<variant>")))


def _reason() -> Column:
    return (F.when(F.col("http_status") != 200, F.concat(F.lit("status_"), F.col("http_status").cast("string")))
            .when(F.col("body").isNull(), F.lit("null_body"))
            .when(F.col("_b").isNull(), F.lit("invalid_json"))
            .when(F.col("_items").isNull(), F.lit("no_items_array")))


def flatten_items(responses: DataFrame) -> DataFrame:
    """One row per element of every usable response's items, with its 1-based position."""
    exploded = (_parsed(responses).filter(_reason().isNull())
                .select("response_id", "fetched_at", F.posexplode("_items").alias("pos", "item")))

    def text(name: str) -> Column:
        return F.try_variant_get("item", f"$.{name}", "string")

    is_text = F.schema_of_variant(F.try_variant_get("item", "$.client_id", "variant")) == "STRING"
    # Numbers may be signed and written like 12.0; text must be digits only.
    number = text("client_id").try_cast("decimal(38,15)")
    usable = F.when(is_text, text("client_id").rlike(r"^[0-9]+\z")).otherwise(number == F.floor(number))
    return exploded.select(
        "response_id", "fetched_at", (F.col("pos") + 1).cast("int").alias("item_no"),
        F.when(usable, number.try_cast("bigint")).alias("client_id"),
        text("dtd").alias("dtd"), text("dtm").alias("dtm"),
        text("total_amount").try_cast("decimal(28,4)").alias("total_amount"))


def unusable_responses(responses: DataFrame, *more: str) -> DataFrame:
    """Responses that give no items: ``response_id, http_status, reason``, and ``more`` of their columns."""
    return (_parsed(responses).withColumn("reason", _reason())
            .filter(F.col("reason").isNotNull())
            .select("response_id", "http_status", "reason", *more))


# --- What the operators return, as DuckDB SQL -----------------------------------------------------

RESPONSE_ITEMS_SQL = """WITH usable AS (
    SELECT response_id, fetched_at, body FROM totals_responses
    WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body, '$.items') = 'ARRAY'),
positions AS (
    SELECT response_id, fetched_at, body,
           unnest(generate_series(1, CAST(json_array_length(body, '$.items') AS BIGINT))) AS item_no
    FROM usable),
items AS (
    SELECT response_id, fetched_at, item_no, json_extract(body, '$.items[' || (item_no - 1) || ']') AS item
    FROM positions)
SELECT response_id, fetched_at, CAST(item_no AS INTEGER) AS item_no,
       CASE WHEN json_type(item, '$.client_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract_string(item, '$.client_id') AS BIGINT)
            WHEN json_type(item, '$.client_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(item, '$.client_id'), '[0-9]+')
            THEN CAST(json_extract_string(item, '$.client_id') AS BIGINT)
            WHEN json_type(item, '$.client_id') = 'DOUBLE' AND CAST(json_extract(item, '$.client_id') AS DOUBLE) % 1 = 0
            THEN CAST(json_extract(item, '$.client_id') AS BIGINT) END AS client_id,
       json_extract_string(item, '$.dtd') AS dtd, json_extract_string(item, '$.dtm') AS dtm,
       TRY_CAST(json_extract_string(item, '$.total_amount') AS DECIMAL(28,4)) AS total_amount
FROM items"""

UNUSABLE_RESPONSES_SQL = """SELECT response_id, http_status, reason FROM (
    SELECT response_id, http_status, CASE
        WHEN http_status <> 200 THEN 'status_' || CAST(http_status AS VARCHAR)
        WHEN body IS NULL THEN 'null_body'
        WHEN NOT json_valid(body) THEN 'invalid_json'
        WHEN coalesce(json_type(body, '$.items'), 'NULL') <> 'ARRAY' THEN 'no_items_array'
    END AS reason
    FROM totals_responses) r
WHERE reason IS NOT NULL"""
