"""Declared schemas of the brokerage and banking tables.

Ids are 64-bit, money is ``DECIMAL(18,4)`` and every event time is a
``TIMESTAMP_NTZ`` that keeps the time of day.  Account numbers stay strings.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)
MONEY_SUM = T.DecimalType(28, 4)
TS = T.TimestampNTZType()

USERS = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("registration_date", TS),
    T.StructField("country", T.StringType()),
])

LOGINS = T.StructType([
    T.StructField("user_uid", T.LongType()),
    T.StructField("login", T.StringType()),
    T.StructField("account_type", T.StringType()),
])

OPERATIONS = T.StructType([
    T.StructField("operation_type", T.StringType()),
    T.StructField("operation_date", TS),
    T.StructField("login", T.StringType()),
    T.StructField("amount", MONEY),
])

ORDERS = T.StructType([
    T.StructField("login", T.StringType()),
    T.StructField("order_close_date", TS),
])

TRANSACTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("transaction_date", TS),
    T.StructField("amount", MONEY),
])

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

STAGED = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("adapterid", T.IntegerType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("account_number", T.StringType()),
    T.StructField("transaction_date", TS),
    T.StructField("amount", MONEY),
    T.StructField("hash_val", T.StringType()),
])

RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", TS),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# Column widths declared for the source tables, in characters.
WIDTHS = {
    ("tb_users", "country"): 100,
    ("tb_logins", "login"): 30,
    ("tb_logins", "account_type"): 4,
    ("tb_operations", "operation_type"): 100,
    ("tb_operations", "login"): 30,
    ("tb_orders", "login"): 30,
    ("bank_transactions", "account_number"): 20,
}

TABLE_SCHEMAS = {
    "tb_users": USERS,
    "tb_logins": LOGINS,
    "tb_operations": OPERATIONS,
    "tb_orders": ORDERS,
    "bank_transactions": TRANSACTIONS,
    "transaction_file_lines": FEED_LINES,
    "totals_responses": RESPONSES,
}

RECON_COLUMNS = ["id", "client_id", "account_number", "transaction_date", "amount"]
