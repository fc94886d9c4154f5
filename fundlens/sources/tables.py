"""Scans of the stored tables.

Tables are Parquet, one folder or file per table under a data folder.  Every
scan uses the declared schema instead of whatever the files carry, so a file
with a wider or re-typed column fails fast or is cast, never silently
reinterpreted.  Column pruning and filter pushdown happen in the scan because
callers select and filter lazily on the result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fundlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table ``name`` of ``folder`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Brokerage(NamedTuple):
    users: DataFrame
    logins: DataFrame
    operations: DataFrame
    orders: DataFrame


class Banking(NamedTuple):
    ledger: DataFrame
    feed_lines: DataFrame


def brokerage(spark: SparkSession, folder: str) -> Brokerage:
    return Brokerage(
        users=read_table(spark, folder, "tb_users"),
        logins=read_table(spark, folder, "tb_logins"),
        operations=read_table(spark, folder, "tb_operations"),
        orders=read_table(spark, folder, "tb_orders"),
    )


def banking(spark: SparkSession, folder: str) -> Banking:
    return Banking(
        ledger=read_table(spark, folder, "bank_transactions"),
        feed_lines=read_table(spark, folder, "transaction_file_lines"),
    )
