"""Load the brokerage tables, keep the rows that pass every declared rule, quarantine the rest.

Tables are read with their declared schemas; every table is opened before
anything is written, so an unreadable table stops the job with no output.
Order matters for references: users first, then logins (checked against the
clean users), then operations and trades (checked against the clean logins).
Each clean table is written and read back before its children are checked,
which both cuts the lineage and makes the reference check use stored rows.

* Exact repeats in users and logins are kept once (counted as dropped).
* Every row of a uuid or login that still occurs more than once is quarantined.
* Operations and trades keep repeated rows.
* A quarantined row carries the names of all rules it broke.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.operators import quality
from fundlens.sources import tables

ORDER = ("tb_users", "tb_logins", "tb_operations", "tb_orders")
DEDUPLICATED = {"tb_users", "tb_logins"}


def _broken_rules(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``rules``: the names of the rules each row breaks (empty when clean)."""
    flags: list[Column] = []
    for name, rule in quality.RULES[table]:
        cond = quality.row_violation(rule)
        if cond is not None:
            flags.append(F.when(cond, F.lit(name)))
        elif isinstance(rule, quality.Unique):
            dup = (df.filter(F.col(rule.column).isNotNull()).groupBy(rule.column)
                   .agg(F.count(F.lit(1)).alias("_c")).filter(F.col("_c") > 1)
                   .select(rule.column, F.lit(True).alias(f"_dup_{rule.column}")))
            df = df.join(dup, rule.column, "left")
            flags.append(F.when(F.col(f"_dup_{rule.column}"), F.lit(name)))
        elif isinstance(rule, quality.ForeignKey):
            keys = (parents[rule.parent].select(F.col(rule.parent_column).alias(rule.column))
                    .filter(F.col(rule.column).isNotNull()).distinct()
                    .withColumn(f"_has_{rule.column}", F.lit(True)))
            df = df.join(keys, rule.column, "left")
            flags.append(F.when(F.col(rule.column).isNotNull() & F.col(f"_has_{rule.column}").isNull(),
                                F.lit(name)))
    broken = F.filter(F.array(*flags), lambda x: x.isNotNull())
    helper = [c for c in df.columns if c.startswith("_dup_") or c.startswith("_has_")]
    return df.withColumn("rules", broken).drop(*helper)


def clean_table(spark: SparkSession, out_root: str, name: str, schema=None) -> DataFrame:
    """The rows of table ``name`` that passed every rule."""
    schema = schema or schemas.TABLE_SCHEMAS[name]
    return (spark.read.parquet(f"{out_root}/{name}").filter(F.col("status") == "clean")
            .select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))


def quarantined_rows(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """The rows of table ``name`` that broke a rule, with ``rules``: the names of those rules."""
    return spark.read.parquet(f"{out_root}/{name}").filter(F.col("status") == "quarantined").drop("status")


def load_and_validate(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Validate the four tables of ``folder`` into ``out_root/<table>/status=clean|quarantined``.

    Returns one row per table: ``table_name, rows_read, rows_dropped,
    rows_quarantined, rows_clean`` (``rows_read`` is the sum of the others).
    """
    # Count every table first: a missing or unreadable table raises here, before any write.
    sources = {name: tables.read_table(spark, folder, name) for name in ORDER}
    read = {name: df.count() for name, df in sources.items()}
    declared = {name: df.schema for name, df in sources.items()}
    clean: dict[str, DataFrame] = {}
    report = []
    for name in ORDER:
        df = sources[name]
        dropped = 0
        if name in DEDUPLICATED:
            repeats = df.groupBy(*df.columns).count()
            dropped = repeats.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0))).first()[0]
            df = df.distinct()
        checked = _broken_rules(df, name, clean)
        # One pass writes both outcomes: status=clean and status=quarantined.
        table_path = f"{out_root}/{name}"
        (checked.withColumn("status", F.when(F.size("rules") == 0, F.lit("clean")).otherwise(F.lit("quarantined")))
         .write.mode("overwrite").partitionBy("status").parquet(table_path))
        clean[name] = clean_table(spark, out_root, name, declared[name])
        rows_clean = clean[name].count()
        rows_quarantined = quarantined_rows(spark, out_root, name).count()
        report.append((name, read[name], dropped, rows_quarantined, rows_clean))
    return spark.createDataFrame(
        report, "table_name string, rows_read long, rows_dropped long, rows_quarantined long, rows_clean long")


# --- The load report, as DuckDB SQL ------------------------------------------------------------------
_LOAD_CTES = """
users AS (SELECT DISTINCT * FROM tb_users),
repeated_uuids AS (SELECT uuid FROM users WHERE uuid IS NOT NULL GROUP BY uuid HAVING count(*) > 1),
users_checked AS (
    SELECT *, (uuid IS NOT NULL AND uuid NOT IN (SELECT uuid FROM repeated_uuids)
               AND registration_date IS NOT NULL AND country IS NOT NULL
               AND coalesce(length(country) <= 100, true)) AS ok
    FROM users),
logins AS (SELECT DISTINCT * FROM tb_logins),
repeated_logins AS (SELECT login FROM logins WHERE login IS NOT NULL GROUP BY login HAVING count(*) > 1),
logins_checked AS (
    SELECT *, (user_uid IS NOT NULL AND user_uid IN (SELECT uuid FROM users_checked WHERE ok)
               AND login IS NOT NULL AND login NOT IN (SELECT login FROM repeated_logins)
               AND coalesce(length(login) <= 30, true)
               AND account_type IS NOT NULL AND account_type IN ('real', 'demo')) AS ok
    FROM logins),
clean_logins AS (SELECT DISTINCT login FROM logins_checked WHERE ok),
operations_checked AS (
    SELECT (operation_type IS NOT NULL AND operation_type IN ('deposit', 'withdrawal')
            AND operation_date IS NOT NULL AND login IS NOT NULL AND login IN (SELECT login FROM clean_logins)
            AND amount IS NOT NULL AND amount > 0) AS ok
    FROM tb_operations),
orders_checked AS (
    SELECT *, (login IS NOT NULL AND login IN (SELECT login FROM clean_logins)
               AND order_close_date IS NOT NULL) AS ok
    FROM tb_orders)"""

LOAD_REPORT_SQL = f"""WITH {_LOAD_CTES}
SELECT 'tb_users' AS table_name, (SELECT count(*) FROM tb_users) AS rows_read,
       (SELECT count(*) FROM tb_users) - count(*) AS rows_dropped,
       count(*) FILTER (WHERE NOT ok) AS rows_quarantined, count(*) FILTER (WHERE ok) AS rows_clean
FROM users_checked
UNION ALL
SELECT 'tb_logins', (SELECT count(*) FROM tb_logins), (SELECT count(*) FROM tb_logins) - count(*),
       count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok)
FROM logins_checked
UNION ALL
SELECT 'tb_operations', count(*), 0, count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok)
FROM operations_checked
UNION ALL
SELECT 'tb_orders', count(*), 0, count(*) FILTER (WHERE NOT ok), count(*) FILTER (WHERE ok)
FROM orders_checked"""

QUARANTINED_ORDERS_SQL = f"""WITH {_LOAD_CTES}
SELECT login, order_close_date FROM orders_checked WHERE NOT ok"""
