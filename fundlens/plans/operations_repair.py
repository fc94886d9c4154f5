"""Repair of money operations whose type or login is only written differently.

Reports compare types and logins by exact text, so ``' Deposit'`` or a login in
capitals drops out of them.  The repair restores the spelling that the rules
know and leaves everything else as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens import schemas
from fundlens.streaming.tables import OPERATION_TYPES, operation_problems

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OUTER_SPACE = r"(?U)^\s+|\s+$"  # white space of any script


def clean_form(text: Column | str) -> Column:
    """``text`` without white space at either end and with A-Z in lower case."""
    return F.translate(F.regexp_replace(text, OUTER_SPACE, ""), CAPITALS, CAPITALS.lower())


def known_spellings(operations: DataFrame, logins: DataFrame) -> DataFrame:
    """``(login, known)`` for every login of ``operations`` that ``logins`` holds, exactly or in one other spelling.

    Distinct logins are looked up, not operations, so an active login costs no more than any other.
    """
    listed = logins.select("login").distinct()
    exact = listed.select("login", F.col("login").alias("exact"))
    single = (listed.groupBy(clean_form("login").alias("clean")).agg(F.count(F.lit(1)).alias("n"), F.min("login").alias("only"))
              .filter("n = 1").drop("n"))
    return (operations.select("login").distinct().join(exact, "login", "left")
            .withColumn("clean", clean_form("login")).join(single, "clean", "left")
            .select("login", F.coalesce("exact", "only").alias("known")).filter("known is not null"))


def repair_operations(spark: SparkSession, operations: DataFrame, logins: DataFrame, valid_path: str,
                      quarantine_path: str) -> DataFrame:
    """Write repaired valid operations, and the others as stored with the rules they break; return the valid ones."""
    kind = clean_form("operation_type")
    # The rules look at the repaired values; a login is known if its spelling was found.
    repaired = (operations.join(known_spellings(operations, logins), "login", "left")
                .select(F.struct(*operations.columns).alias("stored"), "operation_date", "amount", F.col("known").alias("_known"),
                        F.when(kind.isin(*OPERATION_TYPES), kind).otherwise(F.col("operation_type")).alias("operation_type"),
                        F.coalesce("known", "login").alias("login")))
    checked = repaired.withColumn("rules", operation_problems())
    changed = ~(F.col("operation_type").eqNullSafe(F.col("stored.operation_type")) & (F.col("login") == F.col("stored.login")))
    (checked.filter(F.size("rules") == 0).select(*schemas.OPERATIONS.names, changed.alias("repaired"))
     .write.mode("overwrite").parquet(valid_path))
    checked.filter(F.size("rules") > 0).select("stored.*", "rules").write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(valid_path)


# --- What the job returns, as DuckDB SQL ----------------------------------------------------------

_CLEAN = r"translate(regexp_replace({0}, '^[\s\pZ\x{{85}}\x{{0B}}]+|[\s\pZ\x{{85}}\x{{0B}}]+$', '', 'g'), '" + \
    f"{CAPITALS}', '{CAPITALS.lower()}')"

REPAIRED_OPERATIONS_SQL = f"""WITH listed AS (SELECT DISTINCT login, {_CLEAN.format('login')} AS clean FROM tb_logins),
singles AS (SELECT clean, min(login) AS only FROM listed GROUP BY clean HAVING count(*) = 1),
repaired AS (
    SELECT o.*, CASE WHEN {_CLEAN.format('o.operation_type')} IN ('deposit', 'withdrawal')
                     THEN {_CLEAN.format('o.operation_type')} ELSE o.operation_type END AS kind,
           coalesce(l.login, s.only, o.login) AS known
    FROM tb_operations o LEFT JOIN listed l ON l.login = o.login LEFT JOIN singles s ON s.clean = {_CLEAN.format('o.login')})
SELECT kind AS operation_type, operation_date, known AS login, amount,
       kind <> operation_type OR known <> login AS repaired
FROM repaired WHERE kind IN ('deposit', 'withdrawal') AND operation_date IS NOT NULL AND amount > 0
AND known IN (SELECT login FROM tb_logins)"""
