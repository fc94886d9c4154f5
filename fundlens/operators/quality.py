"""Data-quality audits of the declared table rules.

The source tables declare keys, references, allowed values, positive amounts,
required columns and widths, but Parquet enforces none of them.  These
operators report violations as data so a job can stop, or quarantine rows,
before it writes.

Every check is an aggregate: row-level rules are ``count_if`` columns of one
pass per table, key rules group by the key (partial aggregates), and reference
rules reduce the child to its distinct keys before an anti join with the
parent's keys.  Nothing per-row is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens import schemas


@dataclass(frozen=True)
class NotNull:
    column: str


@dataclass(frozen=True)
class Unique:
    column: str


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class Allowed:
    column: str
    values: tuple[str, ...]


@dataclass(frozen=True)
class MaxLength:
    column: str
    width: int


@dataclass(frozen=True)
class Positive:
    column: str


ACCOUNT_TYPES = ("real", "demo")
OPERATION_TYPES = ("deposit", "withdrawal")

# The declared rules of each table, named ``<column>_<kind>``.
RULES: dict[str, list[tuple[str, object]]] = {
    "tb_users": [
        ("uuid_not_null", NotNull("uuid")),
        ("uuid_unique", Unique("uuid")),
        ("registration_date_not_null", NotNull("registration_date")),
        ("country_not_null", NotNull("country")),
        ("country_max_100", MaxLength("country", 100)),
    ],
    "tb_logins": [
        ("user_uid_not_null", NotNull("user_uid")),
        ("user_uid_fk", ForeignKey("user_uid", "tb_users", "uuid")),
        ("login_not_null", NotNull("login")),
        ("login_unique", Unique("login")),
        ("login_max_30", MaxLength("login", 30)),
        ("account_type_not_null", NotNull("account_type")),
        ("account_type_allowed", Allowed("account_type", ACCOUNT_TYPES)),
    ],
    "tb_operations": [
        ("operation_type_not_null", NotNull("operation_type")),
        ("operation_type_allowed", Allowed("operation_type", OPERATION_TYPES)),
        ("operation_date_not_null", NotNull("operation_date")),
        ("login_not_null", NotNull("login")),
        ("login_fk", ForeignKey("login", "tb_logins", "login")),
        ("amount_not_null", NotNull("amount")),
        ("amount_positive", Positive("amount")),
    ],
    "tb_orders": [
        ("login_not_null", NotNull("login")),
        ("login_fk", ForeignKey("login", "tb_logins", "login")),
        ("order_close_date_not_null", NotNull("order_close_date")),
    ],
    "bank_transactions": [
        ("id_not_null", NotNull("id")),
        ("client_id_not_null", NotNull("client_id")),
        ("account_number_not_null", NotNull("account_number")),
        ("account_number_max_20", MaxLength("account_number", 20)),
        ("transaction_date_not_null", NotNull("transaction_date")),
        ("amount_not_null", NotNull("amount")),
    ],
}


def row_violation(rule) -> Column | None:
    """Boolean column true where a row breaks a row-level rule (None for key rules)."""
    if isinstance(rule, NotNull):
        return F.col(rule.column).isNull()
    if isinstance(rule, Allowed):
        c = F.col(rule.column)
        return c.isNotNull() & ~c.isin(*rule.values)
    if isinstance(rule, MaxLength):
        return F.coalesce(F.length(rule.column) > rule.width, F.lit(False))
    if isinstance(rule, Positive):
        c = F.col(rule.column)
        return c.isNotNull() & (c <= 0)
    return None


def _result(table: str, rule: str | Column, count: Column) -> list[Column]:
    rule_col = rule if isinstance(rule, Column) else F.lit(rule)
    return [F.lit(table).alias("table_name"), rule_col.alias("rule"),
            F.coalesce(count, F.lit(0)).cast("long").alias("violations")]


def _unpivot(counts: DataFrame, named: list[tuple[str, Column]]) -> DataFrame:
    """Turn a one-row frame of counts into ``(rule, n)`` rows."""
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), c.cast("long").alias("n")) for name, c in named
    ])).alias("x")).select("x.rule", "x.n")


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """One row ``(n)``: rows whose non-null key occurs in more than one row."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.sum(F.when(F.col("c") > 1, F.col("c"))).alias("n"))


def orphan_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """``(key, orphan_rows)`` for non-null child keys absent from the parent."""
    keys = (child.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("orphan_rows")))
    parent_keys = parent.select(F.col(parent_column).alias("key")).filter(F.col("key").isNotNull()).distinct()
    return keys.join(parent_keys, "key", "left_anti")


def constraint_audit(tables: dict[str, DataFrame], rules: dict | None = None) -> DataFrame:
    """Violations of every declared rule: ``table_name, rule, violations`` (zeros included)."""
    rules = rules or RULES
    parts: list[DataFrame] = []
    for table, table_rules in rules.items():
        df = tables[table]
        row_rules = [(name, row_violation(r)) for name, r in table_rules if row_violation(r) is not None]
        if row_rules:
            # One pass over the table; the counts are then unpivoted to rows.
            counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, cond) in enumerate(row_rules)])
            parts.append(_unpivot(counts, [(name, F.col(f"r{i}")) for i, (name, _) in enumerate(row_rules)])
                         .select(*_result(table, F.col("rule"), F.col("n"))))
        for name, r in table_rules:
            if isinstance(r, Unique):
                parts.append(unique_violations(df, r.column).select(*_result(table, name, F.col("n"))))
            elif isinstance(r, ForeignKey):
                orphans = orphan_keys(df, r.column, tables[r.parent], r.parent_column)
                parts.append(orphans.agg(F.sum("orphan_rows").alias("n"))
                             .select(*_result(table, name, F.col("n"))))
    return reduce(DataFrame.unionByName, parts)


def check_primary_keys(users: DataFrame, logins: DataFrame) -> DataFrame:
    """Key values of users and logins that are null or repeated, with rows and distinct versions."""
    def one(df: DataFrame, table: str, key: str) -> DataFrame:
        versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
        per_key = (versions.groupBy(key)
                   .agg(F.sum("c").cast("long").alias("occurrences"),
                        F.count(F.lit(1)).cast("long").alias("versions")))
        return (per_key.filter(F.col(key).isNull() | (F.col("occurrences") > 1))
                .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                        "occurrences", "versions"))
    return one(users, "tb_users", "uuid").unionByName(one(logins, "tb_logins", "login"))


def check_foreign_keys(users: DataFrame, logins: DataFrame, operations: DataFrame,
                       orders: DataFrame) -> DataFrame:
    """Child key values with no parent row, and how many child rows carry each."""
    parts = [
        ("tb_logins", orphan_keys(logins, "user_uid", users, "uuid")),
        ("tb_operations", orphan_keys(operations, "login", logins, "login")),
        ("tb_orders", orphan_keys(orders, "login", logins, "login")),
    ]
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(t).alias("table_name"), F.col("key").cast("string").alias("key_value"),
                  F.col("orphan_rows").cast("long").alias("orphan_rows"))
        for t, df in parts])


def check_allowed_values(logins: DataFrame, operations: DataFrame) -> DataFrame:
    """Non-null account and operation types outside their allowed lists, with row counts."""
    def one(df: DataFrame, table: str, column: str, allowed) -> DataFrame:
        c = F.col(column)
        return (df.filter(c.isNotNull() & ~c.isin(*allowed))
                .groupBy(c.alias("value")).agg(F.count(F.lit(1)).cast("long").alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "value", "rows"))
    return one(logins, "tb_logins", "account_type", ACCOUNT_TYPES).unionByName(
        one(operations, "tb_operations", "operation_type", OPERATION_TYPES))


def check_positive_amount(operations: DataFrame) -> DataFrame:
    """Operations whose amount is zero or negative (null amounts are not reported)."""
    return operations.filter(row_violation(Positive("amount")))


def check_required_and_width(tables: dict[str, DataFrame],
                             widths: dict[tuple[str, str], int] | None = None) -> DataFrame:
    """Per column: null count, declared width and values longer than it (in characters)."""
    widths = widths or schemas.WIDTHS
    parts = []
    for table in ("tb_users", "tb_logins", "tb_operations", "tb_orders", "bank_transactions"):
        df = tables[table]
        aggs, rows = [], []
        for i, column in enumerate(df.columns):
            width = widths.get((table, column))
            aggs.append(F.count_if(F.col(column).isNull()).alias(f"n{i}"))
            if width is not None:
                aggs.append(F.count_if(F.length(column) > width).alias(f"w{i}"))
            rows.append((i, column, width))
        counts = df.agg(*aggs)
        per_column = F.explode(F.array(*[
            F.struct(F.lit(column).alias("column_name"),
                     F.col(f"n{i}").cast("long").alias("nulls"),
                     F.lit(width).cast("int").alias("max_width"),
                     (F.col(f"w{i}") if width is not None else F.lit(None)).cast("long").alias("over_width"))
            for i, column, width in rows]))
        parts.append(counts.select(F.lit(table).alias("table_name"), per_column.alias("x"))
                     .select("table_name", "x.column_name", "x.nulls", "x.max_width", "x.over_width"))
    return reduce(DataFrame.unionByName, parts)


# --- What the operators return, as DuckDB SQL -----------------------------------------------------

def _rule_sql(table: str, name: str, rule) -> str:
    head = f"SELECT '{table}' AS table_name, '{name}' AS rule, "
    if isinstance(rule, NotNull):
        return head + f"CAST(count(*) FILTER (WHERE {rule.column} IS NULL) AS BIGINT) AS violations FROM {table}"
    if isinstance(rule, Allowed):
        values = ", ".join(f"'{v}'" for v in rule.values)
        return head + (f"CAST(count(*) FILTER (WHERE {rule.column} IS NOT NULL AND {rule.column} NOT IN ({values})) "
                       f"AS BIGINT) AS violations FROM {table}")
    if isinstance(rule, MaxLength):
        return head + f"CAST(count(*) FILTER (WHERE length({rule.column}) > {rule.width}) AS BIGINT) AS violations FROM {table}"
    if isinstance(rule, Positive):
        return head + (f"CAST(count(*) FILTER (WHERE {rule.column} IS NOT NULL AND {rule.column} <= 0) AS BIGINT) "
                       f"AS violations FROM {table}")
    if isinstance(rule, Unique):
        return head + (f"CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS violations FROM "
                       f"(SELECT {rule.column}, count(*) AS c FROM {table} WHERE {rule.column} IS NOT NULL "
                       f"GROUP BY {rule.column}) k")
    if isinstance(rule, ForeignKey):
        return head + (f"CAST(count(*) AS BIGINT) AS violations FROM {table} c WHERE c.{rule.column} IS NOT NULL "
                       f"AND NOT EXISTS (SELECT 1 FROM {rule.parent} p WHERE p.{rule.parent_column} = c.{rule.column})")
    raise ValueError(rule)


CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    _rule_sql(table, name, rule) for table, rules in RULES.items() for name, rule in rules)

PRIMARY_KEY_PROBLEMS_SQL = """SELECT 'tb_users' AS table_name, CAST(uuid AS VARCHAR) AS key_value,
       CAST(sum(c) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT uuid, registration_date, country, count(*) AS c FROM tb_users GROUP BY ALL) v
GROUP BY uuid HAVING uuid IS NULL OR sum(c) > 1
UNION ALL
SELECT 'tb_logins', login, CAST(sum(c) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT user_uid, login, account_type, count(*) AS c FROM tb_logins GROUP BY ALL) v
GROUP BY login HAVING login IS NULL OR sum(c) > 1"""

ORPHAN_KEYS_SQL = """SELECT 'tb_logins' AS table_name, CAST(user_uid AS VARCHAR) AS key_value,
       CAST(count(*) AS BIGINT) AS orphan_rows
FROM tb_logins c WHERE user_uid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_users p WHERE p.uuid = c.user_uid)
GROUP BY user_uid
UNION ALL
SELECT 'tb_operations', login, CAST(count(*) AS BIGINT)
FROM tb_operations c WHERE login IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_logins p WHERE p.login = c.login)
GROUP BY login
UNION ALL
SELECT 'tb_orders', login, CAST(count(*) AS BIGINT)
FROM tb_orders c WHERE login IS NOT NULL AND NOT EXISTS (SELECT 1 FROM tb_logins p WHERE p.login = c.login)
GROUP BY login"""

DISALLOWED_VALUES_SQL = """SELECT 'tb_logins' AS table_name, 'account_type' AS column_name, account_type AS value,
       CAST(count(*) AS BIGINT) AS rows
FROM tb_logins WHERE account_type IS NOT NULL AND account_type NOT IN ('real', 'demo') GROUP BY account_type
UNION ALL
SELECT 'tb_operations', 'operation_type', operation_type, CAST(count(*) AS BIGINT)
FROM tb_operations WHERE operation_type IS NOT NULL AND operation_type NOT IN ('deposit', 'withdrawal')
GROUP BY operation_type"""

NON_POSITIVE_AMOUNTS_SQL = """SELECT operation_type, operation_date, login, amount FROM tb_operations
WHERE amount IS NOT NULL AND amount <= 0"""


def _column_sql(table: str, column: str, width: int | None) -> str:
    over = (f"CAST(count(*) FILTER (WHERE length({column}) > {width}) AS BIGINT)" if width is not None
            else "CAST(NULL AS BIGINT)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, "
            f"CAST(count(*) FILTER (WHERE {column} IS NULL) AS BIGINT) AS nulls, "
            f"CAST({width if width is not None else 'NULL'} AS INTEGER) AS max_width, {over} AS over_width FROM {table}")


REQUIRED_AND_WIDTH_SQL = "\nUNION ALL\n".join(
    _column_sql(table, field.name, schemas.WIDTHS.get((table, field.name)))
    for table in ("tb_users", "tb_logins", "tb_operations", "tb_orders", "bank_transactions")
    for field in schemas.TABLE_SCHEMAS[table].fields)
