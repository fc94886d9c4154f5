"""The constraint audit on small made-up tables with one planted violation of each kind."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from fundlens import schemas
from fundlens.operators import quality

T0 = dt.datetime(2024, 2, 1)


def test_each_planted_violation_counts_once(spark):
    users = [(1, T0, "Cyprus"), (2, T0, "Peru"), (2, T0, "Peru"),      # duplicate key
             (3, T0, None)]                                             # null country
    logins = [(1, "a", "real"), (2, "b", "demo"), (3, "c", "real"),
              (9, "d", "real"),                                         # owner unknown to users
              (3, "x" * 31, "real")]                                    # login longer than 30
    operations = [("deposit", T0, "a", Decimal(10)), ("withdrawal", T0, "b", Decimal(5)),
                  ("bonus", T0, "c", Decimal(1)),                       # type outside the list
                  ("deposit", T0, "a", Decimal(0))]                     # zero amount
    orders = [("a", T0), ("c", T0)]
    ledger = [(1, 1, "40817000000000000001", T0, Decimal(1))]
    tables = {
        "tb_users": spark.createDataFrame(users, schemas.TABLE_SCHEMAS["tb_users"]),
        "tb_logins": spark.createDataFrame(logins, schemas.TABLE_SCHEMAS["tb_logins"]),
        "tb_operations": spark.createDataFrame(operations, schemas.TABLE_SCHEMAS["tb_operations"]),
        "tb_orders": spark.createDataFrame(orders, schemas.TABLE_SCHEMAS["tb_orders"]),
        "bank_transactions": spark.createDataFrame(ledger, schemas.TABLE_SCHEMAS["bank_transactions"]),
    }
    rules = {t: quality.RULES[t] for t in tables}
    got = {(r.table_name, r.rule): r.violations for r in quality.constraint_audit(tables, rules).collect()}
    broken = {k: v for k, v in got.items() if v}
    assert broken == {("tb_users", "uuid_unique"): 2,              # both rows of the repeated key
                      ("tb_users", "country_not_null"): 1,
                      ("tb_logins", "user_uid_fk"): 1,
                      ("tb_logins", "login_max_30"): 1,
                      ("tb_operations", "operation_type_allowed"): 1,
                      ("tb_operations", "amount_positive"): 1}
    assert len(got) == sum(len(v) for v in rules.values())
