"""Money and fingerprint columns for reconciliation.

Amounts are ``DECIMAL(18,4)`` and are never routed through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between fingerprint fields; without one, client 1 with account
# "23" and client 12 with account "3" would hash alike.
FINGERPRINT_SEP = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def amount_text(amount: Column | str) -> Column:
    """The amount printed with exactly four decimals, e.g. ``-5.3000``."""
    return _col(amount).cast("decimal(18,4)").cast("string")


def row_fingerprint(client_id: Column | str = "client_id",
                    account_number: Column | str = "account_number",
                    transaction_date: Column | str = "transaction_date",
                    amount: Column | str = "amount") -> Column:
    """Lower-case hex SHA-1 of ``client|account|yyyy-MM-dd|amount``.

    It covers the calendar day, not the time of day, and not the id.  Callers
    pass rows without nulls (``concat_ws`` would silently skip a null field).
    """
    text = F.concat_ws(
        FINGERPRINT_SEP,
        _col(client_id).cast("string"),
        _col(account_number),
        F.date_format(_col(transaction_date), "yyyy-MM-dd"),
        amount_text(amount),
    )
    return F.sha1(F.encode(text, "UTF-8"))


def within_tolerance(a: Column | str, b: Column | str, pct: float | int) -> Column:
    """``abs(a - b) * 100 <= pct * max(abs(a), abs(b))``, exact and division-free.

    Signs are respected (-100 against -500 is a 400% gap), zero against zero
    matches, and nothing divides, so zero amounts cannot raise.
    """
    a, b = _col(a), _col(b)
    return F.abs(a - b) * F.lit(100) <= F.lit(pct).cast("decimal(20,6)") * F.greatest(F.abs(a), F.abs(b))


def gap_percent(a: Column | str, b: Column | str) -> Column:
    """Relative gap in percent of the larger magnitude, 0 when both are 0."""
    a, b = _col(a), _col(b)
    larger = F.greatest(F.abs(a), F.abs(b))
    return F.when(larger == 0, F.lit(0.0)).otherwise(
        (F.abs(a - b) * 100 / larger).cast("double"))
