"""Every query with a SQL statement of what it returns matches DuckDB on the test tables."""

from __future__ import annotations

import pytest
from fundlens.operators import  quality
from fundlens.sources import responses
from fundlens.plans import operations_repair, reconcile_job, rejected_inputs

from .compare import assert_same


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_unusable_responses_match_sql(spark, request, folder):
    """Responses set aside by the flattening, with the reason, as DuckDB classifies them."""
    from fundlens.sources import tables
    folder = request.getfixturevalue(folder)
    unusable = responses.unusable_responses(tables.read_table(spark, folder, "totals_responses"))
    assert_same(unusable, folder, responses.UNUSABLE_RESPONSES_SQL)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_load_quarantines_exactly_the_bad_trades(spark, request, folder):
    from fundlens.plans import brokerage_load as load
    from fundlens.session import new_run_dir
    folder = request.getfixturevalue(folder)
    out = new_run_dir(spark, "load_quarantine")
    load.load_and_validate(spark, folder, out)
    quarantined = load.quarantined_rows(spark, out, "tb_orders").select("login", "order_close_date")
    assert_same(quarantined, folder, load.QUARANTINED_ORDERS_SQL)
