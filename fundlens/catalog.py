"""Named queries over a data folder.

Each function takes a session and the folder holding the tables
(``tb_users.parquet`` and so on) and returns a lazy DataFrame.  They bind the
operators to the stored tables with the reporting parameters used in
production reports: ``as_of`` 2024-07-01 with a 90-day lookback, a deposit
threshold of 1000 and a 10% reconciliation tolerance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators import (
    balances, breaks, components, conversion, customers, feedcheck, funnel, matching, quality, reconcile, segments, settlement,
    totals,
)
from fundlens.session import apply_required_conf, new_run_dir
from fundlens.sources import feed, responses, tables

AS_OF = "2024-07-01"
LOOKBACK_DAYS = 90
THRESHOLD = 1000
TOLERANCE_PCT = 10


def _brokerage(spark: SparkSession, folder: str) -> tables.Brokerage:
    apply_required_conf(spark)
    return tables.brokerage(spark, folder)


def _banking(spark: SparkSession, folder: str) -> tables.Banking:
    apply_required_conf(spark)
    return tables.banking(spark, folder)


def _staged(spark: SparkSession, folder: str) -> DataFrame:
    b = _banking(spark, folder)
    return reconcile.stage_banking(b.ledger, b.feed_lines)


# --- funnel -----------------------------------------------------------------

def funnel_first_touch(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_first_touch(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def funnel_event_log(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_event_log(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def funnel_both_legs(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_both_legs(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def funnel_stage_log(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_stage_log(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def funnel_stage_distribution(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_stage_distribution(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def next_event_gap(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.next_event_gap(b.users, b.logins, b.operations, b.orders, AS_OF, LOOKBACK_DAYS)


def first_deposit_to_trade_gap(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.first_deposit_to_trade_gap(b.logins, b.operations, b.orders)


def trade_before_deposit_users(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.trade_before_deposit_users(b.logins, b.operations, b.orders)


def funnel_gap_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.funnel_gap_percentiles(b.users, b.logins, b.operations, b.orders)


def registration_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return funnel.registration_cohort_conversion(b.users, b.logins, b.operations, b.orders)


# --- segments and summaries --------------------------------------------------

def deposit_threshold_by_country(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.deposit_threshold_by_country(b.users, b.logins, b.operations, THRESHOLD)


def users_avg_deposit_at_least(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.users_avg_deposit_at_least(b.logins, b.operations, THRESHOLD)


def first_n_deposits(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.first_n_deposits(b.logins, b.operations, 3)


def deposit_time_rank(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.deposit_time_rank(b.logins, b.operations)


def user_first_deposit(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.user_first_deposit(b.logins, b.operations)


def user_first_trade(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.user_first_trade(b.logins, b.orders)


def dormant_depositors(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.dormant_depositors(b.logins, b.operations, b.orders)


def user_monthly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.user_monthly_net_flow(b.logins, b.operations)


def country_daily_deposits(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.country_daily_deposits(b.users, b.logins, b.operations)


def approx_distinct_depositors(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.approx_distinct_depositors(b.users, b.logins, b.operations)


def login_balance(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.login_balance(b.operations)


def operation_sequence(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.operation_sequence(b.operations)


def top_trading_logins(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.top_trading_logins(b.orders, 100)


def activity_before_registration(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.activity_before_registration(b.users, b.logins, b.operations, b.orders)


def operations_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.operations_with_owner(b.logins, b.operations)


def filter_real_deposits(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.filter_real_deposits(b.logins, b.operations)


def filter_lookback(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.filter_lookback(b.operations, AS_OF, LOOKBACK_DAYS)


def users_with_real_account(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return segments.users_with_real_account(b.users, b.logins)


# --- customers -------------------------------------------------------------------

def user_master(spark: SparkSession, folder: str) -> DataFrame:
    return customers.user_master(_brokerage(spark, folder).users)


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return customers.user_profile(b.users, b.logins, b.operations, b.orders)


def trading_retention(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return customers.trading_retention(b.logins, b.orders)


def first_trade_curve(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return customers.first_trade_curve(b.users, b.logins, b.orders, AS_OF)


def deposit_before_trade(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return customers.deposit_before_trade(b.logins, b.operations, b.orders)


# --- data quality -------------------------------------------------------------

def _all_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    apply_required_conf(spark)
    names = ("tb_users", "tb_logins", "tb_operations", "tb_orders", "bank_transactions")
    return {n: tables.read_table(spark, folder, n) for n in names}


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.constraint_audit(_all_tables(spark, folder))


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return quality.check_primary_keys(b.users, b.logins)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return quality.check_foreign_keys(b.users, b.logins, b.operations, b.orders)


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return quality.check_allowed_values(b.logins, b.operations)


def check_positive_amount(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return quality.check_positive_amount(b.operations)


def check_required_and_width(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_required_and_width(_all_tables(spark, folder))


# --- reconciliation -------------------------------------------------------------

def stage_sources(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)


def feed_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed feed lines; the malformed ones are written to a ``quarantine`` table of the work folder."""
    lines = _banking(spark, folder).feed_lines
    feed.malformed_lines(lines).write.parquet(f"{new_run_dir(spark, 'feed_csv_parse')}/quarantine")
    return feed.parse_feed(lines)


def reconcile_exact(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_exact(_staged(spark, folder))


def reconcile_tolerance(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.reconcile_tolerance(_staged(spark, folder), TOLERANCE_PCT)


def pair_amount_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.pair_amount_gap(_staged(spark, folder))


def daily_reconciliation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.daily_reconciliation_rate(_staged(spark, folder), TOLERANCE_PCT)


def unmatched_report(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.unmatched_report(_staged(spark, folder), TOLERANCE_PCT)


def tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return reconcile.tolerance_sweep(_staged(spark, folder))


def reconcile_fuzzy_date_text(spark: SparkSession, folder: str) -> DataFrame:
    return matching.fuzzy_pairs(_staged(spark, folder), TOLERANCE_PCT)


def fuzzy_tolerance_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return matching.fuzzy_tolerance_sweep(_staged(spark, folder), TOLERANCE_PCT)


def match_candidate_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return matching.assign_one_to_one(_staged(spark, folder), TOLERANCE_PCT)


def duplicate_transaction_ids(spark: SparkSession, folder: str) -> DataFrame:
    b = _banking(spark, folder)
    return reconcile.duplicate_transaction_ids(b.ledger, b.feed_lines)


def late_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return feedcheck.late_feed_lines(_banking(spark, folder).feed_lines)


def feed_delivery_lag_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return feedcheck.delivery_lag_by_day(_banking(spark, folder).feed_lines)


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feedcheck.feed_file_summary(_banking(spark, folder).feed_lines)


def open_breaks_by_day(spark: SparkSession, folder: str) -> DataFrame:
    b = _banking(spark, folder)
    return breaks.open_breaks_by_day(b.ledger, b.feed_lines, TOLERANCE_PCT)


def account_turnover_check(spark: SparkSession, folder: str) -> DataFrame:
    return breaks.account_turnover_check(_staged(spark, folder))


def explain_unknown_feed_ids(spark: SparkSession, folder: str) -> DataFrame:
    b = _banking(spark, folder)
    return breaks.explain_unknown_feed_ids(b.ledger, b.feed_lines, TOLERANCE_PCT)


def split_payments(spark: SparkSession, folder: str) -> DataFrame:
    return breaks.split_payments(_staged(spark, folder), TOLERANCE_PCT)


def reconcile_settle(spark: SparkSession, folder: str) -> DataFrame:
    """Every staged row settled once; the result is written as table ``settled`` of the work folder."""
    path = f"{new_run_dir(spark, 'reconcile_settle')}/settled"
    settlement.settle(_staged(spark, folder), TOLERANCE_PCT).write.parquet(path)
    return spark.read.parquet(path)


# --- totals ---------------------------------------------------------------------

def client_day_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.client_day_month_totals(_staged(spark, folder))


def totals_responses_flatten(spark: SparkSession, folder: str) -> DataFrame:
    apply_required_conf(spark)
    stored = tables.read_table(spark, folder, "totals_responses")
    responses.unusable_responses(stored).write.parquet(f"{new_run_dir(spark, 'totals_responses')}/quarantine")
    return responses.flatten_items(stored)


def rejected_inputs(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans import rejected_inputs as job
    b = _banking(spark, folder)
    return job.rejected_inputs(b.ledger, b.feed_lines, tables.read_table(spark, folder, "totals_responses"),
                               f"{new_run_dir(spark, 'rejected_inputs')}/quarantine")


def totals_service_check(spark: SparkSession, folder: str) -> DataFrame:
    items = responses.flatten_items(tables.read_table(spark, folder, "totals_responses"))
    return totals.served_totals_check(items, client_day_month_totals(spark, folder))


def client_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals.client_daily_totals(_banking(spark, folder).ledger)


def client_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    return totals.client_account_activity(_banking(spark, folder).ledger)


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    return balances.account_statements(_banking(spark, folder).ledger)


def client_activity_shift(spark: SparkSession, folder: str) -> DataFrame:
    return balances.client_activity_shift(_banking(spark, folder).ledger)


def heavy_clients(spark: SparkSession, folder: str) -> DataFrame:
    return totals.heavy_clients(_banking(spark, folder).ledger)


# --- models -----------------------------------------------------------------------

def deposit_conversion_model(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return conversion.deposit_conversion_model(b.users, b.logins, b.operations, b.orders)


def conversion_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    return conversion.conversion_model_quality(b.users, b.logins, b.operations, b.orders)


# --- linked entities --------------------------------------------------------------

def client_account_components(spark: SparkSession, folder: str) -> DataFrame:
    b = _banking(spark, folder)
    memberships = (b.ledger.select("account_number", "client_id")
                   .unionByName(feed.parse_feed(b.feed_lines).select("account_number", "client_id")))
    cc = components.connected_components(components.star_edges(memberships, "account_number", "client_id"))
    return cc.select(F.col("node").alias("client_id"), "component_id", "component_size")


def user_login_components(spark: SparkSession, folder: str) -> DataFrame:
    b = _brokerage(spark, folder)
    cc = components.connected_components(components.star_edges(b.logins, "login", "user_uid"))
    return cc.select(F.col("node").alias("user_uid"), "component_id", "component_size")


# --- jobs that write -----------------------------------------------------------------
# Each run writes under a fresh folder of the session's shared work root
# (``spark.checkpoint.dir``) and returns a read of what it wrote.

def reconcile_incremental(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.reconcile_job import reconcile_incremental as publish
    run = new_run_dir(spark, "reconcile_incremental")
    matches = reconcile.reconcile_tolerance(_staged(spark, folder), TOLERANCE_PCT)
    return publish(spark, matches, f"{run}/target")


def reconcile_run_report(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.reconcile_job import reconcile_with_report
    b = _banking(spark, folder)
    return reconcile_with_report(spark, b.ledger, b.feed_lines, new_run_dir(spark, "reconcile_run_report"), TOLERANCE_PCT)


def depositors_last_30_days(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans import depositor_summaries as summaries
    b = _brokerage(spark, folder)
    root = f"{new_run_dir(spark, 'depositors_last_30_days')}/daily"
    summaries.store_daily_depositors(b.users, b.logins, b.operations, root)
    return summaries.depositors_up_to_each_day(summaries.read_daily_depositors(spark, root), 30)


def operations_repair(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.operations_repair import repair_operations
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "operations_repair")
    return repair_operations(spark, b.operations, b.logins, f"{run}/valid", f"{run}/quarantine")


def brokerage_load_validate(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.brokerage_load import load_and_validate
    apply_required_conf(spark)
    return load_and_validate(spark, folder, new_run_dir(spark, "brokerage_load_validate"))


def totals_publish_json(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.totals_jobs import publish_totals_json
    run = new_run_dir(spark, "totals_publish_json")
    return publish_totals_json(spark, _staged(spark, folder), f"{run}/published")


def _written_staging(spark: SparkSession, folder: str, run: str) -> str:
    from fundlens.plans.reconcile_job import write_staging
    b = _banking(spark, folder)
    write_staging(spark, b.ledger, b.feed_lines, f"{run}/staging", f"{run}/quarantine")
    return f"{run}/staging"


def totals_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.plans.totals_jobs import read_current_totals, refresh_totals
    run = new_run_dir(spark, "totals_refresh")
    staging = _written_staging(spark, folder, run)
    refresh_totals(spark, spark.read.parquet(staging), f"{run}/totals")
    return read_current_totals(spark, f"{run}/totals")


# --- streaming jobs ----------------------------------------------------------------------

def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_operations_ingest(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import tables as st
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "stream_operations_ingest")
    _finish(st.ingest_operations(spark, tables.table_path(folder, "tb_operations"), b.logins,
                                 f"{run}/valid", f"{run}/quarantine", f"{run}/checkpoint"))
    return st.read_valid_operations(spark, f"{run}/valid")


def stream_first_deposit(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import tables as st
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "stream_first_deposit")
    _finish(st.track_first_deposits(spark, tables.table_path(folder, "tb_operations"), b.logins,
                                    f"{run}/first_deposits", f"{run}/checkpoint"))
    return st.read_first_deposits(spark, f"{run}/first_deposits")


def stream_hourly_trades(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import tables as st
    apply_required_conf(spark)
    run = new_run_dir(spark, "stream_hourly_trades")
    _finish(st.track_hourly_trades(spark, tables.table_path(folder, "tb_orders"),
                                   f"{run}/hourly", f"{run}/checkpoint"))
    return st.read_hourly_trades(spark, f"{run}/hourly")


def stream_deposit_threshold_watch(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import tables as st
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "stream_deposit_threshold_watch")
    _finish(st.watch_deposit_threshold(spark, tables.table_path(folder, "tb_operations"), b.logins,
                                       f"{run}/state", f"{run}/checkpoint"))
    return st.read_threshold_watch(spark, f"{run}/state", THRESHOLD)


def trading_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import sessions
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "trading_sessions")
    _finish(sessions.track_trading_sessions(spark, tables.table_path(folder, "tb_orders"), b.logins,
                                            f"{run}/sessions", f"{run}/checkpoint"))
    return sessions.read_trading_sessions(spark, f"{run}/sessions")


def stalled_users(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import stalls
    b = _brokerage(spark, folder)
    run = new_run_dir(spark, "stalled_users")
    _finish(stalls.watch_stalls(spark, tables.table_path(folder, "tb_operations"), tables.table_path(folder, "tb_orders"),
                                b.users, b.logins, f"{run}/stalls", f"{run}/checkpoint", dt.datetime.fromisoformat(AS_OF)))
    return stalls.read_stalls(spark, f"{run}/stalls")


def stream_client_day_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    from fundlens.streaming import tables as st
    run = new_run_dir(spark, "stream_client_day_month_totals")
    staging = _written_staging(spark, folder, run)
    _finish(st.track_day_month_totals(spark, staging, f"{run}/totals", f"{run}/checkpoint"))
    return st.read_day_month_totals(spark, f"{run}/totals")
