"""Every job that has a DuckDB statement returns the same rows as that statement.

Run over the smallest tables and over the odd tables (NULLs, repeated rows and repeated keys).
"""

from __future__ import annotations

import pytest

from tallyline.plans import audits, controls, history, incremental, jobs, reports, streams
from tests.helpers import duck_bag, spark_bag
from tests.conftest import duck_over

JOBS = [
    (reports.normalize_ledger_feed, reports.NORMALIZE_LEDGER_SQL),
    (reports.normalize_settlement_feed, reports.NORMALIZE_SETTLEMENTS_SQL),
    (reports.reconciliation_join_keyed, reports.KEYED_PAIRS_SQL),
    (reports.reconciliation_join_merged, reports.MERGED_PAIRS_SQL),
    (reports.key_rule_breaks, reports.KEY_RULE_BREAKS_SQL),
    (reports.amount_rule_breaks, reports.AMOUNT_RULE_BREAKS_SQL),
    (reports.match_status_all_rows, reports.MATCH_STATUS_SQL),
    (reports.rule_disagreements, reports.RULE_DISAGREEMENTS_SQL),
    (reports.tolerance_reconciliation, reports.TOLERANCE_BREAKS_SQL),
    (reports.total_breaks, reports.TOTAL_BREAKS_SQL),
    (reports.breaks_by_reason, reports.BREAKS_BY_REASON_SQL),
    (reports.reasons_by_frequency, reports.REASONS_BY_FREQUENCY_SQL),
    (reports.revenue_leakage, reports.REVENUE_LEAKAGE_SQL),
    (reports.orphaned_payments, reports.ORPHANED_PAYMENTS_SQL),
    (reports.financial_slippage, reports.FINANCIAL_SLIPPAGE_SQL),
    (reports.fee_transparency, reports.FEE_TRANSPARENCY_SQL),
    (reports.business_metrics_summary, reports.BUSINESS_METRICS_SQL),
    (reports.leakage_by_user, reports.LEAKAGE_BY_USER_SQL),
    (reports.top_leakage_users, reports.TOP_LEAKAGE_USERS_SQL),
    (reports.largest_mismatches, reports.LARGEST_MISMATCHES_SQL),
    (reports.multi_gateway_reconciliation, reports.MULTI_GATEWAY_SQL),
    (reports.break_snapshot_rows, reports.SNAPSHOT_SQL),
    (audits.late_settlement_report, audits.LATE_SETTLEMENT_SQL),
    (audits.fee_audit, audits.FEE_AUDIT_SQL),
    (audits.key_hygiene_matches, audits.KEY_HYGIENE_SQL),
    (audits.unsettled_order_aging, audits.UNSETTLED_AGING_SQL),
    (audits.multi_payout_orders, audits.MULTI_PAYOUT_SQL),
    (audits.repeated_settlement_rows, audits.REPEATED_SETTLEMENT_SQL),
    (audits.ledger_repeated_rows, audits.LEDGER_REPEATED_SQL),
    (audits.deduplicated_ledger, audits.DEDUP_LEDGER_SQL),
    (audits.deduplicated_settlements, audits.DEDUP_SETTLEMENTS_SQL),
    (audits.reconcile_deduplicated, audits.RECONCILE_DEDUP_SQL),
    (audits.gateway_daily_totals, audits.GATEWAY_DAILY_SQL),
    (audits.daily_control_totals, audits.DAILY_CONTROL_SQL),
    (audits.feed_file_audit, audits.FEED_FILE_AUDIT_SQL),
    (audits.normalization_quality, audits.NORMALIZATION_QUALITY_SQL),
    (audits.daily_match_rate, audits.DAILY_MATCH_RATE_SQL),
    (audits.settlement_upsert_by_id, audits.SETTLEMENT_UPSERT_SQL),
    (audits.ledger_upsert_by_order, audits.LEDGER_UPSERT_SQL),
    (audits.gateway_fee_rate_by_day, audits.GATEWAY_FEE_RATE_SQL),
    (audits.settlement_lag_by_gateway_day, audits.SETTLEMENT_LAG_PROFILE_SQL),
    (history.break_aging_by_reason, history.BREAK_AGING_SQL),
    (jobs.read_ledger_csv_job, jobs.LEDGER_CSV_ROUND_TRIP_SQL),
    (jobs.read_settlement_csv_job, jobs.SETTLEMENT_CSV_ROUND_TRIP_SQL),
    (jobs.write_feed_csv_job, jobs.SETTLEMENT_CSV_AS_TEXT_SQL),
    (jobs.bronze_landing, jobs.LEDGER_CSV_ROUND_TRIP_SQL),
    (jobs.load_internal_orders, jobs.INTERNAL_ORDERS_SQL),
    (jobs.load_gateway_settlements, jobs.GATEWAY_SETTLEMENTS_SQL),
    (jobs.replace_break_table, jobs.GOLD_BREAKS_SQL),
    (jobs.scan_break_table, jobs.GOLD_BREAKS_SQL),
    (jobs.read_parquet_folder_job, jobs.SNAPSHOT_FILES_SQL),
    (jobs.read_breaks_with_fallback_job, jobs.SNAPSHOT_FALLBACK_SQL),
    (jobs.break_dashboard, jobs.DASHBOARD_SQL),
    (jobs.validate_ledger_feed, jobs.LEDGER_QUARANTINE_SQL),
    (jobs.validate_settlement_feed, jobs.SETTLEMENT_QUARANTINE_SQL),
    (jobs.silver_snapshot_job, jobs.SNAPSHOT_FILES_SQL),
    (jobs.warehouse_break_table, jobs.GOLD_BREAKS_SQL),
    (jobs.nightly_reconciliation, jobs.GOLD_BREAKS_SQL),
    (history.break_history_job, history.BREAK_HISTORY_SQL),
    (history.incremental_silver_by_file, history.INCREMENTAL_SILVER_SQL),
    (controls.payout_bank_reconciliation, controls.PAYOUT_BANK_SQL),
    (controls.landed_file_completeness, controls.FILE_COMPLETENESS_SQL),
    (controls.break_lifecycles, controls.BREAK_LIFECYCLE_SQL),
    (controls.split_payment_resolution, controls.SPLIT_PAYMENT_SQL),
    (streams.streaming_feed_ingest, streams.STREAM_INGEST_SQL),
    (streams.streaming_reconciliation, streams.STREAMING_RECONCILIATION_SQL),
    (streams.streaming_break_counts, streams.STREAMING_BREAK_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_statement(spark, data_root, folder, job, sql):
    root = f"{data_root}/{folder}"
    df = job(spark, root)
    got = spark_bag(df)
    cols, want = duck_bag(duck_over(root), sql)
    assert df.columns == cols
    assert got == want


def test_gold_by_landing_day_matches_statement(spark, data_root):
    """One run for each of many days, so over one folder only."""
    root = f"{data_root}/odd"
    got = spark_bag(incremental.incremental_gold_breaks(spark, root))
    assert got == duck_bag(duck_over(root), incremental.INCREMENTAL_GOLD_SQL)[1]
