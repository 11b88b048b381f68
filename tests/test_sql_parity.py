"""Each job whose result SQL can state is compared with that SQL run on DuckDB."""

from __future__ import annotations

import pytest

from ledgerflow.plans import (balance_store, corrections, ingest_jobs, ledger_sql, lookups, profiles, quality, quality_sql,
                              reports, reports_sql, schema_drift, settlement, upkeep)
from ledgerflow.streaming import balances as stream_balances
from ledgerflow.streaming import jobs as stream_jobs
from tests.helpers import assert_same

CASES = {
    "wallet_settlement_batch": (settlement.wallet_settlement_batch, ledger_sql.WALLET_BALANCES_SQL),
    "settle_deferred": (settlement.settle_deferred, ledger_sql.SETTLED_LEDGER_SQL),
    "account_balances": (settlement.account_balances, ledger_sql.ACCOUNT_BALANCES_SQL),
    "running_balance": (settlement.running_balance, ledger_sql.RUNNING_BALANCE_SQL),
    "keyed_fold": (settlement.keyed_fold, ledger_sql.KEYED_FOLD_SQL),
    "account_statement": (reports.account_statement, reports_sql.ACCOUNT_STATEMENT_SQL),
    "daily_settlement_totals": (reports.daily_settlement_totals, reports_sql.DAILY_SETTLEMENT_TOTALS_SQL),
    "reversal_report": (reports.reversal_report, reports_sql.REVERSAL_REPORT_SQL),
    "counterparty_flows": (reports.counterparty_flows, reports_sql.COUNTERPARTY_FLOWS_SQL),
    "top_accounts_by_volume": (reports.top_accounts_by_volume, reports_sql.TOP_ACCOUNTS_BY_VOLUME_SQL),
    "overdrawn_accounts": (reports.overdrawn_accounts, reports_sql.OVERDRAWN_ACCOUNTS_SQL),
    "settlement_reconciliation": (reports.settlement_reconciliation, reports_sql.SETTLEMENT_RECONCILIATION_SQL),
    "settlement_audit": (reports.settlement_audit, reports_sql.SETTLEMENT_AUDIT_SQL),
    "account_activity_summary": (reports.account_activity_summary, reports_sql.ACCOUNT_ACTIVITY_SUMMARY_SQL),
    "first_seen_accounts": (reports.first_seen_accounts, reports_sql.FIRST_SEEN_ACCOUNTS_SQL),
    "unregistered_accounts": (reports.unregistered_accounts, reports_sql.UNREGISTERED_ACCOUNTS_SQL),
    "holder_balances": (reports.holder_balances, reports_sql.HOLDER_BALANCES_SQL),
    "regrouped_balances": (reports.regrouped_balances, reports_sql.REGROUPED_BALANCES_SQL),
    "idempotent_ingest": (quality.idempotent_ingest, quality_sql.IDEMPOTENT_INGEST_SQL),
    "payment_validation": (quality.payment_validation, quality_sql.PAYMENT_VALIDATION_SQL),
    "retried_payments": (quality.retried_payments, quality_sql.RETRIED_PAYMENTS_SQL),
    "late_arrivals": (quality.late_arrivals, quality_sql.LATE_ARRIVALS_SQL),
    "reference_reuse": (quality.reference_reuse, quality_sql.REFERENCE_REUSE_SQL),
    "unknown_type_postings": (quality.unknown_type_postings, quality_sql.UNKNOWN_TYPE_POSTINGS_SQL),
    "deposit_to_credit": (quality.deposit_to_credit, quality_sql.DEPOSIT_TO_CREDIT_SQL),
    "source_sequence_gaps": (quality.source_sequence_gaps, quality_sql.SOURCE_SEQUENCE_GAPS_SQL),
    "batch_completeness": (quality.batch_completeness, quality_sql.BATCH_COMPLETENESS_SQL),
    "committed_read": (quality.committed_read, quality_sql.COMMITTED_READ_SQL),
    "recipient_spelling_variants": (quality.recipient_spelling_variants, quality_sql.RECIPIENT_SPELLING_VARIANTS_SQL),
    "changelog_restore": (quality.changelog_restore, quality_sql.CHANGELOG_RESTORE_SQL),
    "balance_lookup": (lookups.balance_lookup, lookups.BALANCE_LOOKUP_SQL),
    "lookup_miss_report": (lookups.lookup_miss_report, lookups.LOOKUP_MISS_REPORT_SQL),
    "heavy_recipients": (profiles.heavy_recipients, profiles.HEAVY_RECIPIENTS_SQL),
    "log_replay": (upkeep.log_replay, upkeep.LOG_REPLAY_SQL),
    "log_retention": (upkeep.log_retention, upkeep.LOG_RETENTION_SQL),
    "retention_with_snapshot": (upkeep.retention_with_snapshot, upkeep.RETENTION_WITH_SNAPSHOT_SQL),
    "jdbc_incremental": (ingest_jobs.jdbc_incremental, ingest_jobs.JDBC_INCREMENTAL_SQL),
    "avro_dataset": (ingest_jobs.avro_dataset, ingest_jobs.AVRO_DATASET_SQL),
    "decode_quarantine": (ingest_jobs.decode_quarantine, ingest_jobs.DECODE_QUARANTINE_SQL),
    "csv_ingest": (ingest_jobs.csv_ingest, ingest_jobs.CSV_INGEST_SQL),
    "dog_upsert": (ingest_jobs.dog_upsert, ingest_jobs.DOG_UPSERT_SQL),
    "bad_record_summary": (ingest_jobs.bad_record_summary, ingest_jobs.BAD_RECORD_SUMMARY_SQL),
    "dog_history": (ingest_jobs.dog_history, ingest_jobs.DOG_HISTORY_SQL),
    "payment_status": (corrections.payment_status, corrections.PAYMENT_STATUS_SQL),
    "balance_restatements": (corrections.balance_restatements, corrections.BALANCE_RESTATEMENTS_SQL),
    "misspelt_account_repair": (corrections.misspelt_account_repair, corrections.MISSPELT_ACCOUNT_REPAIR_SQL),
    "stored_funds_check": (balance_store.stored_funds_check, balance_store.STORED_FUNDS_CHECK_SQL),
    "balance_store_repair": (balance_store.balance_store_repair, balance_store.BALANCE_STORE_REPAIR_SQL),
    "schema_drift": (schema_drift.schema_drift, schema_drift.SCHEMA_DRIFT_SQL),
    "stream_scan": (stream_jobs.stream_scan, stream_jobs.STREAM_SCAN_SQL),
    "debit_processor": (stream_jobs.debit_processor, stream_jobs.DEBIT_PROCESSOR_SQL),
    "write_through": (stream_jobs.write_through, stream_jobs.DEBIT_PROCESSOR_SQL),
    "continuous_insert": (stream_jobs.continuous_insert, stream_jobs.CONTINUOUS_INSERT_SQL),
    "jdbc_to_updates": (stream_jobs.jdbc_to_updates, stream_jobs.JDBC_TO_UPDATES_SQL),
    "sql_stream": (stream_jobs.sql_stream, stream_jobs.SQL_STREAM_SQL),
    "stream_running_balance": (stream_balances.stream_running_balance, stream_balances.STREAM_RUNNING_BALANCE_SQL),
    "materialized_balances": (stream_balances.materialized_balances, stream_balances.MATERIALIZED_BALANCES_SQL),
}

# jobs whose inputs are the two ledger logs; also run on the table copy with nulls and repeated keys
LEDGER_JOBS = ["wallet_settlement_batch", "settle_deferred", "running_balance", "account_statement",
               "settlement_audit", "first_seen_accounts", "retried_payments", "source_sequence_gaps",
               "batch_completeness", "stream_running_balance", "changelog_restore", "balance_lookup",
               "decode_quarantine", "csv_ingest", "dog_upsert", "bad_record_summary",
               "dog_history", "payment_status", "balance_restatements", "misspelt_account_repair",
               "stored_funds_check", "balance_store_repair", "schema_drift"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_small(spark, sf0001, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf0001), sql, sf0001)


@pytest.mark.parametrize("name", LEDGER_JOBS)
def test_matches_sql_odd_rows(spark, odd, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd), sql, odd)
