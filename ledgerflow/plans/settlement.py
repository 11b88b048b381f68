"""Deferred settlement and the balance folds built on it.

Deferred timing: the credits that settlement generates land after all input,
as when a backlog is drained.  A debit is accepted when its account's running
balance, the debit included, is at least 0; its credit then goes to the
recipient, otherwise back to the payer.  Every debit yields exactly one credit.

The running balance is one cumulative window per account.  Hot accounts are
split by arrival day (see ``operators.running``), so one busy key never pins a
single task.  Credits are produced by exploding each debit into two rows, so
the settled ledger is one pass over the windowed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import is_exact, signed_amount
from ledgerflow.operators.running import floored_running_sum, running_sum
from ledgerflow.plans.ledger import (LOG_ORDER, build_ledger, ledger_from_unique, quarantine_from_unique,
                                     read_logs, unique_payments, unique_postings)
from ledgerflow.session import new_run_dir
from ledgerflow.sources import fs
from ledgerflow.sources.store import write_and_read, write_parquet

SETTLED_COLUMNS = ["origin", "phase", "source", "seq", "account", "amount", "account_to_credit", "type",
                   "balance_after", "accepted"]


def with_running_balance(ledger: DataFrame, out: str = "balance_after", split: str | None = "day") -> DataFrame:
    """Add each row's account balance through that row, in log order."""
    return running_sum(ledger, ["account"], LOG_ORDER, "signed", out, split=split)


def decide(ledger_with_balance: DataFrame) -> DataFrame:
    """accepted: true/false on rows typed exactly 'DEBIT', null on others."""
    return ledger_with_balance.withColumn(
        "accepted", F.when(is_exact("type", "DEBIT"), F.col("balance_after") >= 0))


def with_credits(decided: DataFrame) -> DataFrame:
    """Append one phase-1 CREDIT per DEBIT row, to the recipient if accepted, else to the payer."""
    is_debit = is_exact("type", "DEBIT")
    phases = F.when(is_debit, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    rows = decided.withColumn("phase", F.explode(phases))
    credit = F.col("phase") == 1
    keep = [c for c in decided.columns if c not in ("account", "type", "balance_after", "signed")]
    return rows.select(
        *keep, "phase",
        F.when(credit & F.col("accepted"), F.col("account_to_credit")).otherwise(F.col("account")).alias("account"),
        F.when(credit, F.lit("CREDIT")).otherwise(F.col("type")).alias("type"),
        F.when(credit, F.lit(None).cast("bigint")).otherwise(F.col("balance_after")).alias("balance_after"),
    ).withColumn("signed", signed_amount())


def settle_deferred_ledger(ledger: DataFrame, split: str | None = "day") -> DataFrame:
    """Settled ledger under deferred timing: input rows (phase 0) plus credits (phase 1).

    Keeps the ledger's order columns (arrived_at, log_offset, origin_rank, day)
    so reports can place every row; ``signed`` is each row's balance effect.
    """
    return with_credits(decide(with_running_balance(ledger, split=split)))


def balances_from_settled(settled: DataFrame) -> DataFrame:
    """One row per account of any settled row: balance and debit decision counts.

    A grouped sum, so Spark combines map-side and a hot account costs one
    partial row per input split.
    """
    debit0 = (F.col("phase") == 0) & is_exact("type", "DEBIT")
    return settled.groupBy("account").agg(
        F.sum("signed").alias("balance"),
        F.count(F.when(debit0 & F.col("accepted"), True)).alias("n_accepted"),
        F.count(F.when(debit0 & ~F.col("accepted"), True)).alias("n_reversed"),
    )


def settled_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deferred settlement of the given logs, as a lazy plan (no writes)."""
    return settle_deferred_ledger(build_ledger(*read_logs(spark, tables_dir)))


def _settle_and_store(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame:
    """Quarantine, settle and store; the logs are reduced to unique rows once for all outputs.

    The unique rows are written to the run folder, so a lost executor costs no
    second pass over the logs, and removed when all outputs are complete.
    """
    payments, postings = read_logs(spark, tables_dir)
    unique = f"{run_dir}/unique"
    try:
        up = write_and_read(unique_payments(payments), f"{unique}/payments")
        uq = write_and_read(unique_postings(postings), f"{unique}/postings")
        write_parquet(quarantine_from_unique(up, uq), f"{run_dir}/quarantine")
        settled = write_and_read(settle_deferred_ledger(ledger_from_unique(up, uq)), f"{run_dir}/settled")
    finally:
        fs.remove_folder(spark, unique)
    credits = settled.where(F.col("phase") == 1).select(
        "source", "seq", "arrived_at", "account", "amount", "account_to_credit", "reference", "description", "type")
    write_parquet(credits, f"{run_dir}/transactions", mode="append")
    return settled


def settle_deferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every payment under deferred timing and write the settled ledger.

    Writes quarantined records, the settled ledger and the generated credits
    (appended to a transactions log) under a fresh run folder.
    """
    settled = _settle_and_store(spark, tables_dir, new_run_dir(spark, "settle_deferred"))
    return settled.select(*SETTLED_COLUMNS)


def wallet_settlement_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which payments clear and what each account holds afterwards.

    Deferred settlement followed by one balance per account; writes the
    quarantine, the settled ledger and the balance table.
    """
    run_dir = new_run_dir(spark, "wallet_settlement_batch")
    settled = _settle_and_store(spark, tables_dir, run_dir)
    return write_and_read(balances_from_settled(settled), f"{run_dir}/balances")


def account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold the phase-0 ledger into one balance per account (CREDIT adds, all else subtracts)."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    return ledger.groupBy("account").agg(F.sum("signed").alias("balance"), F.count(F.lit(1)).alias("n_rows"))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's balance after every phase-0 ledger row, in log order."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    return with_running_balance(ledger, "balance").select(
        "origin", "source", "seq", "account", "type", "amount", "balance")


def keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Floored balance per account after every ledger row: state = max(0, state + signed)."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    return floored_running_sum(ledger, ["account"], LOG_ORDER, "signed", "state", split="day").select(
        "origin", "source", "seq", "account", "state")
