"""Jobs that hold the balance store against the logs.

``stored_funds_check`` tells for every payment what the store knew when the
payment arrived.  ``balance_store_repair`` finds the balances that disagree
with the settled log and appends entries that put them right.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.history import with_known_entry
from ledgerflow.plans.ledger import payments_to_debits, read_logs, unique_payments
from ledgerflow.plans.ledger_sql import SETTLED_CTE
from ledgerflow.plans.quality import restored_balances
from ledgerflow.plans.settlement import balances_from_settled, settled_ledger
from ledgerflow.session import new_run_dir
from ledgerflow.sources.logs import key_partition
from ledgerflow.sources.store import write_and_read, write_parquet
from ledgerflow.sources.tables import read_table

CHANGELOG_PARTITIONS = 12


def check_funds(debits: DataFrame, changelog: DataFrame) -> DataFrame:
    """Each debit with the stored balance of its account at its arrival and whether that balance covered it."""
    history = changelog.select("account", "log_offset", "ts", "balance")
    known = with_known_entry(debits.select("source", "seq", "arrived_at", "account", "amount"), history,
                             "account", asked="arrived_at", written="ts", order="log_offset")
    left = F.col("entry.balance") - F.col("amount").cast("bigint")
    return known.select("source", "seq", "arrived_at", "account", "amount", F.col("entry.log_offset").alias("entry_offset"),
                        F.col("entry.balance").alias("stored_balance"),
                        F.coalesce(left >= 0, F.lit(False)).alias("covered"))


def stored_funds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check every valid payment against the balance that the store held when it arrived.

    Entries written later never change a row, so an old decision can be explained at any time.
    """
    payments = read_table(spark, tables_dir, "payment_requests")
    return check_funds(payments_to_debits(unique_payments(payments)), read_table(spark, tables_dir, "balance_changelog"))


def store_differences(changelog: DataFrame, balances: DataFrame) -> DataFrame:
    """Accounts whose stored balance is wrong, missing (``stored`` null) or surplus (``correct`` null)."""
    stored = restored_balances(changelog).select("account", F.col("balance").alias("stored"))
    correct = balances.select("account", F.col("balance").alias("correct"))
    return stored.join(correct, "account", "full_outer").where("NOT stored <=> correct")


def correcting_entries(changelog: DataFrame, differences: DataFrame) -> DataFrame:
    """Changelog entries, after all others, that set each differing account to its correct balance or delete it.

    An account stays in its partition of the changelog; a new one gets the partition of its hash.  The entries are
    dated with the latest time in the changelog, or now if it is empty.
    """
    last = changelog.agg(F.coalesce(F.max("log_offset"), F.lit(-1)).alias("last_offset"),
                         F.coalesce(F.max("ts"), F.current_timestamp()).alias("ts")).first()
    places = changelog.groupBy("account").agg(F.max_by("log_partition", "log_offset").alias("log_partition"))
    return differences.join(places, "account", "left").select(
        (F.monotonically_increasing_id() + F.lit(last["last_offset"] + 1)).alias("log_offset"),
        F.coalesce("log_partition", key_partition("account", CHANGELOG_PARTITIONS)).alias("log_partition"),
        "account", F.col("correct").alias("balance"), F.lit(last["ts"]).alias("ts"))


def balance_store_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put the balance store right: report the differing balances and append their corrections to its changelog.

    The corrections are written as a further part of the changelog, under the run's folder.
    """
    run_dir = new_run_dir(spark, "balance_store_repair")
    changelog = read_table(spark, tables_dir, "balance_changelog")
    differences = write_and_read(
        store_differences(changelog, balances_from_settled(settled_ledger(spark, tables_dir)))
        .select("account", "stored", "correct"), f"{run_dir}/differences")
    write_parquet(correcting_entries(changelog, differences), f"{run_dir}/changelog", mode="append")
    return differences


STORED_FUNDS_CHECK_SQL = """
WITH debits AS (
  SELECT source, seq, arrived_at, account, amount
  FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn FROM payment_requests)
  WHERE rn = 1 AND account IS NOT NULL AND amount IS NOT NULL AND to_account IS NOT NULL
), known AS (
  SELECT d.source, d.seq, max(c.log_offset) AS entry_offset
  FROM debits d JOIN balance_changelog c ON c.account = d.account AND c.ts <= d.arrived_at GROUP BY ALL
)
SELECT d.*, k.entry_offset, c.balance AS stored_balance,
       COALESCE(c.balance - CAST(d.amount AS BIGINT) >= 0, FALSE) AS covered
FROM debits d LEFT JOIN known k USING (source, seq) LEFT JOIN balance_changelog c ON c.log_offset = k.entry_offset"""

BALANCE_STORE_REPAIR_SQL = SETTLED_CTE + """, stored AS (
  SELECT account, arg_max(balance, log_offset) AS balance
  FROM (SELECT account, log_offset, struct_pack(b := balance) AS balance FROM balance_changelog) GROUP BY account
)
SELECT account, s.balance.b AS stored, b.balance AS correct
FROM (FROM stored WHERE balance.b IS NOT NULL) s FULL JOIN balances b USING (account)
WHERE s.balance.b IS DISTINCT FROM b.balance"""
