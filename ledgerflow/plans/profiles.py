"""Approximate profiles of the payments log: quantiles, distinct counts, hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import utc_date
from ledgerflow.operators.sketches import approx_distinct, approx_distinct_small, approx_quantiles, heavy_hitters
from ledgerflow.plans.ledger import build_ledger, payment_reason, read_logs, unique_payments
from ledgerflow.sources.tables import read_table

MICROS = 1_000_000


def _debit_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unique payments that become debits (account, to_account and amount present)."""
    return unique_payments(read_table(spark, tables_dir, "payment_requests")).where(payment_reason().isNull())


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily (UTC date of ts) median, 90th and 99th percentile of debit amounts."""
    p = _debit_payments(spark, tables_dir)
    per = p.groupBy(utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), approx_quantiles("amount", [0.5, 0.9, 0.99]).alias("q"))
    return per.select("day", "n", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per producer: median and 99th percentile of arrival lag in seconds."""
    p = unique_payments(read_table(spark, tables_dir, "payment_requests"))
    lag = (F.unix_micros("arrived_at") - F.unix_micros("ts")) / F.lit(float(MICROS))
    per = p.groupBy("source").agg(F.count(F.lit(1)).alias("n"), approx_quantiles(lag, [0.5, 0.99]).alias("q"))
    return per.select("source", "n", F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p99_seconds"))


def approx_counterparty_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payer: exact payment count and an estimate of distinct recipients."""
    p = _debit_payments(spark, tables_dir)
    return p.groupBy("account").agg(F.count(F.lit(1)).alias("n_payments"),
                                    approx_distinct_small("to_account").alias("approx_recipients"))


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC arrival day: ledger rows and an estimate of distinct accounts."""
    ledger = build_ledger(*read_logs(spark, tables_dir))
    return ledger.groupBy(utc_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), approx_distinct("account", 0.005).alias("approx_accounts"))


def heavy_recipients(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Recipients that receive at least ``share`` of all debits (the hot keys of settlement)."""
    return heavy_hitters(_debit_payments(spark, tables_dir), "to_account", share)


HEAVY_RECIPIENTS_SQL = """
WITH up AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, seq ORDER BY log_offset) AS rn
                 FROM payment_requests) WHERE rn = 1 AND account IS NOT NULL AND amount IS NOT NULL
                                              AND to_account IS NOT NULL
)
SELECT to_account, COUNT(*) AS approx_count FROM up GROUP BY to_account
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM up)"""
