"""The phase-0 ledger: payments turned into debits plus valid postings.

Both logs are landed at least once, so each is first reduced to one row per
(source, seq), the first landing.  A payment is debited from its record key
``account`` (the payload's ``from_account`` is not used) and credited to
``to_account``.  A posting is kept when it names an account, an amount and a
type, and a counterparty when its type is exactly 'DEBIT'.  Rows that fail go
to quarantine with a reason.

Log order is (arrived_at, log_offset, postings before payments); it is unique
because offsets are unique within each log after the reduction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import is_exact, signed_amount, utc_day_number
from ledgerflow.operators.dedup import first_per_key
from ledgerflow.sources.tables import read_table

ORIGIN_POSTING, ORIGIN_PAYMENT = "posting", "payment"
# postings sort before payments when arrival time and offset tie
ORIGIN_RANK = {ORIGIN_POSTING: 0, ORIGIN_PAYMENT: 1}

LEDGER_COLUMNS = ["origin", "origin_rank", "source", "seq", "log_offset", "arrived_at", "ts", "day",
                  "account", "amount", "account_to_credit", "reference", "description", "type"]

LOG_ORDER = ["arrived_at", "log_offset", "origin_rank"]


def unique_payments(payments: DataFrame) -> DataFrame:
    """One payment per (source, seq): the landing with the least log_offset."""
    return first_per_key(payments, ["source", "seq"], ["log_offset"])


def unique_postings(postings: DataFrame) -> DataFrame:
    return first_per_key(postings, ["source", "seq"], ["log_offset"])


def payment_reason() -> Column:
    """First failed check of a payment, or null when it can be settled."""
    return (F.when(F.col("account").isNull(), "null_key")
            .when(F.col("amount").isNull(), "null_amount")
            .when(F.col("to_account").isNull(), "no_recipient"))


def posting_reason() -> Column:
    return (F.when(F.col("account").isNull(), "null_key")
            .when(F.col("amount").isNull(), "null_amount")
            .when(F.col("type").isNull(), "null_type")
            .when(is_exact("type", "DEBIT") & F.col("account_to_credit").isNull(), "no_recipient"))


def payments_to_debits(payments: DataFrame) -> DataFrame:
    """Valid unique payments as DEBIT transactions (account = record key)."""
    return (payments.where(payment_reason().isNull())
            .select(F.lit(ORIGIN_PAYMENT).alias("origin"), F.lit(ORIGIN_RANK[ORIGIN_PAYMENT]).alias("origin_rank"),
                    "source", "seq", "log_offset", "arrived_at", "ts",
                    utc_day_number("arrived_at").alias("day"), "account", "amount",
                    F.col("to_account").alias("account_to_credit"), "reference", "description",
                    F.lit("DEBIT").alias("type")))


def postings_to_rows(postings: DataFrame) -> DataFrame:
    return (postings.where(posting_reason().isNull())
            .select(F.lit(ORIGIN_POSTING).alias("origin"), F.lit(ORIGIN_RANK[ORIGIN_POSTING]).alias("origin_rank"),
                    "source", "seq", "log_offset", "arrived_at", "ts",
                    utc_day_number("arrived_at").alias("day"), "account", "amount",
                    "account_to_credit", "reference", "description", "type"))


def ledger_from_unique(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Phase-0 ledger rows from logs already reduced to one row per (source, seq)."""
    rows = payments_to_debits(payments).unionByName(postings_to_rows(postings))
    return rows.withColumn("signed", signed_amount())


def build_ledger(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Phase-0 ledger rows (LEDGER_COLUMNS) with ``signed`` = balance effect."""
    return ledger_from_unique(unique_payments(payments), unique_postings(postings))


def quarantine_from_unique(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Records (already one per (source, seq)) that cannot enter the ledger, with the first failed check."""
    p = (payments.withColumn("reason", payment_reason()).where(F.col("reason").isNotNull())
         .select(F.lit(ORIGIN_PAYMENT).alias("origin"), "source", "seq", "log_offset", "reason",
                 F.to_json(F.struct(*payments.columns)).alias("record")))
    q = (postings.withColumn("reason", posting_reason()).where(F.col("reason").isNotNull())
         .select(F.lit(ORIGIN_POSTING).alias("origin"), "source", "seq", "log_offset", "reason",
                 F.to_json(F.struct(*postings.columns)).alias("record")))
    return p.unionByName(q)


def quarantine(payments: DataFrame, postings: DataFrame) -> DataFrame:
    """Unique records that cannot enter the ledger, with the first failed check."""
    return quarantine_from_unique(unique_payments(payments), unique_postings(postings))


def read_logs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "payment_requests"), read_table(spark, tables_dir, "ledger_postings")


def read_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_ledger(*read_logs(spark, tables_dir))
