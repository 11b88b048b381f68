"""Data-quality jobs over the landed logs: copies, retries, gaps, lateness, batches.

Logs are landed at least once, producers retry, and records get lost or
arrive late.  These jobs find and measure that, and produce the clean inputs
(one row per producer sequence) that settlement relies on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions import is_exact
from ledgerflow.plans.ledger import payment_reason, unique_payments, unique_postings
from ledgerflow.session import new_run_dir
from ledgerflow.sources.store import write_and_read, write_parquet
from ledgerflow.sources.tables import read_table

MICROS = 1_000_000


def _payments(spark, tables_dir):
    return read_table(spark, tables_dir, "payment_requests")


def _postings(spark, tables_dir):
    return read_table(spark, tables_dir, "ledger_postings")


def idempotent_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One stored row per (source, seq), the first landing; written with overwrite so a rerun adds nothing."""
    path = f"{new_run_dir(spark, 'idempotent_ingest')}/payments"
    return write_and_read(unique_payments(_payments(spark, tables_dir)), path)


def payment_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments that cannot be settled, with the first failed check; the full rows go to quarantine."""
    bad = unique_payments(_payments(spark, tables_dir)).withColumn("reason", payment_reason()) \
        .where(F.col("reason").isNotNull())
    stored = write_and_read(bad, f"{new_run_dir(spark, 'payment_validation')}/quarantine")
    return stored.select("source", "seq", "log_offset", "reason")


def retried_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, seq) that landed under more than one offset, and whether the copies agree.

    Agreement is min(payload) == max(payload) over the copies, which needs no
    per-key list, so a key with very many copies stays cheap.
    """
    payload = F.struct("account", "from_account", "to_account", "amount", "reference", "description")
    per = _payments(spark, tables_dir).groupBy("source", "seq").agg(
        F.countDistinct("log_offset").alias("n_offsets"), F.count(F.lit(1)).alias("n_rows"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"),
        F.min(payload).alias("_lo"), F.max(payload).alias("_hi"))
    return per.where(F.col("n_offsets") > 1).select(
        "source", "seq", "n_offsets", "n_rows", "first_arrived_at", "last_arrived_at",
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_payload"))


def late_arrivals(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Payments that reached the log more than ``threshold_seconds`` after they were made."""
    lag = F.unix_micros("arrived_at") - F.unix_micros("ts")
    p = unique_payments(_payments(spark, tables_dir)).withColumn("_lag", lag)
    return p.where(F.col("_lag") > threshold_seconds * MICROS).select(
        "source", "seq", "account", "ts", "arrived_at", F.floor(F.col("_lag") / MICROS).cast("bigint")
        .alias("lag_seconds"))


def reference_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(account, reference) pairs shared by two or more payments."""
    p = unique_payments(_payments(spark, tables_dir)).where(F.col("account").isNotNull())
    per = p.groupBy("account", "reference").agg(F.count(F.lit(1)).alias("n_payments"),
                                                F.countDistinct("source").alias("n_sources"))
    return per.where(F.col("n_payments") >= 2)


def unknown_type_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings typed neither exactly CREDIT nor exactly DEBIT, per stored type (null included)."""
    q = unique_postings(_postings(spark, tables_dir)).where(~is_exact("type", "CREDIT") & ~is_exact("type", "DEBIT"))
    return q.groupBy("type").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(F.col("amount").cast("bigint")), F.lit(0).cast("bigint")).alias("amount_sum"),
        F.count(F.when(F.col("amount").isNull(), True)).alias("n_null_amount"))


def deposit_to_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deposit postings as clean CREDIT transactions without a counterparty."""
    q = unique_postings(_postings(spark, tables_dir))
    q = q.where((F.upper(F.trim(F.col("type"))) == "CREDIT") & F.col("account").isNotNull()
                & F.col("amount").isNotNull())
    return q.select("source", "seq", "account", "amount", F.lit(None).cast("string").alias("account_to_credit"),
                    F.lit("#0").alias("reference"), F.lit("Deposit").alias("description"),
                    F.lit("CREDIT").alias("type"))


def source_sequence_gaps(spark: SparkSession, tables_dir: str, block: int = 1 << 16) -> DataFrame:
    """Runs of producer sequence numbers in 1..max(seq) that never landed.

    A producer can own a large share of a log, so sequences are cut into
    blocks of ``block`` values: gaps inside a block come from a window per
    (log, source, block); gaps across blocks from a window over the per-block
    minimum and maximum, a table of one row per block.
    """
    seqs = (_payments(spark, tables_dir).select(F.lit("payments-inflight").alias("log"), "source", "seq")
            .unionByName(_postings(spark, tables_dir).select(F.lit("transactions").alias("log"), "source", "seq"))
            .where(F.col("seq") >= 1).distinct()
            .withColumn("blk", F.floor(F.col("seq") / block)))
    w = Window.partitionBy("log", "source", "blk").orderBy("seq")
    inner = (seqs.withColumn("prev", F.lag("seq").over(w)).where(F.col("seq") - F.col("prev") > 1)
             .select("log", "source", (F.col("prev") + 1).alias("gap_start"), (F.col("seq") - 1).alias("gap_end")))
    bounds = seqs.groupBy("log", "source", "blk").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"))
    wb = Window.partitionBy("log", "source").orderBy("blk")
    edge = (bounds.withColumn("prev_hi", F.coalesce(F.lag("hi").over(wb), F.lit(0).cast("bigint")))
            .where(F.col("lo") - F.col("prev_hi") > 1)
            .select("log", "source", (F.col("prev_hi") + 1).alias("gap_start"), (F.col("lo") - 1).alias("gap_end")))
    return inner.unionByName(edge).withColumn("n_missing", F.col("gap_end") - F.col("gap_start") + 1)


def batch_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every producer batch against its commit marker: uncommitted, complete or mismatch."""
    keys = ["log", "source", "batch_id"]
    stored = (_payments(spark, tables_dir).select(F.lit("payments-inflight").alias("log"), "source", "batch_id", "seq")
              .unionByName(_postings(spark, tables_dir).select(F.lit("transactions").alias("log"), "source",
                                                               "batch_id", "seq")))
    found = stored.groupBy(*keys).agg(F.countDistinct("seq").alias("n_found"))
    markers = read_table(spark, tables_dir, "batch_commits").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_markers"), F.max_by("n_records", "committed_at").alias("n_expected"))
    j = found.join(markers, keys, "full_outer")
    return j.select(
        *keys, F.coalesce("n_markers", F.lit(0).cast("bigint")).alias("n_markers"), "n_expected",
        F.coalesce("n_found", F.lit(0).cast("bigint")).alias("n_found"),
        F.when(F.col("n_markers").isNull(), "uncommitted")
        .when(F.coalesce("n_found", F.lit(0)) == F.col("n_expected"), "complete").otherwise("mismatch")
        .alias("status"))


def committed_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment rows of batches whose commit marker exists, as stored (a semi join never repeats rows)."""
    markers = read_table(spark, tables_dir, "batch_commits").where(F.col("log") == "payments-inflight") \
        .select("source", "batch_id")
    return _payments(spark, tables_dir).join(markers, ["source", "batch_id"], "left_semi")


def recipient_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recipients that match a registered account only after trimming and upper-casing."""
    def norm(c):
        return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    p = unique_payments(_payments(spark, tables_dir)).where(F.col("to_account").isNotNull())
    per = p.groupBy("to_account").agg(F.count(F.lit(1)).alias("n_payments"))
    holders = read_table(spark, tables_dir, "account_holders").select("account")
    unknown = per.join(holders.withColumnRenamed("account", "to_account"), "to_account", "left_anti")
    canon = holders.groupBy(norm("account").alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("account").alias("canonical")).where(F.col("_n") == 1)
    return unknown.join(canon, norm("to_account") == F.col("_k"), "inner").select(
        "to_account", "canonical", "n_payments")


def restored_balances(changelog: DataFrame) -> DataFrame:
    """What a balance store holds after its changelog: the latest entry per account, deleted accounts left out."""
    latest = changelog.groupBy("account").agg(F.max("log_offset").alias("log_offset"),
                                              F.max_by("balance", "log_offset").alias("balance"))
    return latest.where(F.col("balance").isNotNull()).select("account", "balance", "log_offset")


def changelog_restore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restore a balance store from its changelog: latest entry per account, tombstones removed.

    Written as a table clustered by account hash, sorted by account in each file.
    """
    store = restored_balances(read_table(spark, tables_dir, "balance_changelog"))
    path = f"{new_run_dir(spark, 'changelog_restore')}/store"
    write_parquet(store.repartition("account").sortWithinPartitions("account"), path)
    return spark.read.schema(store.schema).parquet(path)
