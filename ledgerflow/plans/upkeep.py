"""Log upkeep: replay, retention (with an opening-balance snapshot), repartitioning, keyed publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions import utc_ts
from ledgerflow.operators.running import running_sum
from ledgerflow.plans.ledger_sql import LEDGER_CTE
from ledgerflow.plans.ledger import build_ledger, read_logs, unique_payments
from ledgerflow.schemas import PAYMENT_REQUESTS
from ledgerflow.session import new_run_dir
from ledgerflow.sources.logs import key_partition, ordered_partitioned_write, publish_version, read_log
from ledgerflow.sources.store import write_and_read
from ledgerflow.sources.tables import read_table

DEFAULT_REPLAY_FROM = "2024-04-01 00:00:00"
DEFAULT_REPLAY_TO = "2024-05-01 00:00:00"
DEFAULT_RETENTION_CUTOFF = "2024-04-15 00:00:00"


def replay(log: DataFrame, start: str | None = None, end: str | None = None, col: str = "arrived_at") -> DataFrame:
    """The log from its beginning, optionally limited to start <= col < end (UTC); pushed to the scan."""
    if start is not None:
        log = log.where(F.col(col) >= utc_ts(start))
    if end is not None:
        log = log.where(F.col(col) < utc_ts(end))
    return log


def log_replay(spark: SparkSession, tables_dir: str, start: str | None = DEFAULT_REPLAY_FROM,
               end: str | None = DEFAULT_REPLAY_TO) -> DataFrame:
    """Replay the transactions log for one range of arrival times."""
    return replay(read_table(spark, tables_dir, "ledger_postings"), start, end)


def retain(log: DataFrame, cutoff: str, col: str = "ts") -> DataFrame:
    return log.where(F.col(col) >= utc_ts(cutoff))


def log_retention(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """Rewrite the payments log without records made before ``cutoff``.

    The retained copy is written as a new log version and becomes current
    only once complete.
    """
    log_dir = f"{new_run_dir(spark, 'log_retention')}/payments"
    publish_version(retain(read_table(spark, tables_dir, "payment_requests"), cutoff), log_dir)
    return read_log(spark, log_dir, PAYMENT_REQUESTS)


def opening_snapshot(ledger: DataFrame, cutoff: str) -> DataFrame:
    """Per account: signed sum and count of the ledger rows made before ``cutoff``."""
    dropped = ledger.where(F.col("ts") < utc_ts(cutoff))
    return dropped.groupBy("account").agg(F.sum("signed").alias("opening_balance"),
                                          F.count(F.lit(1)).alias("n_dropped"))


def retention_with_snapshot(spark: SparkSession, tables_dir: str,
                            cutoff: str = DEFAULT_RETENTION_CUTOFF) -> DataFrame:
    """Fold records older than ``cutoff`` into opening balances, then rewrite both logs without them.

    The snapshot is written first; the logs are rewritten only after it exists.
    """
    run_dir = new_run_dir(spark, "retention_with_snapshot")
    payments, postings = read_logs(spark, tables_dir)
    snapshot = write_and_read(opening_snapshot(build_ledger(payments, postings), cutoff), f"{run_dir}/snapshot")
    publish_version(retain(payments, cutoff), f"{run_dir}/payments")
    publish_version(retain(postings, cutoff), f"{run_dir}/transactions")
    return snapshot


def log_repartition(spark: SparkSession, tables_dir: str, partitions: int = 40) -> DataFrame:
    """Rewrite the payments log over ``partitions`` partitions by record key, in offset order.

    Every stored row is kept; the old log is not touched.
    """
    path = f"{new_run_dir(spark, 'log_repartition')}/payments"
    log = read_table(spark, tables_dir, "payment_requests").withColumn(
        "new_partition", key_partition("account", partitions))
    ordered_partitioned_write(log, path, "new_partition", ["log_offset"])
    return spark.read.parquet(path).select(*PAYMENT_REQUESTS.fieldNames(), "new_partition")


def keyed_records(payments: DataFrame, partitions: int = 12) -> DataFrame:
    """Unique payments keyed by payer, with a partition per key and a 1-based per-key sequence.

    The per-key sequence is a running count ordered by (ts, source, seq), split
    by day of ts so that a hot payer is numbered by many tasks.
    """
    p = unique_payments(payments).where(F.col("from_account").isNotNull())
    p = p.withColumn("key", F.col("from_account")).withColumn("_day", F.floor(F.unix_micros("ts") / 86_400_000_000))
    p = running_sum(p, ["key"], ["ts", "source", "seq"], F.lit(1), "key_seq", split="_day")
    return p.select("key", key_partition("key", partitions).alias("log_partition"), "key_seq", "source", "seq",
                    "from_account", "to_account", "amount", "reference", "description")


def keyed_publish(spark: SparkSession, tables_dir: str, partitions: int = 12) -> DataFrame:
    """Publish payments keyed by payer into a ``partitions``-way log, each key's records in order."""
    path = f"{new_run_dir(spark, 'keyed_publish')}/payments-by-payer"
    records = keyed_records(read_table(spark, tables_dir, "payment_requests"), partitions)
    ordered_partitioned_write(records, path, "log_partition", ["key", "key_seq"])
    return spark.read.parquet(path).select("key", "log_partition", "key_seq", "source", "seq", "from_account",
                                           "to_account", "amount", "reference", "description")


LOG_REPLAY_SQL = """
SELECT * FROM ledger_postings
WHERE arrived_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' AND arrived_at < TIMESTAMPTZ '2024-05-01 00:00:00+00'"""

LOG_RETENTION_SQL = """
SELECT * FROM payment_requests WHERE ts >= TIMESTAMPTZ '2024-04-15 00:00:00+00'"""

RETENTION_WITH_SNAPSHOT_SQL = LEDGER_CTE + """
SELECT account, CAST(SUM(signed) AS BIGINT) AS opening_balance, COUNT(*) AS n_dropped
FROM ledger WHERE ts < TIMESTAMPTZ '2024-04-15 00:00:00+00' GROUP BY account"""
